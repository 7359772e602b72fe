-- Per signal, mean monthly cross-sectional slope of next-month VWAP returns, with t-statistic.
WITH named AS (
    SELECT asset_id, as_of, lower(trim(signal)) AS name, value, sent_at FROM signals
), latest AS (
    SELECT asset_id, as_of, name, value,
           row_number() OVER (PARTITION BY asset_id, as_of, name
                              ORDER BY sent_at DESC, value DESC NULLS LAST) AS rn
    FROM named
), kept AS (
    SELECT asset_id, year(as_of) * 12 + month(as_of) - 1 AS period, name, value
    FROM latest WHERE rn = 1 AND value IS NOT NULL
), prints AS (
    SELECT DISTINCT trade_id, asset_id, ts, seq, price, qty,
           year(make_timestamp(epoch_us(ts))) * 12 + month(make_timestamp(epoch_us(ts))) - 1 AS period
    FROM trades
    WHERE price > 0 AND qty > 0
), vwaps AS (
    SELECT asset_id, period, sum(price * qty) / sum(qty) AS vwap
    FROM prints GROUP BY asset_id, period
), fwd AS (
    SELECT a.asset_id, a.period, c.vwap / a.vwap - 1 AS fwd
    FROM vwaps a LEFT JOIN vwaps c ON c.asset_id = a.asset_id AND c.period = a.period + 1
), obs AS (
    SELECT k.name AS signal, k.period, k.value AS x, f.fwd AS y
    FROM kept k JOIN fwd f ON f.asset_id = k.asset_id AND f.period = k.period
    WHERE k.name IN ('value', 'quality', 'growth', 'low_risk', 'sentiment') AND f.fwd IS NOT NULL
), slopes AS (
    SELECT signal, period,
           CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END
               AS slope
    FROM obs GROUP BY signal, period
)
SELECT signal, count(slope) AS n_periods, avg(slope) AS mean_slope,
       CASE WHEN count(slope) >= 2 AND stddev_samp(slope) > 0
            THEN avg(slope) * sqrt(count(slope)) / stddev_samp(slope) END AS t_stat
FROM slopes GROUP BY signal
