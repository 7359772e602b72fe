WITH latest AS (
    SELECT asset_id, as_of, lower(trim(signal)) AS signal, value,
           row_number() OVER (PARTITION BY asset_id, as_of, lower(trim(signal))
                              ORDER BY sent_at DESC, value DESC NULLS LAST) AS n
    FROM signals),
kept AS (
    SELECT asset_id, year(as_of) * 12 + month(as_of) - 1 AS period, signal, round(value, 9) AS x
    FROM latest WHERE n = 1 AND value IS NOT NULL),
prints AS (
    SELECT DISTINCT trade_id, asset_id, price, qty, year(ts) * 12 + month(ts) - 1 AS period
    FROM trades WHERE price > 0 AND qty > 0),
vwaps AS (SELECT asset_id, period, sum(price * qty) / sum(qty) AS vwap FROM prints GROUP BY ALL),
returns AS (
    SELECT b.asset_id, b.period, round(b.vwap / a.vwap - 1, 9) AS y
    FROM vwaps a JOIN vwaps b ON b.asset_id = a.asset_id AND b.period = a.period + 1),
names AS (
    SELECT unnest(['value', 'quality', 'growth', 'low_risk', 'sentiment']) AS signal),
horizons AS (SELECT signal, CAST(unnest(range(1, 13)) AS INTEGER) AS horizon FROM names),
pairs AS (
    SELECT h.signal, h.horizon, k.period, k.x, r.y
    FROM horizons h JOIN kept k USING (signal)
    JOIN returns r ON r.asset_id = k.asset_id AND r.period = k.period + h.horizon),
ranked AS (
    SELECT signal, horizon, period,
           rank() OVER (PARTITION BY signal, horizon, period ORDER BY x)
               + (count(*) OVER (PARTITION BY signal, horizon, period, x) - 1) / 2 AS a,
           rank() OVER (PARTITION BY signal, horizon, period ORDER BY y)
               + (count(*) OVER (PARTITION BY signal, horizon, period, y) - 1) / 2 AS b
    FROM pairs),
monthly AS (
    SELECT signal, horizon, period,
           CASE WHEN stddev_pop(a) > 0 AND stddev_pop(b) > 0
                THEN round(covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b)), 12) END AS ic
    FROM ranked GROUP BY ALL)
SELECT h.signal, h.horizon, count(ic) AS n_periods, avg(ic) AS mean_ic,
       CASE WHEN count(ic) >= 2 AND stddev_samp(ic) > 0
            THEN avg(ic) * sqrt(count(ic)) / stddev_samp(ic) END AS t_stat
FROM horizons h LEFT JOIN monthly m USING (signal, horizon)
GROUP BY h.signal, h.horizon
