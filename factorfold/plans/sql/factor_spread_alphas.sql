-- Alpha, beta and R-squared of each factor's top-minus-bottom quintile spread on the market.
WITH prints AS (
    SELECT DISTINCT trade_id, asset_id, ts, seq, price, qty,
           year(make_timestamp(epoch_us(ts))) * 12 + month(make_timestamp(epoch_us(ts))) - 1 AS period
    FROM trades
    WHERE price > 0 AND qty > 0
), bars AS (
    SELECT asset_id, period,
           last(price ORDER BY ts, seq, price) AS close,
           sum(price * qty) / sum(qty) AS vwap
    FROM prints GROUP BY asset_id, period
), rets AS (
    SELECT a.asset_id, a.period, a.close,
           b.vwap / c.vwap - 1 AS momentum,
           d.vwap / a.vwap - 1 AS fwd,
           CAST(make_date(CAST((a.period + 1) // 12 AS INTEGER),
                          CAST((a.period + 1) % 12 + 1 AS INTEGER), 1) AS TIMESTAMP) AS month_end
    FROM bars a
    LEFT JOIN bars b ON b.asset_id = a.asset_id AND b.period = a.period - 1
    LEFT JOIN bars c ON c.asset_id = a.asset_id AND c.period = a.period - 12
    LEFT JOIN bars d ON d.asset_id = a.asset_id AND d.period = a.period + 1
), mom_b AS (
    SELECT period, fwd,
           ntile(5) OVER (PARTITION BY period ORDER BY round(momentum, 9), asset_id) AS bucket
    FROM rets WHERE momentum IS NOT NULL
), named AS (
    SELECT asset_id, as_of, lower(trim(signal)) AS name, value, sent_at FROM signals
), latest AS (
    SELECT asset_id, as_of, name, value,
           row_number() OVER (PARTITION BY asset_id, as_of, name
                              ORDER BY sent_at DESC, value DESC NULLS LAST) AS rn
    FROM named
), kept AS (
    SELECT asset_id, year(as_of) * 12 + month(as_of) - 1 AS period, name, value
    FROM latest WHERE rn = 1 AND value IS NOT NULL
), val_b AS (
    SELECT k.period, r.fwd,
           ntile(5) OVER (PARTITION BY k.period ORDER BY round(k.value, 9), k.asset_id) AS bucket
    FROM kept k LEFT JOIN rets r ON r.asset_id = k.asset_id AND r.period = k.period
    WHERE k.name = 'value'
), candidates AS (
    SELECT r.asset_id, r.period, f.book_equity, f.shares_out,
           row_number() OVER (PARTITION BY r.asset_id, r.period
                              ORDER BY f.known_at DESC, f.fiscal_end DESC, f.report_id DESC) AS rn
    FROM rets r
    JOIN fundamentals f
      ON f.asset_id = r.asset_id
     AND make_timestamp(epoch_us(f.known_at)) < r.month_end
     AND make_timestamp(epoch_us(f.known_at)) >= r.month_end - INTERVAL 365 DAY
), b2m AS (
    SELECT r.asset_id, r.period, r.fwd,
           CASE WHEN c.shares_out > 0 THEN c.book_equity / (r.close * c.shares_out) END AS bm
    FROM rets r
    LEFT JOIN candidates c ON c.asset_id = r.asset_id AND c.period = r.period AND c.rn = 1
), bm_b AS (
    SELECT period, fwd,
           ntile(5) OVER (PARTITION BY period ORDER BY round(bm, 9), asset_id) AS bucket
    FROM b2m WHERE bm IS NOT NULL
), series AS (
    SELECT 'momentum_12_1' AS strategy, bucket, period + 1 AS period, avg(fwd) AS ret
    FROM mom_b GROUP BY bucket, period HAVING count(fwd) > 0
    UNION ALL
    SELECT 'value_signal', bucket, period + 1, avg(fwd)
    FROM val_b GROUP BY bucket, period HAVING count(fwd) > 0
    UNION ALL
    SELECT 'book_to_market', bucket, period + 1, avg(fwd)
    FROM bm_b GROUP BY bucket, period HAVING count(fwd) > 0
), s AS (
    SELECT l.strategy AS series_id, l.period AS t, l.ret - b.ret AS ret
    FROM series l JOIN series b ON b.strategy = l.strategy AND b.period = l.period AND b.bucket = 1
    WHERE l.bucket = 5
), mkt_close AS (
    SELECT year(day) * 12 + month(day) - 1 AS period, arg_max(close, day) AS close
    FROM index_levels
    WHERE index_code = 'MKT' AND close IS NOT NULL
    GROUP BY 1
), mkt AS (
    SELECT a.period, a.close / b.close - 1 AS m
    FROM mkt_close a JOIN mkt_close b ON b.period = a.period - 1
), obs AS (
    SELECT s.series_id AS strategy, s.ret AS r, m.m FROM s JOIN mkt m ON m.period = s.t
    WHERE s.ret IS NOT NULL AND m.m IS NOT NULL
)
SELECT strategy,
       count(*) AS n_obs,
       CASE WHEN count(*) >= 2 AND var_samp(m) > 0
            THEN avg(r) - covar_samp(r, m) / var_samp(m) * avg(m) END AS alpha,
       CASE WHEN count(*) >= 2 AND var_samp(m) > 0
            THEN covar_samp(r, m) / var_samp(m) END AS beta,
       CASE WHEN count(*) >= 2 AND var_samp(m) > 0 AND var_samp(r) > 0
            THEN covar_samp(r, m) * covar_samp(r, m) / (var_samp(m) * var_samp(r)) END AS r2
FROM obs GROUP BY strategy
