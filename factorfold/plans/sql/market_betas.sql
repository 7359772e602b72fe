-- Alpha, beta and R-squared of monthly close-to-close returns on the broad market index.
WITH prints AS (
    SELECT DISTINCT trade_id, asset_id, ts, seq, price, qty,
           year(make_timestamp(epoch_us(ts))) * 12 + month(make_timestamp(epoch_us(ts))) - 1 AS period
    FROM trades
    WHERE price > 0 AND qty > 0
), closes AS (
    SELECT asset_id, period, last(price ORDER BY ts, seq, price) AS close
    FROM prints GROUP BY asset_id, period
), rets AS (
    SELECT a.asset_id, a.period, a.close / b.close - 1 AS r
    FROM closes a
    JOIN closes b ON b.asset_id = a.asset_id AND b.period = a.period - 1
), mkt_close AS (
    SELECT year(day) * 12 + month(day) - 1 AS period, arg_max(close, day) AS close
    FROM index_levels
    WHERE index_code = 'MKT' AND close IS NOT NULL
    GROUP BY 1
), mkt AS (
    SELECT a.period, a.close / b.close - 1 AS m
    FROM mkt_close a JOIN mkt_close b ON b.period = a.period - 1
), obs AS (
    SELECT r.asset_id, r.r, m.m FROM rets r JOIN mkt m ON m.period = r.period
    WHERE r.r IS NOT NULL AND m.m IS NOT NULL
)
SELECT asset_id,
       count(*) AS n_obs,
       CASE WHEN count(*) >= 2 AND var_samp(m) > 0
            THEN avg(r) - covar_samp(r, m) / var_samp(m) * avg(m) END AS alpha,
       CASE WHEN count(*) >= 2 AND var_samp(m) > 0
            THEN covar_samp(r, m) / var_samp(m) END AS beta,
       CASE WHEN count(*) >= 2 AND var_samp(m) > 0 AND var_samp(r) > 0
            THEN corr(r, m) * corr(r, m) END AS r2
FROM obs GROUP BY asset_id
