-- Composite of five vendor signals, each winsorized at 1%/99% and z-scored per month.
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
), five AS (
    SELECT * FROM kept WHERE name IN ('value', 'quality', 'growth', 'low_risk', 'sentiment')
), q AS (
    SELECT period, name, quantile_cont(value, 0.01) AS lo, quantile_cont(value, 0.99) AS hi
    FROM five GROUP BY period, name
), clipped AS (
    SELECT f.asset_id, f.period, f.name, least(greatest(f.value, q.lo), q.hi) AS x
    FROM five f JOIN q ON q.period = f.period AND q.name = f.name
), st AS (
    SELECT period, name, count(*) AS n, avg(x) AS mu, stddev_samp(x) AS sd
    FROM clipped GROUP BY period, name
), z AS (
    SELECT c.asset_id, c.period,
           CASE WHEN st.n >= 2 AND st.sd > 0 THEN (c.x - st.mu) / st.sd END AS z
    FROM clipped c JOIN st ON st.period = c.period AND st.name = c.name
)
SELECT asset_id, period,
       CASE WHEN count(z) = 5 THEN 0.2 * sum(z) END AS score,
       CAST(count(z) AS INTEGER) AS n_signals
FROM z GROUP BY asset_id, period
