-- Per fund: mean monthly return over the broad market, tracking error, information ratio.
WITH funds AS (
    SELECT fund_id, year(month) * 12 + month(month) - 1 AS period, min(ret) AS r
    FROM fund_returns WHERE ret IS NOT NULL GROUP BY fund_id, month
), mkt_close AS (
    SELECT year(day) * 12 + month(day) - 1 AS period, arg_max(close, day) AS close
    FROM index_levels
    WHERE index_code = 'MKT' AND close IS NOT NULL
    GROUP BY 1
), mkt AS (
    SELECT a.period, a.close / b.close - 1 AS m
    FROM mkt_close a JOIN mkt_close b ON b.period = a.period - 1
), obs AS (
    SELECT f.fund_id, f.r - m.m AS a FROM funds f JOIN mkt m ON m.period = f.period
)
SELECT fund_id,
       count(*) AS n_obs,
       avg(a) AS mean_active,
       CASE WHEN count(*) >= 2 THEN stddev_samp(a) * sqrt(12) END AS tracking_error,
       CASE WHEN count(*) >= 2 AND stddev_samp(a) > 0
            THEN avg(a) / stddev_samp(a) * sqrt(12) END AS information_ratio
FROM obs GROUP BY fund_id
