-- Alpha, beta and R-squared of each fund's monthly returns on the broad market index.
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
    SELECT f.fund_id, f.r, m.m FROM funds f JOIN mkt m ON m.period = f.period
)
SELECT fund_id,
       count(*) AS n_obs,
       CASE WHEN count(*) >= 2 AND var_samp(m) > 0
            THEN avg(r) - covar_samp(r, m) / var_samp(m) * avg(m) END AS alpha,
       CASE WHEN count(*) >= 2 AND var_samp(m) > 0
            THEN covar_samp(r, m) / var_samp(m) END AS beta,
       CASE WHEN count(*) >= 2 AND var_samp(m) > 0 AND var_samp(r) > 0
            THEN covar_samp(r, m) * covar_samp(r, m) / (var_samp(m) * var_samp(r)) END AS r2
FROM obs GROUP BY fund_id
