-- Annualized return, volatility, Sharpe ratio and maximum drawdown per fund.
WITH funds AS (
    SELECT fund_id, month, min(ret) AS ret FROM fund_returns
    WHERE ret IS NOT NULL GROUP BY fund_id, month
), s AS (
    SELECT fund_id AS series_id, month AS t, ret FROM funds
), wealth AS (
    SELECT *, product(greatest(1 + ret, 0)) OVER (
               PARTITION BY series_id ORDER BY t
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth
    FROM s
), dd AS (
    SELECT *, wealth / greatest(1, max(wealth) OVER (
               PARTITION BY series_id ORDER BY t
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS drawdown
    FROM wealth
)
SELECT series_id AS fund_id,
       count(*) AS n_months,
       pow(product(greatest(1 + ret, 0)), 12.0 / count(*)) - 1 AS ann_return,
       CASE WHEN count(*) >= 2 THEN stddev_samp(ret) * sqrt(12) END AS ann_vol,
       CASE WHEN count(*) >= 2 AND stddev_samp(ret) > 0
            THEN avg(ret) / stddev_samp(ret) * sqrt(12) END AS sharpe,
       min(drawdown) AS max_drawdown
FROM dd GROUP BY series_id
