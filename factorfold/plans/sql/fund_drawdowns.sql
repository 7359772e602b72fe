-- Cumulative wealth and drawdown from the running peak per fund and month.
WITH funds AS (
    SELECT fund_id, month, min(ret) AS ret FROM fund_returns
    WHERE ret IS NOT NULL GROUP BY fund_id, month
), w AS (
    SELECT *, product(greatest(1 + ret, 0)) OVER (
               PARTITION BY fund_id ORDER BY month
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth
    FROM funds
)
SELECT fund_id, month, ret, wealth,
       wealth / greatest(1, max(wealth) OVER (
           PARTITION BY fund_id ORDER BY month
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS drawdown
FROM w
