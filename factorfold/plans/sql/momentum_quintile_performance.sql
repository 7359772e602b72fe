-- Annualized return, volatility, Sharpe ratio and maximum drawdown of each momentum quintile.
WITH prints AS (
    SELECT DISTINCT trade_id, asset_id, ts, seq, price, qty,
           year(make_timestamp(epoch_us(ts))) * 12 + month(make_timestamp(epoch_us(ts))) - 1 AS period
    FROM trades
    WHERE price > 0 AND qty > 0
), vwaps AS (
    SELECT asset_id, period, sum(price * qty) / sum(qty) AS vwap
    FROM prints GROUP BY asset_id, period
), mom AS (
    SELECT a.asset_id, a.period, b.vwap / c.vwap - 1 AS momentum, d.vwap / a.vwap - 1 AS fwd
    FROM vwaps a
    LEFT JOIN vwaps b ON b.asset_id = a.asset_id AND b.period = a.period - 1
    LEFT JOIN vwaps c ON c.asset_id = a.asset_id AND c.period = a.period - 12
    LEFT JOIN vwaps d ON d.asset_id = a.asset_id AND d.period = a.period + 1
), buckets AS (
    SELECT asset_id, period, fwd,
           ntile(5) OVER (PARTITION BY period ORDER BY round(momentum, 9), asset_id) AS bucket
    FROM mom WHERE momentum IS NOT NULL
), series AS (
    SELECT CAST(bucket AS INTEGER) AS portfolio_id, period + 1 AS period, avg(fwd) AS ret
    FROM buckets GROUP BY bucket, period HAVING count(fwd) > 0
), s AS (
    SELECT portfolio_id AS series_id, period AS t, ret FROM series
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
SELECT series_id AS portfolio_id,
       count(*) AS n_months,
       pow(product(greatest(1 + ret, 0)), 12.0 / count(*)) - 1 AS ann_return,
       CASE WHEN count(*) >= 2 THEN stddev_samp(ret) * sqrt(12) END AS ann_vol,
       CASE WHEN count(*) >= 2 AND stddev_samp(ret) > 0
            THEN avg(ret) / stddev_samp(ret) * sqrt(12) END AS sharpe,
       min(drawdown) AS max_drawdown
FROM dd GROUP BY series_id
