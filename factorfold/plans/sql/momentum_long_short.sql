-- Monthly return of the winners' momentum quintile minus the losers'.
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
    SELECT bucket, period + 1 AS period, avg(fwd) AS ret
    FROM buckets
    GROUP BY bucket, period
    HAVING count(fwd) > 0
)
SELECT l.period, l.ret AS long_ret, s.ret AS short_ret, l.ret - s.ret AS spread
FROM series l JOIN series s ON s.period = l.period AND s.bucket = 1
WHERE l.bucket = 5
