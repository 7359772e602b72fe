-- Twelve-month momentum skipping the latest month: V[p-1] / V[p-12] - 1.
WITH prints AS (
    SELECT DISTINCT trade_id, asset_id, ts, seq, price, qty,
           year(make_timestamp(epoch_us(ts))) * 12 + month(make_timestamp(epoch_us(ts))) - 1 AS period
    FROM trades
    WHERE price > 0 AND qty > 0
), vwaps AS (
    SELECT asset_id, period, sum(price * qty) / sum(qty) AS vwap
    FROM prints GROUP BY asset_id, period
)
SELECT a.asset_id, a.period, b.vwap / c.vwap - 1 AS momentum
FROM vwaps a
LEFT JOIN vwaps b ON b.asset_id = a.asset_id AND b.period = a.period - 1
LEFT JOIN vwaps c ON c.asset_id = a.asset_id AND c.period = a.period - 12
