-- Trailing twelve-month mean and sample deviation of monthly VWAP returns.
WITH prints AS (
    SELECT DISTINCT trade_id, asset_id, ts, seq, price, qty,
           year(make_timestamp(epoch_us(ts))) * 12 + month(make_timestamp(epoch_us(ts))) - 1 AS period
    FROM trades
    WHERE price > 0 AND qty > 0
), vwaps AS (
    SELECT asset_id, period, sum(price * qty) / sum(qty) AS vwap
    FROM prints GROUP BY asset_id, period
), rets AS (
    SELECT a.asset_id, a.period, a.vwap / b.vwap - 1 AS ret
    FROM vwaps a
    LEFT JOIN vwaps b ON b.asset_id = a.asset_id AND b.period = a.period - 1
)
SELECT a.asset_id, a.period, a.ret,
       CASE WHEN count(b.ret) = 12 THEN avg(b.ret) END AS mean_12,
       CASE WHEN count(b.ret) = 12 THEN stddev_samp(b.ret) END AS sd_12
FROM rets a
LEFT JOIN rets b ON b.asset_id = a.asset_id AND b.period BETWEEN a.period - 11 AND a.period
GROUP BY a.asset_id, a.period, a.ret
