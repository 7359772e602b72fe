-- Daily OHLC bars per asset from prints counted once, with positive price and quantity.
WITH prints AS (
    SELECT DISTINCT trade_id, asset_id, ts, seq, price, qty, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day
    FROM trades
    WHERE price > 0 AND qty > 0
)
SELECT asset_id, day,
       first(price ORDER BY ts, seq, price) AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY ts, seq, price) AS close,
       sum(qty) AS volume,
       sum(price * qty) AS notional,
       sum(price * qty) / sum(qty) AS vwap,
       count(*) AS n_trades
FROM prints
GROUP BY asset_id, day
