-- Five-minute bars per asset over prints received at most ten minutes after their time.
WITH prints AS (
    SELECT DISTINCT trade_id, asset_id, ts, seq, price, qty,
           epoch_us(ts) // 300000000 AS slot
    FROM trades
    WHERE price > 0 AND qty > 0 AND recv_ts <= ts + INTERVAL 10 MINUTE
)
SELECT asset_id,
       to_timestamp(slot * 300) AS window_start,
       to_timestamp(slot * 300 + 300) AS window_end,
       first(price ORDER BY ts, seq, price) AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY ts, seq, price) AS close,
       sum(qty) AS volume,
       sum(price * qty) AS notional,
       sum(price * qty) / sum(qty) AS vwap,
       count(*) AS n_trades
FROM prints
GROUP BY asset_id, slot
