WITH prints AS (
    SELECT trade_id, any_value(asset_id) AS asset_id, any_value(ts) AS ts, any_value(seq) AS seq,
           max(price) AS price, max(qty) AS qty
    FROM trades WHERE price > 0 AND qty > 0 GROUP BY trade_id),
placed AS (
    SELECT *, CAST(floor(round(sum(qty) OVER (PARTITION BY asset_id ORDER BY ts, seq, trade_id) - qty, 9)
                         / 10000) AS BIGINT) AS bar
    FROM prints)
SELECT asset_id, bar,
       CAST(min(ts) AS TIMESTAMPTZ) AS start_ts, CAST(max(ts) AS TIMESTAMPTZ) AS end_ts,
       arg_min(price, (ts, seq, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, seq, trade_id)) AS close,
       sum(qty) AS volume, sum(price * qty) / sum(qty) AS vwap, count(*) AS n_trades
FROM placed GROUP BY asset_id, bar
