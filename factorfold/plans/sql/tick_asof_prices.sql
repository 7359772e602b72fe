WITH prints AS (
    SELECT trade_id, any_value(asset_id) AS asset_id, any_value(ts) AS ts, any_value(seq) AS seq,
           max(price) AS price
    FROM trades WHERE price > 0 AND qty > 0 GROUP BY trade_id),
fund AS (
    SELECT ts, arg_max(price, (seq, price)) AS price FROM prints WHERE asset_id = 1000000 GROUP BY ts)
SELECT p.trade_id, p.asset_id, CAST(p.ts AS TIMESTAMPTZ) AS ts, p.price,
       CAST(f.ts AS TIMESTAMPTZ) AS fund_ts, f.price AS fund_price
FROM prints p ASOF LEFT JOIN fund f ON p.ts >= f.ts
WHERE p.asset_id <> 1000000
