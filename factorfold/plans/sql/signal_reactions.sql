-- Price move from the hour before each vendor signal's delivery to the hour after it.
WITH prints AS (
    SELECT DISTINCT trade_id, asset_id, make_timestamp(epoch_us(ts)) AS ts, seq, price
    FROM trades
    WHERE price > 0 AND qty > 0 AND recv_ts <= ts + INTERVAL 10 MINUTE
), deliveries AS (
    SELECT asset_id, as_of, lower(trim(signal)) AS signal, make_timestamp(epoch_us(sent_at)) AS sent,
           max(value) AS value
    FROM signals GROUP BY ALL
), near AS (
    SELECT d.*, p.price, p.ts >= d.sent AS after, {'ts': p.ts, 'seq': p.seq, 'price': p.price} AS tick
    FROM deliveries d JOIN prints p
      ON p.asset_id = d.asset_id AND p.ts >= d.sent - INTERVAL 1 HOUR AND p.ts < d.sent + INTERVAL 1 HOUR
)
SELECT asset_id, as_of, signal, make_timestamptz(epoch_us(sent)) AS sent_at, value,
       arg_max(price, tick) FILTER (WHERE after) / arg_max(price, tick) FILTER (WHERE NOT after) - 1 AS move,
       count(*) FILTER (WHERE after) AS n_trades
FROM near GROUP BY asset_id, as_of, signal, sent, value
HAVING count(*) FILTER (WHERE after) > 0 AND count(*) FILTER (WHERE NOT after) > 0
