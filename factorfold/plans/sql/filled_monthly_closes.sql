-- Month-end closes on each asset's gap-free calendar, carried forward at most three months.
WITH prints AS (
    SELECT DISTINCT trade_id, asset_id, ts, seq, price, qty,
           year(make_timestamp(epoch_us(ts))) * 12 + month(make_timestamp(epoch_us(ts))) - 1 AS period
    FROM trades
    WHERE price > 0 AND qty > 0
), closes AS (
    SELECT asset_id, period, last(price ORDER BY ts, seq, price) AS close
    FROM prints GROUP BY asset_id, period
), bounds AS (
    SELECT asset_id, min(period) AS lo, max(period) AS hi FROM closes GROUP BY asset_id
), calendar AS (
    SELECT asset_id, unnest(generate_series(lo, hi)) AS period FROM bounds
), sourced AS (
    SELECT c.asset_id, c.period,
           (SELECT max(s.period) FROM closes s
             WHERE s.asset_id = c.asset_id AND s.period <= c.period) AS src
    FROM calendar c
)
SELECT s.asset_id, s.period, c.close,
       s.period <> s.src AS filled,
       CAST(s.period - s.src AS INTEGER) AS stale
FROM sourced s JOIN closes c ON c.asset_id = s.asset_id AND c.period = s.src
WHERE s.period - s.src <= 3
