-- Mean absolute daily return per million traded, per asset and month.
WITH prints AS (
    SELECT DISTINCT trade_id, asset_id, ts, seq, price, qty,
           CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day
    FROM trades
    WHERE price > 0 AND qty > 0
), days AS (
    SELECT asset_id, day, last(price ORDER BY ts, seq, price) AS close, sum(price * qty) AS traded
    FROM prints GROUP BY asset_id, day
), moves AS (
    SELECT asset_id, year(day) * 12 + month(day) - 1 AS period, traded,
           close / lag(close) OVER (PARTITION BY asset_id ORDER BY day) - 1 AS r
    FROM days
)
SELECT asset_id, period, count(r) AS n_days, 1000000 * avg(abs(r) / traded) AS illiquidity
FROM moves GROUP BY asset_id, period
