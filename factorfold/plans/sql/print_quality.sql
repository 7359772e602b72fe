-- Per asset and UTC month: delivered rows, prints, copies, invalid, late and outlying prints.
WITH prints AS (
    SELECT trade_id, any_value(asset_id) AS asset_id, any_value(ts) AS ts,
           any_value(price) AS price, any_value(qty) AS qty, any_value(recv_ts) AS recv_ts,
           count(*) AS copies
    FROM trades GROUP BY trade_id
), flagged AS (
    SELECT *, coalesce(price > 0 AND qty > 0, false) AS valid,
           CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day,
           year(make_timestamp(epoch_us(ts))) * 12 + month(make_timestamp(epoch_us(ts))) - 1 AS period
    FROM prints
), medians AS (
    SELECT asset_id, day, quantile_cont(price, 0.5) AS median
    FROM flagged WHERE valid GROUP BY asset_id, day
)
SELECT f.asset_id, f.period,
       CAST(sum(f.copies) AS BIGINT) AS n_rows,
       count(*) AS n_prints,
       CAST(sum(f.copies) - count(*) AS BIGINT) AS n_copies,
       count(*) FILTER (WHERE NOT f.valid) AS n_invalid,
       count(*) FILTER (WHERE f.valid AND f.recv_ts > f.ts + INTERVAL 10 MINUTE) AS n_late,
       count(*) FILTER (WHERE f.valid AND (f.price > 5 * m.median OR f.price < m.median / 5))
           AS n_outliers
FROM flagged f LEFT JOIN medians m ON m.asset_id = f.asset_id AND m.day = f.day
GROUP BY f.asset_id, f.period
