WITH ticks AS (
    SELECT asset_id, CAST(year(ts) * 12 + month(ts) - 1 AS BIGINT) AS period, ts,
           arg_max(price, (seq, price)) AS price
    FROM trades WHERE price > 0 AND qty > 0 GROUP BY ALL),
changes AS (
    SELECT asset_id, period, lag(ts) OVER w AS s, ts AS t, ln(price / lag(price) OVER w) AS x
    FROM ticks WINDOW w AS (PARTITION BY asset_id, period ORDER BY ts)),
fund AS (SELECT * FROM changes WHERE asset_id = 1000000 AND s IS NOT NULL),
own AS (SELECT * FROM changes WHERE asset_id <> 1000000 AND s IS NOT NULL),
pairs AS (
    SELECT o.asset_id, o.period, sum(o.x * f.x) AS covariance
    FROM own o JOIN fund f ON f.period = o.period AND f.s < o.t AND f.t > o.s
    GROUP BY ALL)
SELECT o.asset_id, o.period, count(*) AS n_changes,
       round(coalesce(any_value(p.covariance), 0), 12) AS covariance
FROM own o LEFT JOIN pairs p USING (asset_id, period)
WHERE o.period IN (SELECT period FROM fund)
GROUP BY ALL
