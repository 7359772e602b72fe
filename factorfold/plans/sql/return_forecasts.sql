-- Walk-forward forecasts of next-month returns: per month, least squares on the 36 months before by successive orthogonalization.
WITH named AS (
    SELECT asset_id, as_of, lower(trim(signal)) AS name, value, sent_at FROM signals
), latest AS (
    SELECT asset_id, as_of, name, value,
           row_number() OVER (PARTITION BY asset_id, as_of, name
                              ORDER BY sent_at DESC, value DESC NULLS LAST) AS rn
    FROM named
), kept AS (
    SELECT asset_id, year(as_of) * 12 + month(as_of) - 1 AS period, name, value
    FROM latest WHERE rn = 1 AND value IS NOT NULL
), five AS (
    SELECT * FROM kept WHERE name IN ('value', 'quality', 'growth', 'low_risk', 'sentiment')
), q AS (
    SELECT period, name, quantile_cont(value, 0.01) AS lo, quantile_cont(value, 0.99) AS hi
    FROM five GROUP BY period, name
), clipped AS (
    SELECT f.asset_id, f.period, f.name, least(greatest(f.value, q.lo), q.hi) AS x
    FROM five f JOIN q ON q.period = f.period AND q.name = f.name
), st AS (
    SELECT period, name, count(*) AS n, avg(x) AS mu, stddev_samp(x) AS sd
    FROM clipped GROUP BY period, name
), z AS (
    SELECT c.asset_id, c.period, c.name,
           CASE WHEN st.n >= 2 AND st.sd > 0 THEN (c.x - st.mu) / st.sd END AS z
    FROM clipped c JOIN st ON st.period = c.period AND st.name = c.name
), wide AS (
    SELECT asset_id, period,
           max(z) FILTER (WHERE name = 'value') AS a, max(z) FILTER (WHERE name = 'quality') AS b,
           max(z) FILTER (WHERE name = 'growth') AS c, max(z) FILTER (WHERE name = 'low_risk') AS d,
           max(z) FILTER (WHERE name = 'sentiment') AS e
    FROM z GROUP BY asset_id, period HAVING count(z) = 5
), prints AS (
    SELECT DISTINCT trade_id, asset_id, ts, seq, price, qty,
           year(make_timestamp(epoch_us(ts))) * 12 + month(make_timestamp(epoch_us(ts))) - 1 AS period
    FROM trades WHERE price > 0 AND qty > 0
), vwaps AS (
    SELECT asset_id, period, sum(price * qty) / sum(qty) AS vwap FROM prints GROUP BY asset_id, period
), obs AS (
    SELECT w.*, n.vwap / v.vwap - 1 AS fwd
    FROM wide w LEFT JOIN vwaps v ON v.asset_id = w.asset_id AND v.period = w.period
    LEFT JOIN vwaps n ON n.asset_id = w.asset_id AND n.period = w.period + 1
), months AS (
    SELECT DISTINCT period AS p FROM obs
    WHERE period >= (SELECT min(period) + 36 FROM obs WHERE fwd IS NOT NULL)
), s AS (
    SELECT m.p, o.*, o.period < m.p AS past
    FROM months m JOIN obs o ON o.period BETWEEN m.p - 36 AND m.p
    WHERE o.period = m.p OR o.fwd IS NOT NULL
), s0 AS (
    SELECT p, asset_id, past, fwd, count(*) FILTER (WHERE past) OVER w AS n,
           a - avg(a) FILTER (WHERE past) OVER w AS a, b - avg(b) FILTER (WHERE past) OVER w AS b,
           c - avg(c) FILTER (WHERE past) OVER w AS c, d - avg(d) FILTER (WHERE past) OVER w AS d,
           e - avg(e) FILTER (WHERE past) OVER w AS e,
           fwd - avg(fwd) FILTER (WHERE past) OVER w AS y, avg(fwd) FILTER (WHERE past) OVER w AS f
    FROM s WINDOW w AS (PARTITION BY p)
), v1 AS (
    SELECT *, sum(a * a) FILTER (WHERE past) OVER (PARTITION BY p) AS ss FROM s0
), s1 AS (
    SELECT p, asset_id, past, fwd, n, y,
           b - a * sum(b * a) FILTER (WHERE past) OVER w / ss AS b,
           c - a * sum(c * a) FILTER (WHERE past) OVER w / ss AS c,
           d - a * sum(d * a) FILTER (WHERE past) OVER w / ss AS d,
           e - a * sum(e * a) FILTER (WHERE past) OVER w / ss AS e,
           CASE WHEN ss > 1e-9 * n THEN f + a * sum(y * a) FILTER (WHERE past) OVER w / ss END AS f
    FROM v1 WINDOW w AS (PARTITION BY p)
), v2 AS (
    SELECT *, sum(b * b) FILTER (WHERE past) OVER (PARTITION BY p) AS ss FROM s1
), s2 AS (
    SELECT p, asset_id, past, fwd, n, y,
           c - b * sum(c * b) FILTER (WHERE past) OVER w / ss AS c,
           d - b * sum(d * b) FILTER (WHERE past) OVER w / ss AS d,
           e - b * sum(e * b) FILTER (WHERE past) OVER w / ss AS e,
           CASE WHEN ss > 1e-9 * n THEN f + b * sum(y * b) FILTER (WHERE past) OVER w / ss END AS f
    FROM v2 WINDOW w AS (PARTITION BY p)
), v3 AS (
    SELECT *, sum(c * c) FILTER (WHERE past) OVER (PARTITION BY p) AS ss FROM s2
), s3 AS (
    SELECT p, asset_id, past, fwd, n, y,
           d - c * sum(d * c) FILTER (WHERE past) OVER w / ss AS d,
           e - c * sum(e * c) FILTER (WHERE past) OVER w / ss AS e,
           CASE WHEN ss > 1e-9 * n THEN f + c * sum(y * c) FILTER (WHERE past) OVER w / ss END AS f
    FROM v3 WINDOW w AS (PARTITION BY p)
), v4 AS (
    SELECT *, sum(d * d) FILTER (WHERE past) OVER (PARTITION BY p) AS ss FROM s3
), s4 AS (
    SELECT p, asset_id, past, fwd, n, y,
           e - d * sum(e * d) FILTER (WHERE past) OVER w / ss AS e,
           CASE WHEN ss > 1e-9 * n THEN f + d * sum(y * d) FILTER (WHERE past) OVER w / ss END AS f
    FROM v4 WINDOW w AS (PARTITION BY p)
), v5 AS (
    SELECT *, sum(e * e) FILTER (WHERE past) OVER (PARTITION BY p) AS ss FROM s4
), s5 AS (
    SELECT p, asset_id, past, fwd, n, y,
           CASE WHEN ss > 1e-9 * n THEN f + e * sum(y * e) FILTER (WHERE past) OVER w / ss END AS f
    FROM v5 WINDOW w AS (PARTITION BY p)
)
SELECT asset_id, p AS period, f AS forecast, n AS n_train, fwd AS fwd_ret FROM s5 WHERE NOT past
