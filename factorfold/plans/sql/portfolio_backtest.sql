-- Daily value of each target book, drifting between rebalances, less 0.2% of what is traded.
WITH latest_w AS (
    SELECT portfolio_id, as_of, asset_id, weight,
           row_number() OVER (PARTITION BY portfolio_id, as_of, asset_id
                              ORDER BY submitted_at DESC, weight DESC NULLS LAST) AS rn
    FROM target_weights
), h AS (
    SELECT portfolio_id, year(as_of) * 12 + month(as_of) - 1 AS p, asset_id, weight AS w
    FROM latest_w WHERE rn = 1 AND weight IS NOT NULL
), days AS (
    SELECT day, year(day) * 12 + month(day) - 1 AS p, row_number() OVER (ORDER BY day) AS t
    FROM (SELECT DISTINCT day FROM index_levels WHERE index_code = 'MKT')
), closes AS (
    SELECT asset_id, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day,
           arg_max(price, {'ts': ts, 'seq': seq, 'price': price}) AS close
    FROM trades WHERE price > 0 AND qty > 0 GROUP BY ALL
), grid AS (
    SELECT a.asset_id, d.day, d.p, d.t FROM (SELECT DISTINCT asset_id FROM closes) a CROSS JOIN days d
), c AS (
    SELECT g.asset_id, g.p, g.t, k.close
    FROM grid g ASOF JOIN closes k ON k.asset_id = g.asset_id AND k.day <= g.day
), ends AS (
    SELECT p, max(t) AS t FROM days GROUP BY p
), books AS (
    SELECT b.portfolio_id, b.p, e.t, lead(e.t) OVER (PARTITION BY b.portfolio_id ORDER BY b.p) AS sold
    FROM (SELECT DISTINCT portfolio_id, p FROM h) b JOIN ends e ON e.p = b.p
), held AS (
    SELECT b.portfolio_id, b.t AS bought, b.sold, h.asset_id, h.w, c.close AS base
    FROM books b JOIN h ON h.portfolio_id = b.portfolio_id AND h.p = b.p
    JOIN c ON c.asset_id = h.asset_id AND c.t = b.t
), moves AS (
    SELECT x.portfolio_id, x.bought, c.t, sum(x.w * (c.close / x.base - 1)) AS g
    FROM held x JOIN c ON c.asset_id = x.asset_id AND c.t > x.bought AND (x.sold IS NULL OR c.t <= x.sold)
    GROUP BY ALL
), growth AS (
    SELECT b.portfolio_id, b.t AS bought, b.sold, d.t, 1 + coalesce(m.g, 0) AS g
    FROM books b JOIN days d ON d.t > b.t AND (b.sold IS NULL OR d.t <= b.sold)
    LEFT JOIN moves m ON m.portfolio_id = b.portfolio_id AND m.bought = b.t AND m.t = d.t
), drifted AS (
    SELECT x.portfolio_id, x.sold AS bought, x.asset_id, x.w * c.close / x.base / g.g AS w
    FROM held x JOIN c ON c.asset_id = x.asset_id AND c.t = x.sold
    JOIN growth g ON g.portfolio_id = x.portfolio_id AND g.bought = x.bought AND g.t = x.sold
), changes AS (
    SELECT portfolio_id, bought, asset_id, sum(w) AS w
    FROM (SELECT portfolio_id, bought, asset_id, w FROM held
          UNION ALL SELECT portfolio_id, bought, asset_id, -w FROM drifted)
    GROUP BY ALL
), costs AS (
    SELECT portfolio_id, bought, 0.5::DOUBLE * sum(abs(w)) AS turnover FROM changes GROUP BY ALL
), purchases AS (
    SELECT b.portfolio_id, b.t AS bought, coalesce(k.turnover, 0) AS turnover, coalesce(g.g, 1) AS g,
           product(coalesce(g.g, 1) * (1 - 0.002::DOUBLE * coalesce(k.turnover, 0)))
               OVER (PARTITION BY b.portfolio_id ORDER BY b.t) AS v
    FROM books b LEFT JOIN costs k ON k.portfolio_id = b.portfolio_id AND k.bought = b.t
    LEFT JOIN growth g ON g.portfolio_id = b.portfolio_id AND g.sold = b.t AND g.t = b.t
), path AS (
    SELECT portfolio_id, bought AS t, v, turnover, least(v, g) AS low FROM purchases
    UNION ALL
    SELECT g.portfolio_id, g.t, p.v * g.g, 0, g.g
    FROM growth g JOIN purchases p ON p.portfolio_id = g.portfolio_id AND p.bought = g.bought
    WHERE g.sold IS NULL OR g.t < g.sold
), marked AS (
    SELECT *, min(low) OVER (PARTITION BY portfolio_id ORDER BY t) > 0 AS alive FROM path
)
SELECT m.portfolio_id, d.day, CASE WHEN alive THEN v ELSE 0 END AS value,
       CASE WHEN alive THEN turnover ELSE 0 END AS turnover
FROM marked m JOIN days d ON d.t = m.t
