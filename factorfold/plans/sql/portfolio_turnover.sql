-- One-way turnover of each book's target weights between consecutive rebalances.
WITH latest_w AS (
    SELECT portfolio_id, as_of, asset_id, weight,
           row_number() OVER (PARTITION BY portfolio_id, as_of, asset_id
                              ORDER BY submitted_at DESC, weight DESC NULLS LAST) AS rn
    FROM target_weights
), holdings AS (
    SELECT portfolio_id, year(as_of) * 12 + month(as_of) - 1 AS period, asset_id, weight
    FROM latest_w WHERE rn = 1 AND weight IS NOT NULL
), h AS (
    SELECT portfolio_id, period, asset_id, weight AS w FROM holdings
), periods AS (
    SELECT DISTINCT portfolio_id, period FROM h
), links AS (
    SELECT portfolio_id, period,
           lag(period) OVER (PARTITION BY portfolio_id ORDER BY period) AS prev_period
    FROM periods
), cur AS (
    SELECT l.portfolio_id, l.period, h.asset_id, h.w
    FROM links l JOIN h ON h.portfolio_id = l.portfolio_id AND h.period = l.period
), prv AS (
    SELECT l.portfolio_id, l.period, h.asset_id, h.w
    FROM links l JOIN h ON h.portfolio_id = l.portfolio_id AND h.period = l.prev_period
), diffs AS (
    SELECT coalesce(cur.portfolio_id, prv.portfolio_id) AS portfolio_id,
           coalesce(cur.period, prv.period) AS period,
           abs(coalesce(cur.w, 0) - coalesce(prv.w, 0)) AS d
    FROM cur FULL OUTER JOIN prv
      ON cur.portfolio_id = prv.portfolio_id AND cur.period = prv.period
     AND cur.asset_id = prv.asset_id
), t AS (
    SELECT portfolio_id, period, 0.5 * sum(d) AS turnover FROM diffs GROUP BY portfolio_id, period
)
SELECT l.portfolio_id, l.period, l.prev_period,
       CASE WHEN l.prev_period IS NOT NULL THEN t.turnover END AS turnover
FROM links l LEFT JOIN t ON t.portfolio_id = l.portfolio_id AND t.period = l.period
