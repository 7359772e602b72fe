-- Next-month return of each target book less 0.2% of its one-way turnover, the first book bought from cash.
WITH latest_w AS (
    SELECT portfolio_id, as_of, asset_id, weight,
           row_number() OVER (PARTITION BY portfolio_id, as_of, asset_id
                              ORDER BY submitted_at DESC, weight DESC NULLS LAST) AS rn
    FROM target_weights
), holdings AS (
    SELECT portfolio_id, year(as_of) * 12 + month(as_of) - 1 AS period, asset_id, weight
    FROM latest_w WHERE rn = 1 AND weight IS NOT NULL
), prints AS (
    SELECT DISTINCT trade_id, asset_id, ts, seq, price, qty,
           year(make_timestamp(epoch_us(ts))) * 12 + month(make_timestamp(epoch_us(ts))) - 1 AS period
    FROM trades
    WHERE price > 0 AND qty > 0
), vwaps AS (
    SELECT asset_id, period, sum(price * qty) / sum(qty) AS vwap
    FROM prints GROUP BY asset_id, period
), fwd AS (
    SELECT a.asset_id, a.period, c.vwap / a.vwap - 1 AS fwd
    FROM vwaps a LEFT JOIN vwaps c ON c.asset_id = a.asset_id AND c.period = a.period + 1
), j AS (
    SELECT h.portfolio_id, h.period, h.weight, f.fwd
    FROM holdings h LEFT JOIN fwd f ON f.asset_id = h.asset_id AND f.period = h.period
), gross AS (
    SELECT portfolio_id, period + 1 AS period,
           sum(weight * fwd) FILTER (WHERE fwd IS NOT NULL)
               / nullif(sum(weight) FILTER (WHERE fwd IS NOT NULL), 0) AS ret,
           count(*) AS n_assets, count(fwd) AS n_priced
    FROM j GROUP BY portfolio_id, period
    HAVING count(fwd) > 0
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
SELECT g.portfolio_id, g.period, g.ret AS gross_ret, t.turnover, 0.002::DOUBLE * t.turnover AS cost,
       g.ret - 0.002::DOUBLE * t.turnover AS net_ret
FROM gross g JOIN t ON t.portfolio_id = g.portfolio_id AND t.period = g.period - 1
