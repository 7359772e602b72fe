-- Monthly one-way turnover of each equal-weighted momentum quintile.
WITH prints AS (
    SELECT DISTINCT trade_id, asset_id, ts, seq, price, qty,
           year(make_timestamp(epoch_us(ts))) * 12 + month(make_timestamp(epoch_us(ts))) - 1 AS period
    FROM trades
    WHERE price > 0 AND qty > 0
), vwaps AS (
    SELECT asset_id, period, sum(price * qty) / sum(qty) AS vwap
    FROM prints GROUP BY asset_id, period
), mom AS (
    SELECT a.asset_id, a.period, b.vwap / c.vwap - 1 AS momentum, d.vwap / a.vwap - 1 AS fwd
    FROM vwaps a
    LEFT JOIN vwaps b ON b.asset_id = a.asset_id AND b.period = a.period - 1
    LEFT JOIN vwaps c ON c.asset_id = a.asset_id AND c.period = a.period - 12
    LEFT JOIN vwaps d ON d.asset_id = a.asset_id AND d.period = a.period + 1
), buckets AS (
    SELECT asset_id, period, fwd,
           ntile(5) OVER (PARTITION BY period ORDER BY round(momentum, 9), asset_id) AS bucket
    FROM mom WHERE momentum IS NOT NULL
), h AS (
    SELECT CAST(bucket AS INTEGER) AS portfolio_id, period, asset_id,
           1.0 / count(*) OVER (PARTITION BY period, bucket) AS w
    FROM buckets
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
