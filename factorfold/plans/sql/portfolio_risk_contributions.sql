-- What each holding adds to the daily volatility of its target book over the past 260 trading days.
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
), r AS (
    SELECT b.asset_id, b.t, b.close / a.close - 1 AS r
    FROM c a JOIN c b ON b.asset_id = a.asset_id AND b.t = a.t + 1
), ends AS (
    SELECT b.p, max(d.t) AS t FROM (SELECT DISTINCT p FROM h) b JOIN days d ON d.p <= b.p
    GROUP BY b.p HAVING max(d.t) > 260
), moves AS (
    SELECT h.portfolio_id, h.p, h.asset_id, h.w, d.t, coalesce(r.r, 0) AS r
    FROM h JOIN ends e ON e.p = h.p JOIN days d ON d.t BETWEEN e.t - 259 AND e.t
    LEFT JOIN r ON r.asset_id = h.asset_id AND r.t = d.t
), books AS (
    SELECT portfolio_id, p, t, sum(w * r) AS b FROM moves GROUP BY ALL
), risks AS (
    SELECT portfolio_id, p, CASE WHEN stddev_samp(b) > 1e-10 THEN stddev_samp(b) END AS risk
    FROM books GROUP BY ALL
), parts AS (
    SELECT m.portfolio_id, m.p, m.asset_id, m.w, stddev_samp(m.r) AS volatility, covar_samp(m.r, b.b) AS c
    FROM moves m JOIN books b ON b.portfolio_id = m.portfolio_id AND b.p = m.p AND b.t = m.t
    GROUP BY ALL
)
SELECT portfolio_id, p AS period, asset_id, w AS weight, volatility,
       w * c / risk AS contribution, w * c / risk / risk AS share
FROM parts JOIN risks USING (portfolio_id, p)
