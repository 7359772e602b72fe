-- Sector allocation and stock selection effects of each target book against its market in the next month.
WITH prints AS (
    SELECT DISTINCT trade_id, asset_id, ts, seq, price, qty,
           year(make_timestamp(epoch_us(ts))) * 12 + month(make_timestamp(epoch_us(ts))) - 1 AS period
    FROM trades
    WHERE price > 0 AND qty > 0
), closes AS (
    SELECT asset_id, period, last(price ORDER BY ts, seq, price) AS close
    FROM prints GROUP BY asset_id, period
), rows_e AS (
    SELECT *, CAST(make_date(CAST((period + 1) // 12 AS INTEGER),
                             CAST((period + 1) % 12 + 1 AS INTEGER), 1) AS TIMESTAMP) AS month_end
    FROM closes
), candidates AS (
    SELECT r.asset_id, r.period, f.report_id, f.fiscal_end, f.book_equity, f.shares_out,
           row_number() OVER (PARTITION BY r.asset_id, r.period
                              ORDER BY f.known_at DESC, f.fiscal_end DESC, f.report_id DESC) AS rn
    FROM rows_e r
    JOIN fundamentals f
      ON f.asset_id = r.asset_id
     AND make_timestamp(epoch_us(f.known_at)) < r.month_end
     AND make_timestamp(epoch_us(f.known_at)) >= r.month_end - INTERVAL 365 DAY
), panel AS (
    SELECT r.asset_id, r.period, a.currency, a.sector, r.close * c.shares_out AS size,
           n.close / r.close - 1 AS f
    FROM rows_e r
    JOIN rows_e n ON n.asset_id = r.asset_id AND n.period = r.period + 1
    JOIN assets a ON a.asset_id = r.asset_id
    LEFT JOIN candidates c ON c.asset_id = r.asset_id AND c.period = r.period AND c.rn = 1
), latest_w AS (
    SELECT portfolio_id, year(as_of) * 12 + month(as_of) - 1 AS period, asset_id, weight AS w,
           row_number() OVER (PARTITION BY portfolio_id, as_of, asset_id
                              ORDER BY submitted_at DESC, weight DESC NULLS LAST) AS rn
    FROM target_weights
), held AS (
    SELECT w.portfolio_id, p.period, p.currency, p.sector, w.w, p.f
    FROM latest_w w JOIN panel p ON p.asset_id = w.asset_id AND p.period = w.period
    WHERE w.rn = 1 AND w.w IS NOT NULL
), totals AS (
    SELECT portfolio_id, period, currency, sum(w) AS total FROM held GROUP BY ALL HAVING round(sum(w), 9) != 0
), book AS (
    SELECT h.portfolio_id, h.period, h.currency, h.sector, sum(h.w) / t.total AS w, sum(h.w * h.f) / t.total AS wf
    FROM held h JOIN totals t USING (portfolio_id, period, currency)
    GROUP BY h.portfolio_id, h.period, h.currency, h.sector, t.total
), market AS (
    SELECT period, currency, sum(size) AS size, sum(size * f) / sum(size) AS r
    FROM panel WHERE size > 0 GROUP BY ALL
), sectors AS (
    SELECT period, currency, sector, sum(size) AS size, sum(size * f) / sum(size) AS m
    FROM panel WHERE size > 0 GROUP BY ALL
), names AS (
    SELECT portfolio_id, period, currency, sector FROM book
    UNION SELECT portfolio_id, period, currency, sector FROM totals JOIN sectors USING (period, currency)
), sides AS (
    SELECT n.*, coalesce(b.w, 0) AS w, coalesce(b.wf, 0) AS wf, coalesce(s.size / k.size, 0) AS mw,
           coalesce(s.m, k.r) AS m, k.r
    FROM names n JOIN market k ON k.period = n.period AND k.currency = n.currency
    LEFT JOIN book b ON b.portfolio_id = n.portfolio_id AND b.period = n.period AND b.currency = n.currency
                    AND b.sector IS NOT DISTINCT FROM n.sector
    LEFT JOIN sectors s ON s.period = n.period AND s.currency = n.currency
                       AND s.sector IS NOT DISTINCT FROM n.sector
)
SELECT portfolio_id, period + 1 AS period, currency, sector, w AS book_weight, mw AS market_weight,
       round((w - mw) * (m - r), 12) AS allocation, round(wf - w * m, 12) AS selection
FROM sides
