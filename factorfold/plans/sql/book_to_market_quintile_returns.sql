-- Next-month returns of five equal-weighted portfolios sorted on point-in-time book-to-market.
WITH prints AS (
    SELECT DISTINCT trade_id, asset_id, ts, seq, price, qty,
           year(make_timestamp(epoch_us(ts))) * 12 + month(make_timestamp(epoch_us(ts))) - 1 AS period
    FROM trades
    WHERE price > 0 AND qty > 0
), bars AS (
    SELECT asset_id, period,
           last(price ORDER BY ts, seq, price) AS close,
           sum(price * qty) / sum(qty) AS vwap
    FROM prints GROUP BY asset_id, period
), rows_e AS (
    SELECT a.asset_id, a.period, a.close, c.vwap / a.vwap - 1 AS fwd,
           CAST(make_date(CAST((a.period + 1) // 12 AS INTEGER),
                          CAST((a.period + 1) % 12 + 1 AS INTEGER), 1) AS TIMESTAMP) AS month_end
    FROM bars a LEFT JOIN bars c ON c.asset_id = a.asset_id AND c.period = a.period + 1
), candidates AS (
    SELECT r.asset_id, r.period, f.book_equity, f.shares_out,
           row_number() OVER (PARTITION BY r.asset_id, r.period
                              ORDER BY f.known_at DESC, f.fiscal_end DESC, f.report_id DESC) AS rn
    FROM rows_e r
    JOIN fundamentals f
      ON f.asset_id = r.asset_id
     AND make_timestamp(epoch_us(f.known_at)) < r.month_end
     AND make_timestamp(epoch_us(f.known_at)) >= r.month_end - INTERVAL 365 DAY
), b2m AS (
    SELECT r.asset_id, r.period, r.fwd,
           CASE WHEN c.shares_out > 0 THEN c.book_equity / (r.close * c.shares_out) END AS bm
    FROM rows_e r
    LEFT JOIN candidates c ON c.asset_id = r.asset_id AND c.period = r.period AND c.rn = 1
), buckets AS (
    SELECT asset_id, period, fwd,
           ntile(5) OVER (PARTITION BY period ORDER BY round(bm, 9), asset_id) AS bucket
    FROM b2m WHERE bm IS NOT NULL
)
SELECT CAST(bucket AS INTEGER) AS portfolio_id, period + 1 AS period,
       avg(fwd) AS ret, count(*) AS n_assets, count(fwd) AS n_priced
FROM buckets
GROUP BY bucket, period
HAVING count(fwd) > 0
