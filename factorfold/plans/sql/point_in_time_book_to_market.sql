-- Month-end close with the latest accounts published before the month ends (within 365 days).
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
)
SELECT r.asset_id, r.period, r.close, c.report_id, c.fiscal_end, c.book_equity, c.shares_out,
       CASE WHEN c.shares_out > 0 THEN c.book_equity / (r.close * c.shares_out) END
           AS book_to_market
FROM rows_e r
LEFT JOIN candidates c ON c.asset_id = r.asset_id AND c.period = r.period AND c.rn = 1
