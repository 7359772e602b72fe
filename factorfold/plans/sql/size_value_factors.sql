-- Small-minus-big and high-minus-low returns per currency from a two-by-three sort.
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
), known AS (
    SELECT r.asset_id, r.period, r.close, c.report_id, c.fiscal_end, c.book_equity, c.shares_out,
           CASE WHEN c.shares_out > 0 THEN c.book_equity / (r.close * c.shares_out) END
               AS book_to_market
    FROM rows_e r
    LEFT JOIN candidates c ON c.asset_id = r.asset_id AND c.period = r.period AND c.rn = 1
), sized AS (
    SELECT k.asset_id, a.currency, k.period, k.book_to_market, k.close * k.shares_out AS size,
           c.close / k.close - 1 AS fwd
    FROM known k JOIN assets a ON a.asset_id = k.asset_id
    LEFT JOIN closes c ON c.asset_id = k.asset_id AND c.period = k.period + 1
    WHERE k.close * k.shares_out > 0 AND k.book_to_market > 0
), ranked AS (
    SELECT *, count(*) OVER month AS n,
           row_number() OVER (PARTITION BY currency, period ORDER BY size, asset_id) AS by_size,
           row_number() OVER (PARTITION BY currency, period ORDER BY book_to_market, asset_id) AS by_value
    FROM sized WINDOW month AS (PARTITION BY currency, period)
), placed AS (
    SELECT *, CASE WHEN 2 * by_size <= n + 1 THEN 's' ELSE 'b' END
           || CASE WHEN 10 * by_value <= 3 * n THEN 'l' WHEN 10 * by_value > 7 * n THEN 'h' ELSE 'm' END AS cell
    FROM ranked
), cells AS (
    SELECT currency, period, cell, count(*) AS n_assets, count(fwd) AS n_priced,
           sum(size * fwd) / sum(size) FILTER (WHERE fwd IS NOT NULL) AS ret
    FROM placed GROUP BY currency, period, cell
), wide AS (
    SELECT currency, period, sum(n_assets) AS n_assets, sum(n_priced) AS n_priced,
           max(ret) FILTER (WHERE cell = 'sl') AS sl, max(ret) FILTER (WHERE cell = 'sm') AS sm,
           max(ret) FILTER (WHERE cell = 'sh') AS sh, max(ret) FILTER (WHERE cell = 'bl') AS bl,
           max(ret) FILTER (WHERE cell = 'bm') AS bm, max(ret) FILTER (WHERE cell = 'bh') AS bh
    FROM cells GROUP BY currency, period
)
SELECT currency, period + 1 AS period, (sl + sm + sh) / 3 - (bl + bm + bh) / 3 AS smb,
       (sh + bh) / 2 - (sl + bl) / 2 AS hml, CAST(n_assets AS BIGINT) AS n_assets,
       CAST(n_priced AS BIGINT) AS n_priced
FROM wide WHERE n_priced > 0
