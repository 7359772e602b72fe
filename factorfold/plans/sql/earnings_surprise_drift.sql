-- Market-adjusted price moves around and after first announcements of accounts, by quintile of earnings surprise.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY asset_id, fiscal_end ORDER BY known_at, report_id) AS rn
    FROM fundamentals
), first AS (
    SELECT * FROM ranked WHERE rn = 1
), events AS (
    SELECT f.report_id, f.asset_id, CAST(make_timestamp(epoch_us(f.known_at)) AS DATE) AS d,
           (f.net_income - b.net_income) / f.book_equity AS surprise
    FROM first f JOIN first b ON b.asset_id = f.asset_id
     AND b.fiscal_end = CAST(f.fiscal_end - INTERVAL 1 YEAR AS DATE) AND b.known_at <= f.known_at
    WHERE f.book_equity > 0
), placed AS (
    SELECT *, ntile(5) OVER (PARTITION BY year(d), quarter(d)
                             ORDER BY round(surprise, 9), report_id) AS bucket
    FROM events WHERE surprise IS NOT NULL
), closes AS (
    SELECT asset_id, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day,
           arg_max(price, {'ts': ts, 'seq': seq, 'price': price}) AS close
    FROM trades WHERE price > 0 AND qty > 0 GROUP BY ALL
), market AS (
    SELECT DISTINCT day, close FROM index_levels WHERE index_code = 'MKT' AND close IS NOT NULL
), legs AS (
    SELECT report_id, bucket, asset_id, k, CAST(d + k AS DATE) AS day
    FROM placed CROSS JOIN (VALUES (-1), (1), (60)) o(k)
), p AS (
    SELECT l.report_id, l.k, arg_max(c.close, c.day) AS close
    FROM legs l JOIN closes c ON c.asset_id = l.asset_id AND c.day BETWEEN l.day - 7 AND l.day
    GROUP BY ALL
), i AS (
    SELECT l.report_id, l.k, arg_max(m.close, m.day) AS close
    FROM legs l JOIN market m ON m.day BETWEEN l.day - 7 AND l.day GROUP BY ALL
), v AS (
    SELECT l.report_id, l.bucket,
           max(p.close) FILTER (WHERE l.k = -1) AS p0, max(p.close) FILTER (WHERE l.k = 1) AS p1,
           max(p.close) FILTER (WHERE l.k = 60) AS p2,
           max(i.close) FILTER (WHERE l.k = -1) AS i0, max(i.close) FILTER (WHERE l.k = 1) AS i1,
           max(i.close) FILTER (WHERE l.k = 60) AS i2
    FROM legs l LEFT JOIN p ON p.report_id = l.report_id AND p.k = l.k
    LEFT JOIN i ON i.report_id = l.report_id AND i.k = l.k
    GROUP BY ALL
)
SELECT CAST(bucket AS INTEGER) AS bucket, count(*) AS n_events,
       avg(p1 / p0 - i1 / i0) AS mean_reaction, avg(p2 / p1 - i2 / i1) AS mean_drift
FROM v GROUP BY bucket
