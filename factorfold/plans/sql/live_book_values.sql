WITH latest AS (
    SELECT portfolio_id, as_of, asset_id, weight,
           row_number() OVER (PARTITION BY portfolio_id, as_of, asset_id
                              ORDER BY submitted_at DESC, weight DESC NULLS LAST) AS n
    FROM target_weights),
held AS (SELECT portfolio_id, as_of, asset_id, weight FROM latest WHERE n = 1 AND weight IS NOT NULL),
received AS (
    SELECT asset_id, CAST(recv_ts AS DATE) AS day, ts, seq, price FROM trades WHERE price > 0 AND qty > 0),
known AS (
    SELECT asset_id, day, max(max((ts, seq, price))) OVER (PARTITION BY asset_id ORDER BY day) AS last
    FROM received GROUP BY asset_id, day),
prices AS (SELECT asset_id, day, struct_extract(last, 3) AS price FROM known),
books AS (
    SELECT portfolio_id, as_of,
           coalesce(lead(as_of) OVER (PARTITION BY portfolio_id ORDER BY as_of),
                    (SELECT max(day) FROM received)) AS until
    FROM (SELECT DISTINCT portfolio_id, as_of FROM held)),
days AS (
    SELECT portfolio_id, as_of, CAST(unnest(generate_series(as_of + 1, until, INTERVAL 1 DAY)) AS DATE) AS day
    FROM books),
bought AS (
    SELECT h.*, p.price AS paid FROM held h ASOF JOIN prices p ON h.asset_id = p.asset_id AND h.as_of >= p.day),
valued AS (
    SELECT d.portfolio_id, d.day, d.as_of, b.asset_id, b.weight, b.paid
    FROM days d LEFT JOIN bought b USING (portfolio_id, as_of))
SELECT v.portfolio_id, v.day, v.as_of,
       coalesce(sum(v.weight * (p.price / v.paid - 1)), 0) AS gain, count(v.asset_id) AS n_priced
FROM valued v ASOF LEFT JOIN prices p ON v.asset_id = p.asset_id AND v.day >= p.day
GROUP BY v.portfolio_id, v.day, v.as_of
