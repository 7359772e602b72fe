WITH latest AS (
    SELECT portfolio_id, as_of, asset_id, weight,
           row_number() OVER (PARTITION BY portfolio_id, as_of, asset_id
                              ORDER BY submitted_at DESC, weight DESC NULLS LAST) AS n
    FROM target_weights),
held AS (
    SELECT *, count(*) OVER (PARTITION BY portfolio_id, as_of) AS size
    FROM latest WHERE n = 1 AND weight <> 0)
SELECT a.as_of, a.portfolio_id AS portfolio_a, b.portfolio_id AS portfolio_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM held a JOIN held b ON a.as_of = b.as_of AND a.asset_id = b.asset_id AND a.portfolio_id < b.portfolio_id
GROUP BY a.as_of, a.portfolio_id, b.portfolio_id, a.size, b.size
HAVING count(*) / (a.size + b.size - count(*)) >= 0.5
