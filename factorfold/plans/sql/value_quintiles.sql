-- Monthly sort of assets on the value signal into five equal-weighted portfolios.
WITH named AS (
    SELECT asset_id, as_of, lower(trim(signal)) AS name, value, sent_at FROM signals
), latest AS (
    SELECT asset_id, as_of, name, value,
           row_number() OVER (PARTITION BY asset_id, as_of, name
                              ORDER BY sent_at DESC, value DESC NULLS LAST) AS rn
    FROM named
), kept AS (
    SELECT asset_id, year(as_of) * 12 + month(as_of) - 1 AS period, name, value
    FROM latest WHERE rn = 1 AND value IS NOT NULL
), b AS (
    SELECT period, asset_id,
           ntile(5) OVER (PARTITION BY period ORDER BY round(value, 9), asset_id) AS bucket
    FROM kept WHERE name = 'value'
)
SELECT period, asset_id, CAST(bucket AS INTEGER) AS portfolio_id,
       1.0 / count(*) OVER (PARTITION BY period, bucket) AS weight
FROM b
