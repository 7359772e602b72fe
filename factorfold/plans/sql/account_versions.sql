WITH published AS (
    SELECT asset_id, fiscal_end, known_at, max(report_id) AS report_id
    FROM fundamentals GROUP BY ALL),
facts AS (
    SELECT DISTINCT f.asset_id, f.fiscal_end, f.known_at, f.report_id,
           unnest(['book_equity', 'net_income', 'revenue', 'shares_out']) AS figure,
           unnest([book_equity, net_income, revenue, shares_out]) AS value
    FROM fundamentals f JOIN published USING (asset_id, fiscal_end, known_at, report_id)),
compared AS (
    SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS fresh,
           lag(value) OVER w AS earlier
    FROM facts WINDOW w AS (PARTITION BY asset_id, fiscal_end, figure ORDER BY known_at))
SELECT asset_id, fiscal_end, figure, CAST(known_at AS TIMESTAMPTZ) AS valid_from,
       CAST(lead(known_at) OVER (PARTITION BY asset_id, fiscal_end, figure ORDER BY known_at)
            AS TIMESTAMPTZ) AS valid_to,
       report_id, value, value - earlier AS change
FROM compared WHERE fresh
