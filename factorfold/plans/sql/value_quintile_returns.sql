-- Next-month returns of the five value-sorted portfolios, priced by monthly VWAP.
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
), prints AS (
    SELECT DISTINCT trade_id, asset_id, ts, seq, price, qty,
           year(make_timestamp(epoch_us(ts))) * 12 + month(make_timestamp(epoch_us(ts))) - 1 AS period
    FROM trades
    WHERE price > 0 AND qty > 0
), vwaps AS (
    SELECT asset_id, period, sum(price * qty) / sum(qty) AS vwap
    FROM prints GROUP BY asset_id, period
), fwd AS (
    SELECT a.asset_id, a.period, c.vwap / a.vwap - 1 AS fwd
    FROM vwaps a LEFT JOIN vwaps c ON c.asset_id = a.asset_id AND c.period = a.period + 1
)
SELECT CAST(b.bucket AS INTEGER) AS portfolio_id, b.period + 1 AS period,
       avg(f.fwd) AS ret, count(*) AS n_assets, count(f.fwd) AS n_priced
FROM b LEFT JOIN fwd f ON f.asset_id = b.asset_id AND f.period = b.period
GROUP BY b.bucket, b.period
HAVING count(f.fwd) > 0
