-- Each month, equal weights on the ten highest-value Korean listings that traded that month.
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
), prints AS (
    SELECT DISTINCT trade_id, asset_id, ts, seq, price, qty,
           year(make_timestamp(epoch_us(ts))) * 12 + month(make_timestamp(epoch_us(ts))) - 1 AS period
    FROM trades
    WHERE price > 0 AND qty > 0
), traded AS (
    SELECT DISTINCT asset_id, period FROM prints
), eligible AS (
    SELECT k.period, k.asset_id, k.value
    FROM kept k
    JOIN assets a ON a.asset_id = k.asset_id
    JOIN traded t ON t.asset_id = k.asset_id AND t.period = k.period
    WHERE k.name = 'value' AND a.exchange IN ('XKRX', 'XKOS')
), ranked AS (
    SELECT period, asset_id,
           row_number() OVER (PARTITION BY period ORDER BY round(value, 9) DESC, asset_id) AS rk,
           count(*) OVER (PARTITION BY period) AS n
    FROM eligible
)
SELECT period, asset_id, CAST(rk AS INTEGER) AS rank, 1.0 / least(n, 10) AS weight
FROM ranked WHERE rk <= 10
