-- Hourly statistics per symbol with the volume change from the previous non-empty hour.
WITH t AS (
    SELECT symbol, ("timestamp" // 3600000) * 3600000 AS bucket_start, replace(price::VARCHAR::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT AS pu, replace(volume::VARCHAR::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT AS vu
    FROM tick_history WHERE symbol IS NOT NULL
),
h AS (
    SELECT symbol, bucket_start,
           CASE WHEN count(pu) > 0 THEN (sign(sum(pu)) * ((2 * abs(sum(pu)) + count(pu) * 10000000000000000::HUGEINT) // (2 * count(pu) * 10000000000000000::HUGEINT)))::DOUBLE / 100 END AS avg_price,
           CASE WHEN count(vu) > 0 THEN (sign(sum(vu)) * ((2 * abs(sum(vu)) + 10000000000000::HUGEINT) // 20000000000000::HUGEINT))::DOUBLE / 100000 END AS total_volume,
           count(*) AS trade_count
    FROM t GROUP BY symbol, bucket_start
),
l AS (
    SELECT *, lag(total_volume) OVER (PARTITION BY symbol ORDER BY bucket_start) AS prev_total_volume FROM h
),
c AS (
    SELECT *, round((total_volume::VARCHAR::DECIMAL(38,18) - prev_total_volume::VARCHAR::DECIMAL(38,18)), 5)::DOUBLE AS volume_change FROM l
)
SELECT symbol, bucket_start, avg_price, total_volume, trade_count, prev_total_volume, volume_change,
       CASE WHEN volume_change > 0 THEN 'up' WHEN volume_change < 0 THEN 'down'
            WHEN volume_change = 0 THEN 'flat' END AS direction
FROM c
