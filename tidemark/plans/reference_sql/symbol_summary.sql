-- Per-symbol trade statistics over the stored tick table.
WITH t AS (SELECT symbol, replace(price::VARCHAR::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT AS pu, replace(volume::VARCHAR::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT AS vu FROM tick_history)
SELECT symbol,
       CASE WHEN count(pu) > 0 THEN (sign(sum(pu)) * ((2 * abs(sum(pu)) + count(pu) * 10000000000000000::HUGEINT) // (2 * count(pu) * 10000000000000000::HUGEINT)))::DOUBLE / 100 END AS avg_price,
       CASE WHEN count(vu) > 0 THEN (sign(sum(vu)) * ((2 * abs(sum(vu)) + 10000000000000::HUGEINT) // 20000000000000::HUGEINT))::DOUBLE / 100000 END AS total_volume,
       count(symbol) AS trade_count
FROM t GROUP BY symbol
