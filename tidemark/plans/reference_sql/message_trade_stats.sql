-- Per-symbol, per-millisecond trade statistics from landed trade messages.
WITH msg AS (
    SELECT msg_id, value FROM trade_messages
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
      AND json_type(value, '$.data') = 'ARRAY'
),
el AS (
    SELECT msg_id, i + 1 AS position, json_extract(value, '$.data[' || i || ']') AS e
    FROM (SELECT msg_id, value, unnest(range(json_array_length(value, '$.data')::BIGINT)) AS i FROM msg)
),
trades AS (
    SELECT msg_id, position::INTEGER AS position,
           CASE WHEN json_type(e, '$.p') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (e ->> '$.p')::DOUBLE END AS price,
           CASE WHEN json_type(e, '$.s') = 'VARCHAR' THEN e ->> '$.s' END AS symbol,
           CASE WHEN json_type(e, '$.t') IN ('BIGINT', 'UBIGINT') THEN (e ->> '$.t')::BIGINT END AS "timestamp",
           CASE WHEN json_type(e, '$.v') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (e ->> '$.v')::DOUBLE END AS volume
    FROM el
),
t AS (SELECT symbol, "timestamp", replace(price::VARCHAR::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT AS pu, replace(volume::VARCHAR::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT AS vu FROM trades)
SELECT symbol, "timestamp",
       CASE WHEN count(pu) > 0 THEN (sign(sum(pu)) * ((2 * abs(sum(pu)) + count(pu) * 10000000000000000::HUGEINT) // (2 * count(pu) * 10000000000000000::HUGEINT)))::DOUBLE / 100 END AS avg_price,
       CASE WHEN count(vu) > 0 THEN (sign(sum(vu)) * ((2 * abs(sum(vu)) + 10000000000000::HUGEINT) // 20000000000000::HUGEINT))::DOUBLE / 100000 END AS total_volume,
       count(symbol) AS trade_count
FROM t GROUP BY symbol, "timestamp"
