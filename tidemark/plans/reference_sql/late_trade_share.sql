-- Per symbol and trade hour, the share of trades arriving over a minute late.
WITH msg AS (
    SELECT msg_id, received_at, value FROM trade_messages
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
      AND json_type(value, '$.data') = 'ARRAY'
),
el AS (
    SELECT msg_id, received_at, i + 1 AS position, json_extract(value, '$.data[' || i || ']') AS e
    FROM (SELECT msg_id, received_at, value, unnest(range(json_array_length(value, '$.data')::BIGINT)) AS i FROM msg)
),
trades AS (
    SELECT msg_id, received_at, position::INTEGER AS position,
           CASE WHEN json_type(e, '$.p') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (e ->> '$.p')::DOUBLE END AS price,
           CASE WHEN json_type(e, '$.s') = 'VARCHAR' THEN e ->> '$.s' END AS symbol,
           CASE WHEN json_type(e, '$.t') IN ('BIGINT', 'UBIGINT') THEN (e ->> '$.t')::BIGINT END AS "timestamp",
           CASE WHEN json_type(e, '$.v') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (e ->> '$.v')::DOUBLE END AS volume
    FROM el
)
SELECT symbol, ("timestamp" // 3600000) * 3600000 AS bucket_start, count(*) AS trades,
       count(*) FILTER (WHERE epoch_us(received_at) // 1000 - "timestamp" > 60000) AS late_trades,
       count(*) FILTER (WHERE epoch_us(received_at) // 1000 - "timestamp" > 60000) / count(*) AS late_share
FROM trades WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL AND received_at IS NOT NULL
GROUP BY 1, 2
