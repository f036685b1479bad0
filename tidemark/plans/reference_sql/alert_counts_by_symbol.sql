-- Priced trades, 5% alerts and the largest move per symbol.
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
changes AS (
    SELECT msg_id, position, symbol, "timestamp", price,
           last_value(price IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY msg_id, position
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_price
    FROM trades
),
pct AS (
    SELECT *, CASE WHEN previous_price <> 0 THEN abs((price - previous_price) / previous_price) * 100 END
              AS price_change_percent
    FROM changes
)
SELECT symbol, count(price) AS priced_ticks, count(*) FILTER (WHERE price_change_percent > 5.0) AS alerts,
       max(price_change_percent) AS max_change_percent
FROM pct GROUP BY symbol
