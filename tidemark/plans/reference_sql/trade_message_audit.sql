-- Message and trade counts by parse outcome, with trades lacking a usable field.
WITH j AS (SELECT value, TRY_CAST(value AS JSON) AS doc FROM trade_messages),
m AS (
    SELECT doc AS value,
           CASE WHEN value IS NULL THEN 'null'
                WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'unparsable'
                WHEN coalesce(json_type(doc, '$.data') = 'ARRAY' AND json_array_length(doc, '$.data') > 0, false)
                    THEN 'trades'
                ELSE 'no_trades' END AS outcome
    FROM j
),
el AS (
    SELECT outcome, json_extract(value, '$.data[' || i || ']') AS e
    FROM (SELECT outcome, value, unnest(range(json_array_length(value, '$.data')::BIGINT)) AS i
          FROM m WHERE outcome = 'trades')
),
per AS (
    SELECT outcome, count(*) AS trades,
           count(*) FILTER (WHERE json_type(e) = 'NULL' OR NOT (
               coalesce(json_type(e, '$.p') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false)
               AND coalesce(json_type(e, '$.s') = 'VARCHAR', false)
               AND coalesce(json_type(e, '$.t') IN ('BIGINT', 'UBIGINT'), false)
               AND coalesce(json_type(e, '$.v') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false))) AS incomplete_trades
    FROM el GROUP BY outcome
),
msgs AS (SELECT outcome, count(*) AS messages FROM m GROUP BY outcome),
o AS (SELECT * FROM (VALUES ('null'), ('unparsable'), ('no_trades'), ('trades')) t(outcome))
SELECT o.outcome, coalesce(msgs.messages, 0) AS messages, coalesce(per.trades, 0) AS trades,
       coalesce(per.incomplete_trades, 0) AS incomplete_trades
FROM o LEFT JOIN msgs ON msgs.outcome = o.outcome LEFT JOIN per ON per.outcome = o.outcome
