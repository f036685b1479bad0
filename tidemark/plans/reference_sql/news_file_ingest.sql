-- Each landed news value parsed as one JSON article (nulls when it is not an object).
WITH v AS (
    SELECT msg_id, CASE WHEN json_type(TRY_CAST(value AS JSON)) = 'OBJECT' THEN TRY_CAST(value AS JSON) END AS a
    FROM news_messages
)
SELECT msg_id,
       json_extract_string(a, '$.category') AS category,
       CASE WHEN json_type(a, '$.datetime') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(a ->> '$.datetime' AS BIGINT) END AS datetime,
       json_extract_string(a, '$.headline') AS headline,
       CASE WHEN json_type(a, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(a ->> '$.id' AS BIGINT) END AS id,
       json_extract_string(a, '$.image') AS image,
       json_extract_string(a, '$.related') AS related,
       json_extract_string(a, '$.source') AS source,
       json_extract_string(a, '$.summary') AS summary,
       json_extract_string(a, '$.url') AS url
FROM v
