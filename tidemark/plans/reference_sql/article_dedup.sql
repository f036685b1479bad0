-- The latest version of each article id by (received_at, msg_id, position).
WITH v AS (SELECT msg_id, received_at, value FROM news_messages WHERE value IS NOT NULL AND json_valid(value)),
arr AS (
    SELECT msg_id, received_at, i + 1 AS position, json_extract(value, '$[' || i || ']') AS a
    FROM (SELECT msg_id, received_at, value, unnest(range(json_array_length(value)::BIGINT)) AS i
          FROM v WHERE json_type(value) = 'ARRAY')
),
els AS (
    SELECT msg_id, received_at, position, a FROM arr WHERE json_type(a) = 'OBJECT'
    UNION ALL
    SELECT msg_id, received_at, 1 AS position, TRY_CAST(value AS JSON) AS a FROM v WHERE json_type(value) = 'OBJECT'
),
art AS (
    SELECT msg_id, received_at, position::INTEGER AS position,
           json_extract_string(a, '$.category') AS category,
       CASE WHEN json_type(a, '$.datetime') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(a ->> '$.datetime' AS BIGINT) END AS datetime,
       json_extract_string(a, '$.headline') AS headline,
       CASE WHEN json_type(a, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(a ->> '$.id' AS BIGINT) END AS id,
       json_extract_string(a, '$.image') AS image,
       json_extract_string(a, '$.related') AS related,
       json_extract_string(a, '$.source') AS source,
       json_extract_string(a, '$.summary') AS summary,
       json_extract_string(a, '$.url') AS url
    FROM els
)
SELECT id, category, datetime, headline, image, related, source, summary, url, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, msg_id DESC, position DESC) AS rn
    FROM art WHERE id IS NOT NULL
) WHERE rn = 1
