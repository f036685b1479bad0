-- Summaries lower-cased with everything but letters, numbers, underscores and white space deleted.
WITH v AS (
    SELECT msg_id, CASE WHEN json_type(TRY_CAST(value AS JSON)) = 'OBJECT' THEN TRY_CAST(value AS JSON) END AS a
    FROM news_messages
),
s AS (SELECT msg_id, json_extract_string(a, '$.summary') AS summary FROM v)
SELECT msg_id, summary, regexp_replace(lower(summary), '[^\p{L}\p{N}_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS clean_summary FROM s WHERE summary IS NOT NULL
