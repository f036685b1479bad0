-- Tokens of the cleaned corpus text, without 'the'.
WITH c AS (SELECT row_id, coalesce(description, '') AS text, sentiment AS label FROM labelled_news WHERE sentiment IS NOT NULL),
tok AS (
    SELECT row_id, list_filter(regexp_extract_all(regexp_replace(lower(text), '[^\p{L}\p{N}_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'), '[\p{L}\p{N}_]{2,}'), lambda x: x <> 'the') AS tokens
    FROM c
)
SELECT row_id, tokens FROM tok
