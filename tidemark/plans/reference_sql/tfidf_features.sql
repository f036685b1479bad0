-- Unit-length smoothed TF-IDF weights of each corpus row over the vocabulary.
WITH c AS (SELECT row_id, coalesce(description, '') AS text, sentiment AS label FROM labelled_news WHERE sentiment IS NOT NULL),
tok AS (
    SELECT row_id, list_filter(regexp_extract_all(regexp_replace(lower(text), '[^\p{L}\p{N}_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'), '[\p{L}\p{N}_]{2,}'), lambda x: x <> 'the') AS tokens
    FROM c
),
tf AS (SELECT row_id, term, count(*) AS tf FROM (SELECT row_id, unnest(tokens) AS term FROM tok) GROUP BY row_id, term),
terms AS (SELECT term, sum(tf)::BIGINT AS total_count, count(*) AS doc_freq FROM tf GROUP BY term),
top AS (SELECT * FROM terms ORDER BY total_count DESC, term ASC LIMIT 1000),
vocab AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, total_count, doc_freq FROM top),
n AS (SELECT count(*) AS n FROM c),
raw AS (
    SELECT tf.row_id, tf.term, vocab.term_index, tf.tf * (ln((1 + n.n) / (1 + vocab.doc_freq)) + 1) AS raw
    FROM tf JOIN vocab ON tf.term = vocab.term CROSS JOIN n
)
SELECT row_id, term, term_index, raw / sqrt(sum(raw * raw) OVER (PARTITION BY row_id)) AS weight FROM raw
