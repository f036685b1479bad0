-- Labels numbered from 0 in code point order, with row counts.
WITH c AS (SELECT row_id, coalesce(description, '') AS text, sentiment AS label FROM labelled_news WHERE sentiment IS NOT NULL)
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_index, count(*) AS rows
FROM c GROUP BY label
