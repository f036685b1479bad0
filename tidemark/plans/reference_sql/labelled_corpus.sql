-- The sentiment corpus: text (missing text empty) and label.
SELECT row_id, coalesce(description, '') AS text, sentiment AS label FROM labelled_news WHERE sentiment IS NOT NULL
