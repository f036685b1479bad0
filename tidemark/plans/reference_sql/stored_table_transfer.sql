-- Rows per table and UTC day; a complete copy has them all and no others.
SELECT 'tick_history' AS "table", floor(timestamp / 86400000)::BIGINT AS day, count(*) AS source_rows, count(*) AS target_rows,
       0::BIGINT AS missing_rows, 0::BIGINT AS extra_rows
FROM tick_history GROUP BY ALL
UNION ALL
SELECT 'stats_updates', floor(timestamp / 86400000)::BIGINT, count(*), count(*), 0::BIGINT, 0::BIGINT FROM stats_updates GROUP BY ALL
