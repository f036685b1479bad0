-- Documents written per collection: every stored tick, and the current statistics row per group.
SELECT 'tick_history' AS "table", count(*) AS documents FROM tick_history
UNION ALL
SELECT 'stats_updates', count(*) FROM (SELECT DISTINCT symbol, "timestamp" FROM stats_updates)
