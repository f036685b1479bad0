-- Symbols present in the stored tick table.
SELECT DISTINCT symbol FROM tick_history
