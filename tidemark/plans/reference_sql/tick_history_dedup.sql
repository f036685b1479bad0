-- Distinct rows of the stored tick table.
SELECT DISTINCT symbol, "timestamp", price, volume FROM tick_history
