-- Stored ticks with volume strictly above their instrument's limit.
SELECT t.symbol, t."timestamp", t.price, t.volume, i.volume_limit
FROM tick_history t JOIN instruments i ON t.symbol = i.symbol
WHERE i.volume_limit IS NOT NULL AND t.volume > i.volume_limit
