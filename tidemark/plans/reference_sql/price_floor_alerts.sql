-- Stored ticks priced strictly below their instrument's floor.
SELECT t.symbol, t."timestamp", t.price, t.volume, i.price_floor
FROM tick_history t JOIN instruments i ON t.symbol = i.symbol
WHERE i.price_floor IS NOT NULL AND t.price < i.price_floor
