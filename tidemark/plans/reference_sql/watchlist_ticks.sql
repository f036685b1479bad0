-- Stored ticks of watched instruments.
SELECT t.symbol, t."timestamp", t.price, t.volume
FROM tick_history t WHERE t.symbol IN (SELECT symbol FROM instruments WHERE watched)
