-- Scatter points: ticks with symbol, price and volume all present.
SELECT symbol, volume, price FROM tick_history
WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
