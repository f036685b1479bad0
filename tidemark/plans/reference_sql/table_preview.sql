-- First five stored ticks by timestamp, symbol, price, volume (nulls first).
SELECT row_number() OVER (ORDER BY "timestamp" NULLS FIRST, symbol NULLS FIRST, price NULLS FIRST, volume NULLS FIRST)::INTEGER AS rank,
       symbol, "timestamp", price, volume
FROM tick_history
ORDER BY "timestamp" NULLS FIRST, symbol NULLS FIRST, price NULLS FIRST, volume NULLS FIRST
LIMIT 5
