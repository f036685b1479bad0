-- Unrounded mean price per symbol.
SELECT symbol, avg(price) AS avg_price FROM tick_history WHERE symbol IS NOT NULL GROUP BY symbol
