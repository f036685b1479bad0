-- Correlation of hourly price changes for every pair of symbols.
WITH hourly AS (
    SELECT symbol, timestamp // 3600000 AS hour, avg(price) AS price
    FROM tick_history
    WHERE symbol IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT now.symbol, now.hour, now.price / before.price - 1 AS change
    FROM hourly AS now
    JOIN hourly AS before ON before.symbol = now.symbol AND before.hour = now.hour - 1
    WHERE before.price <> 0
)
SELECT
    a.symbol AS symbol_a,
    b.symbol AS symbol_b,
    count(*) AS hours,
    CASE WHEN max(a.change) - min(a.change) > 1e-9 AND max(b.change) - min(b.change) > 1e-9
         THEN corr(a.change, b.change) END AS correlation
FROM changes AS a
JOIN changes AS b ON b.hour = a.hour AND a.symbol < b.symbol
GROUP BY ALL
HAVING count(*) >= 2
