-- Ticks strictly outside their symbol's box-plot fences.
WITH v AS (SELECT symbol, price FROM tick_history WHERE symbol IS NOT NULL AND price IS NOT NULL),
q AS (
    SELECT symbol, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
           quantile_cont(price, 0.75) AS q3
    FROM v GROUP BY symbol
),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT t.symbol, t."timestamp", t.price, t.volume, f.lower_fence, f.upper_fence
FROM tick_history t JOIN f ON t.symbol = f.symbol
WHERE t.price < f.lower_fence OR t.price > f.upper_fence
