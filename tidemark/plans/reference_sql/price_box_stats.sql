-- Per-symbol box-plot statistics of price: quartiles, fences, whisker ends, outliers.
WITH v AS (SELECT symbol, price FROM tick_history WHERE symbol IS NOT NULL AND price IS NOT NULL),
q AS (
    SELECT symbol, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
           quantile_cont(price, 0.75) AS q3
    FROM v GROUP BY symbol
),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.symbol, f.n, f.q1, f.median, f.q3, f.iqr, f.lower_fence, f.upper_fence,
       least(f.q1, min(v.price) FILTER (WHERE v.price >= f.lower_fence)) AS whisker_low,
       greatest(f.q3, max(v.price) FILTER (WHERE v.price <= f.upper_fence)) AS whisker_high,
       count(*) FILTER (WHERE v.price < f.lower_fence OR v.price > f.upper_fence) AS outliers
FROM f JOIN v ON v.symbol = f.symbol
GROUP BY f.symbol, f.n, f.q1, f.median, f.q3, f.iqr, f.lower_fence, f.upper_fence
