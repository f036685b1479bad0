-- 30-bin equal-width histogram of all non-null trade prices.
WITH p AS (SELECT price FROM tick_history WHERE price IS NOT NULL),
r AS (
    SELECT CASE WHEN min(price) = max(price) THEN min(price) - 0.5 ELSE min(price) END AS lo,
           CASE WHEN min(price) = max(price) THEN max(price) + 0.5 ELSE max(price) END AS hi
    FROM p
),
b AS (
    SELECT least(floor((price - lo) / ((hi - lo) / 30.0)) + 1, 30)::INTEGER AS bin, count(*) AS c
    FROM p, r GROUP BY 1
)
SELECT g.bin::INTEGER AS bin, lo + (g.bin - 1) * ((hi - lo) / 30.0) AS lower,
       lo + g.bin * ((hi - lo) / 30.0) AS upper, coalesce(b.c, 0) AS count
FROM range(1, 31) g(bin) CROSS JOIN r LEFT JOIN b ON b.bin = g.bin
WHERE r.lo IS NOT NULL
