-- Gaussian kernel density of all non-null prices on 200 grid points, Scott's bandwidth.
WITH p AS (SELECT price FROM tick_history WHERE price IS NOT NULL),
s AS (
    SELECT min(price) AS lo, max(price) AS hi, count(*) AS n,
           stddev_samp(price) * pow(count(*), -0.2) AS h, stddev_samp(price) AS sd
    FROM p
),
g AS (SELECT i AS point, lo + (i - 1) * (hi - lo) / 199.0 AS x FROM range(1, 201) t(i), s),
d AS (
    SELECT g.point, g.x, sum(exp(-pow((g.x - p.price) / s.h, 2) / 2)) / (s.n * s.h * sqrt(2 * pi())) AS density
    FROM g, p, s GROUP BY g.point, g.x, s.n, s.h
)
SELECT d.point::INTEGER AS point, d.x AS price, d.density, d.density * s.n * (s.hi - s.lo) / 30.0 AS scaled_density
FROM d, s WHERE s.n >= 2 AND s.sd > 0
