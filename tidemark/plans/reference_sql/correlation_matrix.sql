-- Pearson correlation of each ordered pair of timestamp, price and volume.
WITH t AS (SELECT "timestamp"::DOUBLE AS ts, price, volume FROM tick_history),
c AS (
    SELECT 'timestamp' AS a, 'timestamp' AS b, corr(ts, ts) AS r FROM t
    UNION ALL SELECT 'timestamp', 'price', corr(ts, price) FROM t
    UNION ALL SELECT 'timestamp', 'volume', corr(ts, volume) FROM t
    UNION ALL SELECT 'price', 'timestamp', corr(price, ts) FROM t
    UNION ALL SELECT 'price', 'price', corr(price, price) FROM t
    UNION ALL SELECT 'price', 'volume', corr(price, volume) FROM t
    UNION ALL SELECT 'volume', 'timestamp', corr(volume, ts) FROM t
    UNION ALL SELECT 'volume', 'price', corr(volume, price) FROM t
    UNION ALL SELECT 'volume', 'volume', corr(volume, volume) FROM t
)
SELECT a AS col_a, b AS col_b, CASE WHEN isnan(r) THEN NULL ELSE greatest(-1.0, least(1.0, r)) END AS correlation FROM c
