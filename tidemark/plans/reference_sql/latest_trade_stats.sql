-- Current statistics per symbol and millisecond: the row with the largest batch_id.
SELECT symbol, "timestamp", batch_id, avg_price, total_volume, trade_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY batch_id DESC) AS rn
    FROM stats_updates
) WHERE rn = 1
