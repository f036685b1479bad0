-- Deduplicated daily bars whose prices contradict each other, one row per issue.
WITH r AS (
    SELECT msg_id, received_at,
           list_transform(string_split(regexp_replace(value, '^[ \t\n\x{0B}\f\r]+|[ \t\n\x{0B}\f\r]+$', '', 'g'), ','),
                          lambda x: regexp_replace(x, '^[ \t\n\x{0B}\f\r]+|[ \t\n\x{0B}\f\r]+$', '', 'g')) AS f
    FROM bar_messages WHERE value IS NOT NULL
),
v AS (
    SELECT msg_id, received_at, f FROM r
    WHERE len(f) = 8 AND f[1] <> '' AND f[1] <> 'symbol'
      AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[2] AS DATE) IS NOT NULL
      AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_full_match(f[8], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
),
b AS (
    SELECT f[1] AS symbol, f[2]::DATE AS date, f[3]::DOUBLE AS open, f[4]::DOUBLE AS high, f[5]::DOUBLE AS low,
           f[6]::DOUBLE AS close, f[7]::DOUBLE AS volume, f[8]::DOUBLE AS close_usd, msg_id,
           row_number() OVER (PARTITION BY f[1], f[2]::DATE ORDER BY received_at DESC, msg_id DESC) AS rn
    FROM v
),
latest AS (SELECT symbol, date, open, high, low, close, close_usd, msg_id FROM b WHERE rn = 1),
usd AS (SELECT DISTINCT symbol FROM instruments WHERE quote_currency = 'USD'),
checks AS (
    SELECT l.*, u.symbol IS NOT NULL AS is_usd FROM latest l LEFT JOIN usd u ON u.symbol = l.symbol
)
SELECT symbol, date, msg_id, open, high, low, close, close_usd, 'high_below_low' AS issue FROM checks WHERE high < low
UNION ALL
SELECT symbol, date, msg_id, open, high, low, close, close_usd, 'high_below_open_close' FROM checks WHERE high < greatest(open, close)
UNION ALL
SELECT symbol, date, msg_id, open, high, low, close, close_usd, 'low_above_open_close' FROM checks WHERE low > least(open, close)
UNION ALL
SELECT symbol, date, msg_id, open, high, low, close, close_usd, 'close_usd_differs' FROM checks WHERE is_usd AND close_usd <> close
