-- Row count and per-column type and non-null count of each market table.
SELECT 'instruments' AS "table", 'symbol' AS "column", 1 AS position, 'string' AS type, (SELECT count(*) FROM instruments) AS rows, (SELECT count("symbol") FROM instruments) AS non_null
UNION ALL SELECT 'instruments' AS "table", 'asset_class' AS "column", 2 AS position, 'string' AS type, (SELECT count(*) FROM instruments) AS rows, (SELECT count("asset_class") FROM instruments) AS non_null
UNION ALL SELECT 'instruments' AS "table", 'venue' AS "column", 3 AS position, 'string' AS type, (SELECT count(*) FROM instruments) AS rows, (SELECT count("venue") FROM instruments) AS non_null
UNION ALL SELECT 'instruments' AS "table", 'quote_currency' AS "column", 4 AS position, 'string' AS type, (SELECT count(*) FROM instruments) AS rows, (SELECT count("quote_currency") FROM instruments) AS non_null
UNION ALL SELECT 'instruments' AS "table", 'watched' AS "column", 5 AS position, 'boolean' AS type, (SELECT count(*) FROM instruments) AS rows, (SELECT count("watched") FROM instruments) AS non_null
UNION ALL SELECT 'instruments' AS "table", 'price_floor' AS "column", 6 AS position, 'double' AS type, (SELECT count(*) FROM instruments) AS rows, (SELECT count("price_floor") FROM instruments) AS non_null
UNION ALL SELECT 'instruments' AS "table", 'volume_limit' AS "column", 7 AS position, 'double' AS type, (SELECT count(*) FROM instruments) AS rows, (SELECT count("volume_limit") FROM instruments) AS non_null
UNION ALL SELECT 'instruments' AS "table", 'listed_on' AS "column", 8 AS position, 'date' AS type, (SELECT count(*) FROM instruments) AS rows, (SELECT count("listed_on") FROM instruments) AS non_null
UNION ALL SELECT 'trade_messages' AS "table", 'msg_id' AS "column", 1 AS position, 'bigint' AS type, (SELECT count(*) FROM trade_messages) AS rows, (SELECT count("msg_id") FROM trade_messages) AS non_null
UNION ALL SELECT 'trade_messages' AS "table", 'topic_partition' AS "column", 2 AS position, 'int' AS type, (SELECT count(*) FROM trade_messages) AS rows, (SELECT count("topic_partition") FROM trade_messages) AS non_null
UNION ALL SELECT 'trade_messages' AS "table", 'msg_offset' AS "column", 3 AS position, 'bigint' AS type, (SELECT count(*) FROM trade_messages) AS rows, (SELECT count("msg_offset") FROM trade_messages) AS non_null
UNION ALL SELECT 'trade_messages' AS "table", 'received_at' AS "column", 4 AS position, 'timestamp' AS type, (SELECT count(*) FROM trade_messages) AS rows, (SELECT count("received_at") FROM trade_messages) AS non_null
UNION ALL SELECT 'trade_messages' AS "table", 'value' AS "column", 5 AS position, 'string' AS type, (SELECT count(*) FROM trade_messages) AS rows, (SELECT count("value") FROM trade_messages) AS non_null
UNION ALL SELECT 'tick_history' AS "table", 'symbol' AS "column", 1 AS position, 'string' AS type, (SELECT count(*) FROM tick_history) AS rows, (SELECT count("symbol") FROM tick_history) AS non_null
UNION ALL SELECT 'tick_history' AS "table", 'timestamp' AS "column", 2 AS position, 'bigint' AS type, (SELECT count(*) FROM tick_history) AS rows, (SELECT count("timestamp") FROM tick_history) AS non_null
UNION ALL SELECT 'tick_history' AS "table", 'price' AS "column", 3 AS position, 'double' AS type, (SELECT count(*) FROM tick_history) AS rows, (SELECT count("price") FROM tick_history) AS non_null
UNION ALL SELECT 'tick_history' AS "table", 'volume' AS "column", 4 AS position, 'double' AS type, (SELECT count(*) FROM tick_history) AS rows, (SELECT count("volume") FROM tick_history) AS non_null
UNION ALL SELECT 'stats_updates' AS "table", 'batch_id' AS "column", 1 AS position, 'bigint' AS type, (SELECT count(*) FROM stats_updates) AS rows, (SELECT count("batch_id") FROM stats_updates) AS non_null
UNION ALL SELECT 'stats_updates' AS "table", 'symbol' AS "column", 2 AS position, 'string' AS type, (SELECT count(*) FROM stats_updates) AS rows, (SELECT count("symbol") FROM stats_updates) AS non_null
UNION ALL SELECT 'stats_updates' AS "table", 'timestamp' AS "column", 3 AS position, 'bigint' AS type, (SELECT count(*) FROM stats_updates) AS rows, (SELECT count("timestamp") FROM stats_updates) AS non_null
UNION ALL SELECT 'stats_updates' AS "table", 'avg_price' AS "column", 4 AS position, 'double' AS type, (SELECT count(*) FROM stats_updates) AS rows, (SELECT count("avg_price") FROM stats_updates) AS non_null
UNION ALL SELECT 'stats_updates' AS "table", 'total_volume' AS "column", 5 AS position, 'double' AS type, (SELECT count(*) FROM stats_updates) AS rows, (SELECT count("total_volume") FROM stats_updates) AS non_null
UNION ALL SELECT 'stats_updates' AS "table", 'trade_count' AS "column", 6 AS position, 'bigint' AS type, (SELECT count(*) FROM stats_updates) AS rows, (SELECT count("trade_count") FROM stats_updates) AS non_null
UNION ALL SELECT 'news_messages' AS "table", 'msg_id' AS "column", 1 AS position, 'bigint' AS type, (SELECT count(*) FROM news_messages) AS rows, (SELECT count("msg_id") FROM news_messages) AS non_null
UNION ALL SELECT 'news_messages' AS "table", 'received_at' AS "column", 2 AS position, 'timestamp' AS type, (SELECT count(*) FROM news_messages) AS rows, (SELECT count("received_at") FROM news_messages) AS non_null
UNION ALL SELECT 'news_messages' AS "table", 'value' AS "column", 3 AS position, 'string' AS type, (SELECT count(*) FROM news_messages) AS rows, (SELECT count("value") FROM news_messages) AS non_null
UNION ALL SELECT 'labelled_news' AS "table", 'row_id' AS "column", 1 AS position, 'bigint' AS type, (SELECT count(*) FROM labelled_news) AS rows, (SELECT count("row_id") FROM labelled_news) AS non_null
UNION ALL SELECT 'labelled_news' AS "table", 'description' AS "column", 2 AS position, 'string' AS type, (SELECT count(*) FROM labelled_news) AS rows, (SELECT count("description") FROM labelled_news) AS non_null
UNION ALL SELECT 'labelled_news' AS "table", 'sentiment' AS "column", 3 AS position, 'string' AS type, (SELECT count(*) FROM labelled_news) AS rows, (SELECT count("sentiment") FROM labelled_news) AS non_null
UNION ALL SELECT 'bar_messages' AS "table", 'msg_id' AS "column", 1 AS position, 'bigint' AS type, (SELECT count(*) FROM bar_messages) AS rows, (SELECT count("msg_id") FROM bar_messages) AS non_null
UNION ALL SELECT 'bar_messages' AS "table", 'received_at' AS "column", 2 AS position, 'timestamp' AS type, (SELECT count(*) FROM bar_messages) AS rows, (SELECT count("received_at") FROM bar_messages) AS non_null
UNION ALL SELECT 'bar_messages' AS "table", 'value' AS "column", 3 AS position, 'string' AS type, (SELECT count(*) FROM bar_messages) AS rows, (SELECT count("value") FROM bar_messages) AS non_null
