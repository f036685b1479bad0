"""Declared schemas for messages, ticks, statistics, articles and bars.

Every field is nullable: feeds deliver missing fields and the jobs keep them as
nulls instead of failing.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One trade of the feed envelope. The condition list ``c`` and the envelope's
# ``type`` are never used, so they are left out of the parse schema and Spark
# skips them while parsing.
TRADE = T.StructType([
    T.StructField("p", T.DoubleType()),
    T.StructField("s", T.VariantType()),  # text if the feed is right; the parser would turn any other type into text
    T.StructField("t", T.LongType()),
    T.StructField("v", T.DoubleType()),
])

ENVELOPE = T.StructType([T.StructField("data", T.ArrayType(TRADE))])

# Landed message tables: one record of a topic per row.
TRADE_MESSAGE = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

TEXT_MESSAGE = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

TICK = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

TRADE_STATS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("total_volume", T.DoubleType()),
    T.StructField("trade_count", T.LongType()),
])

# The nine fields of a news article; ``datetime`` is epoch seconds and ``id``
# is 64-bit because feed ids exceed 2^31.
ARTICLE_FIELDS = ["category", "datetime", "headline", "id", "image", "related",
                  "source", "summary", "url"]
ARTICLE = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("datetime", T.LongType()),
    T.StructField("headline", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("image", T.StringType()),
    T.StructField("related", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("url", T.StringType()),
])

DAILY_BAR = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("close_usd", T.DoubleType()),
])

ALERT_COLUMNS = ["symbol", "previous_price", "current_price", "price_change_percent",
                 "timestamp", "msg_id", "position"]
