"""From landed trade messages to ticks, and the message audit.

A trade message is a JSON envelope ``{"data": [{"p", "s", "t", "v", "c"}, ...],
"type": ...}``. Each element of ``data`` is one trade. Parsing is permissive:
a field that is missing or of another JSON type becomes null, a null element
gives a row of nulls, and anything that is not an object with a ``data`` array
(pings, errors, junk, truncated text) yields no ticks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.text import parse_json

TICK_COLUMNS = ["price", "symbol", "timestamp", "volume"]


def drop_null_payloads(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Drop messages without a payload before parsing (fields inside stay nullable)."""
    return messages.where(F.col(value_col).isNotNull())


def parse_envelopes(messages: DataFrame, keep: Sequence[str] = ("msg_id",),
                    value_col: str = "value") -> DataFrame:
    """Parse each non-null message with the declared envelope schema (``envelope`` column)."""
    return drop_null_payloads(messages, value_col).select(
        *keep, parse_json(F.col(value_col), schemas.ENVELOPE).alias("envelope"))


def explode_trades(envelopes: DataFrame, keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """One row per element of ``data`` with its 1-based ``position``; pings,
    empty arrays and unparsable text give none."""
    # A plain explode is planned with a filter before it, which would parse each message a second time.
    exploded = envelopes.select(*keep, F.posexplode_outer(F.col("envelope").getField("data")).alias("_pos", "trade")).where("_pos IS NOT NULL")
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), "trade")


def project_ticks(trades: DataFrame, keep: Sequence[str] = ("msg_id", "position")) -> DataFrame:
    """Rename the short trade fields: p, s, t, v to price, symbol, timestamp, volume."""
    trade = F.col("trade")
    return trades.select(
        *keep,
        trade.getField("p").alias("price"),
        F.when(F.schema_of_variant(trade.getField("s")) == "STRING",
               F.try_variant_get(trade.getField("s"), "$", "string")).alias("symbol"),
        trade.getField("t").alias("timestamp"),
        trade.getField("v").alias("volume"),
    )


def parse_trades(messages: DataFrame, order_cols: Sequence[str] = ("msg_id",),
                 value_col: str = "value") -> DataFrame:
    """One row per trade: the order columns, ``position`` (1-based index in the
    envelope), then price, symbol, timestamp (epoch ms) and volume.

    Works on batch and streaming DataFrames. Redelivered messages yield their
    trades again; deduplication is a separate, explicit step.
    """
    envelopes = parse_envelopes(messages, order_cols, value_col)
    return project_ticks(explode_trades(envelopes, order_cols), [*order_cols, "position"])


def ticks_only(trades: DataFrame) -> DataFrame:
    """The stored tick layout: symbol, timestamp, price, volume."""
    return trades.select("symbol", "timestamp", "price", "volume")


# Outcomes of the audit, in report order.
AUDIT_OUTCOMES = ["null", "unparsable", "no_trades", "trades"]

_NUMBER_TYPES = "('TINYINT','SMALLINT','INT','BIGINT','FLOAT','DOUBLE')"
_INTEGER_TYPES = "('TINYINT','SMALLINT','INT','BIGINT')"


def _field_type(element: str, field: str) -> str:
    return f"schema_of_variant(variant_get({element}, '$.{field}'))"


def _incomplete_element_sql(e: str) -> str:
    p, s, t, v = (_field_type(e, f) for f in ("p", "s", "t", "v"))
    number = "({x} IN " + _NUMBER_TYPES + " OR {x} LIKE 'DECIMAL%')"
    return (f"({e} IS NULL OR is_variant_null({e}) OR NOT ("
            f"coalesce({number.format(x=p)}, false) AND coalesce({s} = 'STRING', false) AND "
            f"coalesce({t} IN {_INTEGER_TYPES}, false) AND coalesce({number.format(x=v)}, false)))")


def audit_trade_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Count messages and trades by parse outcome, and trades lacking a usable field.

    Types are checked as JSON types (a quoted number is not a number), using
    Spark's VARIANT parser, so the audit reports what permissive parsing hides.
    Always returns the four outcomes, with zero counts where nothing matched.
    """
    spark = messages.sparkSession
    v = F.col(value_col)
    # The text's checksum is the second element of an array only if the text is one whole value (see parse_json).
    parsed = messages.select(v.alias("_v"), F.expr(f"try_parse_json(concat('[', {value_col}, ',', xxhash64({value_col}), ']'))").alias("_doc"))
    alone = F.coalesce(F.expr("try_variant_get(_doc, '$[1]', 'bigint') = xxhash64(_v)"), F.lit(False))
    is_object = F.col("_doc").isNotNull() & alone & F.regexp_replace(F.col("_v"), r"^\s+", "").startswith("{")
    with_data = parsed.select("_v", is_object.alias("_obj"),
                              F.expr("try_variant_get(_doc, '$[0].data', 'array<variant>')").alias("_data"))
    classified = with_data.select(
        F.when(F.col("_v").isNull(), "null")
        .when(~F.col("_obj"), "unparsable")
        .when(F.coalesce(F.size("_data"), F.lit(0)) <= 0, "no_trades")
        .otherwise("trades").alias("outcome"),
        "_data",
    )
    incomplete = F.expr(f"size(filter(_data, e -> {_incomplete_element_sql('e')}))")
    counted = (classified
               .select("outcome",
                       F.when(F.col("outcome") == "trades", F.size("_data")).otherwise(0).alias("_n"),
                       F.when(F.col("outcome") == "trades", incomplete).otherwise(0).alias("_bad"))
               .groupBy("outcome")
               .agg(F.count(F.lit(1)).alias("messages"), F.sum("_n").cast("bigint").alias("trades"),
                    F.sum("_bad").cast("bigint").alias("incomplete_trades")))
    outcomes = spark.createDataFrame([(o,) for o in AUDIT_OUTCOMES], "outcome string")
    return (outcomes.join(F.broadcast(counted), "outcome", "left")
            .select("outcome",
                    F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
                    F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
                    F.coalesce("incomplete_trades", F.lit(0)).cast("bigint").alias("incomplete_trades")))
