"""Stored ticks turned back into trade messages, in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sequence import sequence_numbers

BLOCK_MS = 600_000


def replayed_messages(ticks: DataFrame) -> DataFrame:
    """One trade message per tick: ``seq`` (from 1, without gaps), ``timestamp`` and ``value``, the message as JSON text.

    The order is by timestamp, symbol, price and volume, nulls first. Parsed again, a message gives the tick with every digit; a null and
    a number that isn't finite are both written as null. Rows are numbered within blocks of ten minutes, which only
    adds the sizes of earlier blocks, so no task sorts the whole table.
    """
    def finite(name: str):
        number = F.col(name)
        return F.when(~F.isnan(number) & (F.abs(number) < float("inf")), number)

    trade = F.struct(finite("price").alias("p"), F.col("symbol").alias("s"), F.col("timestamp").alias("t"), finite("volume").alias("v"))
    value = F.to_json(F.struct(F.array(trade).alias("data"), F.lit("trade").alias("type")), {"ignoreNullFields": "false"})
    blocks = ticks.withColumn("_block", F.floor(F.col("timestamp") / BLOCK_MS))
    return sequence_numbers(blocks, [], "_block", ["timestamp", "symbol", "price", "volume"], "seq").select("seq", "timestamp", value.alias("value"))
