"""The summary of daily bars, kept current from the stream of bar records by signed changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import stats
from tidemark.operators.bars import classify_bar_records
from tidemark.sources.batchlog import BatchLog

BAR = "symbol string, date date, price double, volume double, received_at timestamp, msg_id bigint, month date"


def bar_summary_sink(folder: str) -> Callable:
    """Log what each micro-batch of bar records changes in the summary of each symbol; ``bar_summary`` adds it up.

    Bars are kept in a log by month. A batch reads the bars that it sends again, and no others of earlier months: it
    takes the old values off and adds the new ones. Of two records of one bar, the one received later counts, whichever
    comes first. A replayed batch replaces what it wrote.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = classify_bar_records(batch).where("valid")
        rows = _latest(records.select("symbol", "date", F.col("close").alias("price"), "volume", "received_at", "msg_id", F.trunc("date", "month").alias("month"))).persist()
        try:
            months = [r.month for r in rows.select("month").distinct().collect()]
            kept = _bars(spark, folder).read(before=batch_id).drop("batch_id").where(F.col("month").isin(months))
            old = _latest(kept.join(rows.select("symbol", "date"), ["symbol", "date"], "left_semi"))
            was = old.select("symbol", "date", F.struct("received_at", "msg_id").alias("was"), *[F.col(c).alias(f"old_{c}") for c in ("price", "volume")])
            new = rows.join(was, ["symbol", "date"], "left").where(F.col("was").isNull() | (F.struct("received_at", "msg_id") > F.col("was"))).persist()
            _bars(spark, folder).write(new.select(*rows.columns), batch_id, "month")
            added, taken = (stats.partial_stats(bars, ["symbol"]) for bars in (new, new.where("was IS NOT NULL").select(
                "symbol", F.col("old_price").alias("price"), F.col("old_volume").alias("volume"))))
            less = taken.select("symbol", *[(-F.col(c)).cast(taken.schema[c].dataType).alias(c) for c in taken.columns[1:]])
            _changes(spark, folder).write(added.unionByName(less), batch_id)
            new.unpersist()
        finally:
            rows.unpersist()

    return lambda writer: writer.foreachBatch(write_batch)


def _latest(bars: DataFrame) -> DataFrame:
    rest = [c for c in bars.columns if c not in ("symbol", "date")]
    latest = bars.groupBy("symbol", "date").agg(F.max_by(F.struct(*rest), F.struct("received_at", "msg_id")).alias("bar"))
    return latest.select("symbol", "date", "bar.*")


def _bars(spark: SparkSession, folder: str) -> BatchLog:
    return BatchLog(spark, f"{folder}/bars", BAR)


def _changes(spark: SparkSession, folder: str) -> BatchLog:
    return BatchLog(spark, f"{folder}/changes", f"symbol string, {stats.PARTIAL_STATS}")


def bar_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: mean close, total volume and number of daily bars so far."""
    return stats.finished_stats(_changes(spark, folder).read(), ["symbol"])


def compact_bars(spark: SparkSession, folder: str) -> None:
    """Rewrite both logs as one row for each bar and each symbol, while the stream goes on."""
    _bars(spark, folder).rewrite(lambda rows: _latest(rows))
    _changes(spark, folder).rewrite(lambda rows: stats.added_stats(rows, ["symbol"]).withColumn("batch_id", F.lit(-1).cast("bigint")))
