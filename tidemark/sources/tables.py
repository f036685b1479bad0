"""Stored tables: Parquet datasets under a base folder, or any store that Spark has a connector for."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The tables the jobs read, in the order reports list them.
MARKET_TABLES = ["instruments", "trade_messages", "tick_history", "stats_updates",
                 "news_messages", "labelled_news", "bar_messages"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan a stored table; filters and projections applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a folder on the cluster's file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_stored_ticks(spark: SparkSession, path: str, start_ms: int | None = None,
                      end_ms: int | None = None) -> DataFrame:
    """Read a stored tick table written partitioned by ``trade_date`` (UTC),
    keeping trades with start_ms <= timestamp < end_ms.

    The bounds become a filter on the partition column, so only the days in
    range are listed and read, plus a timestamp filter pushed into the scan.
    """
    ticks = spark.read.parquet(path)
    if start_ms is not None:
        first_day = F.to_date(F.timestamp_millis(F.lit(start_ms)))
        ticks = ticks.where((F.col("trade_date") >= first_day) & (F.col("timestamp") >= start_ms))
    if end_ms is not None:
        last_day = F.to_date(F.timestamp_millis(F.lit(end_ms)))
        ticks = ticks.where((F.col("trade_date") <= last_day) & (F.col("timestamp") < end_ms))
    return ticks


@dataclass(frozen=True)
class Store:
    """A place for tables: a Spark data source and its options, in which ``{table}`` stands for a table's name.

    ``Store("parquet", {"path": "/data/market/{table}.parquet"})`` is a folder of Parquet tables;
    ``Store("mongodb", {"database": "market", "collection": "{table}"})`` needs that connector on the classpath.
    """

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def options_for(self, table: str) -> dict[str, str]:
        return {name: value.replace("{table}", table) for name, value in self.options.items()}

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.format(self.format).options(**self.options_for(table)).load()

    def append(self, df: DataFrame, table: str) -> None:
        df.write.format(self.format).options(**self.options_for(table)).mode("append").save()

    def read_or_empty(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        """A table that may not have been written yet."""
        options = self.options_for(table)
        if "path" in options and not is_directory(spark, options["path"]):
            return spark.createDataFrame([], schema)
        return spark.read.format(self.format).schema(schema).options(**options).load()

    def deliver(self, batch: DataFrame, table: str, batch_id: int, keys: Sequence[str]) -> None:
        """Add a stream's batch to ``table`` exactly once, however often it is delivered.

        Delivered batches are listed in ``<table>_batches`` in the same store. A batch that isn't listed may still have been
        written in part, so only those of its rows are added that the table doesn't hold yet. Rows carry their
        ``batch_id`` and are told apart by ``keys``, which must be unique within a batch; nulls are equal.
        """
        spark = batch.sparkSession
        listed = self.read_or_empty(spark, f"{table}_batches", "batch_id bigint")
        if not listed.where(F.col("batch_id") == batch_id).isEmpty():
            return
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        there = self.read_or_empty(spark, table, rows.schema.toDDL()).where(F.col("batch_id") == batch_id).select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        self.append(rows.join(there, same, "left_anti"), table)
        self.append(spark.createDataFrame([(batch_id,)], "batch_id bigint"), f"{table}_batches")

    def batch_sink(self, table: str, keys: Sequence[str]) -> Callable:
        """Add each micro-batch of a stream to ``table`` exactly once; see ``deliver``."""
        return lambda writer: writer.foreachBatch(lambda batch, batch_id: self.deliver(batch, table, batch_id, keys))


def configured_store(spark: SparkSession, prefix: str, default: Store) -> Store:
    """The store that the session's settings ``<prefix>.format`` and ``<prefix>.option.<name>`` describe."""
    fmt = spark.conf.get(f"{prefix}.format", None)
    if fmt is None:
        return default
    start = f"{prefix}.option."
    return Store(fmt, {name[len(start):]: value for name, value in spark.conf.getAll.items() if name.startswith(start)})
