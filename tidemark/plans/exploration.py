"""Batch jobs over the stored tick table behind the exploration charts and reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import distributions, tables
from tidemark.operators.replay import replayed_messages
from tidemark.operators.stats import average_price as mean_price
from tidemark.operators.stats import latest_by_key, symbol_summary
from tidemark.sources.sinks import export_documents
from tidemark.sources.tables import MARKET_TABLES, Store, configured_store, read_table, table_path
from tidemark.sources.workspace import run_dir

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
# The tables that the trade jobs keep, and that exports and transfers copy.
STORED_TABLES = ("tick_history", "stats_updates")


def _ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tick_history")


def price_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """30-bin equal-width histogram of all trade prices."""
    return distributions.price_histogram(_ticks(spark, base_dir))


def price_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of all trade prices on 200 grid points."""
    return distributions.price_density(_ticks(spark, base_dir))


def price_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact per-symbol box-plot statistics of price."""
    return distributions.price_box_stats(_ticks(spark, base_dir))


def price_box_stats_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based per-symbol box-plot statistics of price."""
    return distributions.price_box_stats_approx(_ticks(spark, base_dir))


def price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks outside their symbol's box-plot fences."""
    return distributions.price_outliers(_ticks(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations among timestamp, price and volume."""
    return distributions.correlation_matrix(_ticks(spark, base_dir))


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and per-column type and non-null count of each market table."""
    return tables.profile_tables({name: read_table(spark, base_dir, name) for name in MARKET_TABLES})


def table_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five stored ticks by timestamp, symbol, price, volume."""
    return tables.preview(_ticks(spark, base_dir), ["timestamp", "symbol", "price", "volume"], 5)


def tick_history_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored tick table without rows repeated by replayed appends."""
    return tables.drop_repeated_rows(_ticks(spark, base_dir))


def tick_upsert_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored tick table as a store keyed on (symbol, timestamp) holds it."""
    return tables.keyed_view(_ticks(spark, base_dir), ["symbol", "timestamp"])


def price_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's prices numbered in time order."""
    return tables.price_series(_ticks(spark, base_dir))


def price_volume_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points of the price-volume scatter plot."""
    return tables.price_volume_points(_ticks(spark, base_dir))


def price_volume_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable 1% Bernoulli sample of the scatter points."""
    return tables.sample_rows(tables.price_volume_points(_ticks(spark, base_dir)),
                              SAMPLE_FRACTION, SAMPLE_SEED)


def _latest_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    log = read_table(spark, base_dir, "stats_updates")
    return latest_by_key(log, ["symbol", "timestamp"], "batch_id").select(
        "symbol", "timestamp", "avg_price", "total_volume", "trade_count")


def stored_table_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the tick table and the current statistics to one document collection
    each (JSON Lines under a run folder) and report the documents written."""
    out = run_dir(spark, "export")
    written = [
        ("tick_history", export_documents(
            _ticks(spark, base_dir).select("symbol", "timestamp", "price", "volume"), f"{out}/tick_history")),
        ("stats_updates", export_documents(_latest_stats(spark, base_dir), f"{out}/stats_updates",
                                           source=read_table(spark, base_dir, "stats_updates"))),
    ]
    return spark.createDataFrame(written, "table string, documents bigint")


def exploration_charts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exploration report: scan the stored tick table and statistics log and
    write the numbers behind each chart (price series, histogram with density
    overlay, box plot, correlation heat map, average price bars, price-volume
    scatter) plus the statistics summary, one Parquet table per chart under a
    run folder. Returns one row per chart: chart, rows written, path.
    """
    out = run_dir(spark, "exploration")
    # Each chart scans the four Parquet columns it needs again: a columnar scan
    # is cheaper and safer at scale than caching the whole tick table on
    # executor disks.
    ticks = _ticks(spark, base_dir).select("symbol", "timestamp", "price", "volume")
    outputs = {
        "price_series": tables.price_series(ticks),
        "price_histogram": distributions.price_histogram(ticks),
        "price_density": distributions.price_density(ticks),
        "price_box_stats": distributions.price_box_stats(ticks),
        "correlation_matrix": distributions.correlation_matrix(ticks),
        "average_price": mean_price(ticks),
        "price_volume_sample": tables.sample_rows(tables.price_volume_points(ticks), SAMPLE_FRACTION, SAMPLE_SEED),
        "stats_summary": symbol_summary(_latest_stats(spark, base_dir).withColumnRenamed("avg_price", "price")
                                        .withColumnRenamed("total_volume", "volume")),
    }
    for name, df in outputs.items():
        df.write.parquet(f"{out}/{name}")
    counts = [spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("chart"), "rows", F.lit(f"{out}/{name}").alias("path"))
              for name in outputs]
    return reduce(DataFrame.unionByName, counts)


def transfer_tables(spark: SparkSession, source: Store, target: Store, names: Sequence[str] = STORED_TABLES) -> DataFrame:
    """Copy tables to another store, read them back there, and compare both sides day by day."""
    reports = []
    for name in names:
        rows = source.read(spark, name)
        target.append(rows, name)
        compared = tables.compare_by_day(rows, target.read(spark, name).select(*rows.columns))
        reports.append(compared.select(F.lit(name).alias("table"), *compared.columns))
    return reduce(DataFrame.unionByName, reports)


def stored_table_transfer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the tick table and the statistics log to the store named in the session's settings.

    ``spark.tidemark.transfer.source.format`` with ``.option.<name>`` and the same for ``target`` choose the
    stores; without them the tables under ``base_dir`` go to ORC files in a new run folder.
    """
    source = Store("parquet", {"path": table_path(base_dir, "{table}")})
    target = Store("orc", {"path": f"{run_dir(spark, 'transfer')}/{{table}}"})
    return transfer_tables(spark, configured_store(spark, "spark.tidemark.transfer.source", source),
                           configured_store(spark, "spark.tidemark.transfer.target", target))


def symbol_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which symbols move together, hour by hour."""
    return distributions.symbol_correlation(read_table(spark, base_dir, "tick_history"))


def tick_history_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored tick table as trade messages in time order, published to the store named in the session's settings.

    ``spark.tidemark.replay.target.format`` with ``.option.<name>`` chooses it, such as ``kafka`` with its servers and topic; messages are
    unkeyed UTF-8. Without it, they go to text files in a new run folder.
    """
    messages = replayed_messages(read_table(spark, base_dir, "tick_history"))
    folder = run_dir(spark, "replay")
    messages.write.parquet(f"{folder}/messages")
    stored = spark.read.parquet(f"{folder}/messages")
    target = configured_store(spark, "spark.tidemark.replay.target", Store("text", {"path": f"{folder}/{{table}}"}))
    target.append(stored.orderBy("seq").select("value"), "trade_messages")
    return stored
