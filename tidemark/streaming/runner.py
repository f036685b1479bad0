"""Starting, finishing and reading back streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.batchlog import BatchLog


def start(df: DataFrame, checkpoint: str, sink: Callable, output_mode: str = "append",
          available_now: bool = True, processing_time: str | None = None,
          query_name: str | None = None) -> StreamingQuery:
    """Start ``df`` with a checkpoint; ``sink`` configures the writer (format or foreachBatch).

    ``available_now`` processes everything landed so far in bounded
    micro-batches and stops; otherwise the query runs on ``processing_time``.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return sink(writer).start()


def parquet_sink(path: str, partition_by: list[str] | None = None) -> Callable:
    """Append to a Parquet table; the file sink's log makes each batch land exactly once."""
    def configure(writer):
        writer = writer.format("parquet").option("path", path)
        return writer.partitionBy(*partition_by) if partition_by else writer
    return configure


def batch_log_sink(path: str) -> Callable:
    """Write each micro-batch (e.g. the changed groups of an update-mode
    aggregate) to its own ``batch_id=N`` folder, replacing it if the batch is
    replayed after a failure, so the log is idempotent. A log that was begun
    with older rows, or rewritten, goes on after them."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        BatchLog(batch.sparkSession, path, batch.schema.toDDL()).write(batch, batch_id)

    def configure(writer):
        return writer.foreachBatch(write_batch)
    return configure


def finish(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to end; re-raise a query's failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a sink's table; an empty DataFrame of ``schema`` if nothing was written."""
    from tidemark.sources.tables import is_directory
    if is_directory(spark, path):
        try:
            return spark.read.parquet(path)
        except Exception as err:  # a sink folder with only its log has no schema yet
            if "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
    return spark.createDataFrame([], schema)


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """The last row written per key in a batch log (largest batch_id)."""
    rest = [c for c in log.columns if c not in keys]
    last = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("_r"))
    return last.select(*keys, *[F.col("_r").getField(c).alias(c) for c in rest])


def console_sink(rows: int = 20, truncate: bool = False) -> Callable:
    """Print each micro-batch (for watching a stream; use a table sink for results)."""
    def configure(writer):
        return writer.format("console").option("numRows", str(rows)).option("truncate", str(truncate).lower())
    return configure


def memory_sink(name: str) -> Callable:
    """Keep the output in an in-memory table of the driver (small outputs and tests only)."""
    def configure(writer):
        return writer.format("memory").queryName(name)
    return configure
