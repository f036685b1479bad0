"""Sinks: document collections, JSON messages for a topic, and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def export_documents(df: DataFrame, path: str, fmt: str = "json", options: dict | None = None,
                     source: DataFrame | None = None) -> int:
    """Append one document per row to a collection and return how many were written.

    Empty input writes nothing. If ``df`` is costly to compute, ``source`` can name
    the table it comes from, which is empty whenever ``df`` is. The count is an observed metric of the write
    itself, so the table is scanned once. With ``fmt="mongodb"`` (and the
    connector on the classpath) ``options`` name the database and collection;
    the default writes JSON Lines files. A rerun appends a second copy.
    """
    if (df if source is None else source).isEmpty():
        return 0
    observation = Observation("documents")
    observed = df.observe(observation, F.count(F.lit(1)).alias("documents"))
    # Every document has all fields, nulls included.
    own = {"ignoreNullFields": "false"} if fmt == "json" else {}
    writer = observed.write.mode("append").format(fmt).options(**(own | (options or {})))
    if fmt in ("json", "parquet", "orc", "csv", "text"):
        writer.save(path)
    else:
        writer.save()
    return int(observation.get["documents"])


def to_json_messages(df: DataFrame) -> DataFrame:
    """One unkeyed UTF-8 JSON message per row (``value``), nulls written as nulls."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))


def publish_json(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish each row as a JSON message to a Kafka topic (needs the Kafka connector)."""
    (to_json_messages(df).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
