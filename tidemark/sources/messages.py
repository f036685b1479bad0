"""Landed message sources (batch and streaming) and the labelled-news and tick files.

Messages land as rows of ``value`` text with their arrival order columns
(``msg_id`` for files; topic partition and offset for Kafka). The same
operators run on the batch table and on the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.operators.sequence import sequence_numbers
from tidemark.sources.tables import is_directory, table_path


# Files per micro-batch when streaming landed tables: bounds one batch (and so
# the rows one symbol's stateful step sees at once).
MAX_FILES_PER_TRIGGER = 64


def read_landed_stream(spark: SparkSession, base_dir: str, name: str, schema: T.StructType,
                       max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream a landed Parquet table; files added to it later are picked up in order.

    A table stored as a folder is streamed as that folder; a table stored as a
    single file is streamed from its parent folder with a file-name filter.
    ``max_files_per_trigger`` bounds a micro-batch (backpressure).
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "latest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic; yields ``value`` text plus its ordering columns.

    Needs the Spark Kafka connector on the classpath. The arrival order of a
    record is (partition, offset); ``msg_id`` is left null because a topic has
    no global order.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return decode_payload(reader.load())


def decode_payload(records: DataFrame) -> DataFrame:
    """Cast binary Kafka values to text and keep only the arrival order columns."""
    return records.select(
        F.lit(None).cast("bigint").alias("msg_id"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("value"),
    )


def read_news_directory(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream article lines (one JSON object per line) from text files landing in a folder."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_labelled_news_csv(spark: SparkSession, path: str,
                           text_column: str = "Description",
                           label_column: str = "Sentiment",
                           line_sep: str | None = None) -> DataFrame:
    """Load a labelled news CSV with a header; quoted fields may span lines.

    Columns are found by name. An empty field is null, and all other text is kept as it is. Name ``line_sep`` if
    texts hold other line ends than the file's records; otherwise it is detected.

    ``row_id`` has no value twice and follows from the rows alone: distinct rows are numbered in the
    order of a hash, and the copies of a row come after all distinct rows, so no copy needs a window of its own.
    """
    reader = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
    raw = (reader.option("lineSep", line_sep) if line_sep else reader).csv(path)
    texts = raw.select(F.nullif(text_column, F.lit("")).alias("description"), F.nullif(label_column, F.lit("")).alias("sentiment"))
    rows = texts.groupBy("description", "sentiment").agg(F.count(F.lit(1)).alias("_copies"))
    hashed = rows.withColumn("_hash", F.xxhash64("description", "sentiment")).withColumn("_bucket", F.shiftright("_hash", 52))
    numbered = sequence_numbers(hashed, [], "_bucket", ["_hash", "description", "sentiment"], "_number")
    distinct = rows.agg(F.count(F.lit(1))).scalar()
    return (numbered.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1)))
            .select((F.col("_number") + F.col("_copy") * distinct).alias("row_id"), "description", "sentiment"))


def read_ticks_csv(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Load ticks stored as CSV with the header ``symbol,timestamp,price,volume``."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schemas.TICK).option("header", "true").csv(path)
