"""From raw documents to token ids: the stages that prepare a training corpus, one after another.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps of ``docs``, with the columns of ``documents``; the last one
returns the documents' places in the token file. Between stages the documents are stored in the shared folder.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language, mixing, overlaps, simhash, token_files
from tidemark.llm.common import read_documents, stored
from tidemark.operators.sizing import broadcast_if_small


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in. If no document has a label, all with a letter stay."""
    learned = language.learn_languages(docs)
    return language.in_learned_language(docs, learned, language.least_shares(docs) if learned.languages else {})


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, the one with the least id. Ids may repeat: each row has a key of its own here."""
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    groups = simhash.simhash_groups(keyed, id_col="_row", shingle_words=3, max_bits=3).select(F.col("_row").alias("of"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_row")
    first = (keyed.select("_row", order.alias("order")).join(groups, F.col("_row") == F.col("of"))
             .groupBy("component_id").agg(F.min("order").alias("first")).select("first._row"))
    return keyed.join(first, "_row", "left_semi").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Ids may repeat: each row has a key of its own here."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    found = stored(overlaps.benchmark_matches(keyed, benchmark, id_col="_row").select(F.col("_row").alias("found")).distinct(), "benchmark-documents")
    return keyed.join(broadcast_if_small(found), F.col("_row") == F.col("found"), "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many copies of each document as the mix of sources takes."""
    mix = mixing.mix_sources(docs).where("copies > 0").select(
        F.col("id").alias("of"), F.col("source").alias("of_source"), F.col("size").alias("of_size"), F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    same = (docs["doc_id"].eqNullSafe(mix["of"]) & docs["source"].eqNullSafe(mix["of_source"])
            & (mixing.text_size(docs["text"]) == mix["of_size"]))
    return docs.join(mix, same).select(*[docs[c] for c in docs.columns])


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids and return each one's place, length and checksum in the file."""
    definition = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    path = token_files.write_token_file(docs, definition, end_id=2)
    return token_files.read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("language", identified),
    ("near_duplicates", distinct_texts),
    ("decontamination", without_benchmarks),
    ("source_mix", mixed),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
