"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import extraction, language, minhash, mixing, overlaps, pieces, repeats, scoring, simhash, token_files, toxicity
from tidemark.llm.common import fold, read_documents


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    cut = repeats.remove_repeats(read_documents(spark, base_dir), min_bytes=400, keep_first=False)
    return cut.select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.simhash_groups(read_documents(spark, base_dir), shingle_words=3, max_bits=3)


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from four of five folds of the labelled ones."""
    docs = read_documents(spark, base_dir, "doc_id", "text", "lang")
    learned = language.learn_languages(docs.where(fold(F.col("doc_id")) != 0))
    found = language.identify_languages(docs, learned)
    return found.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred", "score")


def token_id_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from the token file written of all documents."""
    definition = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    path = token_files.write_token_file(read_documents(spark, base_dir), definition, end_id=2)
    return token_files.read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that a mix of the sources, weighted 5, 2, 1 in turn, takes from each document."""
    mix = mixing.mix_sources(read_documents(spark, base_dir), weights=(5, 2, 1), share=1.5, limit=2)
    return (mix.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with the items they hold."""
    benchmark = spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")
    return overlaps.benchmark_matches(read_documents(spark, base_dir), benchmark)


def edited_text_likeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How close each document's fingerprint is to that of the next document, and of a text made of halves of both."""
    docs = read_documents(spark, base_dir, "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    rows = minhash.beside_next(docs, "doc_id", ["text", "print"], lambda df: minhash.with_fingerprint(df, "text", "print"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.char_length("text") - half), F.left("next_text", half))
    rows = rows.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), edited.alias("edited"), "print", "next_print")
    return minhash.with_fingerprint(rows, "edited", "edited_print").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        minhash.packed("print").alias("fingerprint"), minhash.packed("edited_print").alias("edited_fingerprint"),
        minhash.likeness("print", "edited_print").alias("near_edited"), minhash.likeness("print", "next_print").alias("near_next"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probabilities of every document, under word counts and under a language model of four of five folds."""
    docs = read_documents(spark, base_dir, "doc_id", "text")
    scores = scoring.score_texts(docs, docs.where(fold(F.col("doc_id")) != 1))
    return scores.withColumn("held_out", fold(F.col("doc_id")) == 1)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labels of four of five folds."""
    docs = read_documents(spark, base_dir, "doc_id", "text", "lang")
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic").where(fold(F.col("doc_id")) != 0)
    scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return scores.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = extraction.extract_texts(spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and checksum of each document's SentencePiece ids, and the checksum of the text that they decode to."""
    model = (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()
    decoded = pieces.decode_pieces(pieces.encode_pieces(read_documents(spark, base_dir), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
