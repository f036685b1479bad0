"""The corpus pipeline on the small shared tables and on odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_language import SYLLABLES, text_in
from tests.support import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_keep_columns_and_clean_documents(spark, scale):
    base = data_dir(scale)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    rows = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, rows = rows, corpus_pipeline.stored(stage(spark, rows, base), f"test-{name}")
        assert rows.columns == docs.columns
        assert rows.select("doc_id").subtract(before.select("doc_id")).count() == 0
        if name in ("language", "decontamination"):
            assert rows.count() > 0.9 * before.count()
    assert rows.groupBy("doc_id", "text").count().agg(F.max("count")).first()[0] <= 2 * docs.groupBy("doc_id", "text").count().agg(F.max("count")).first()[0]
    last = corpus_pipeline.STAGES[-1][1](spark, rows, base)
    assert last.count() == rows.count()


def test_empty_table(spark):
    base = data_dir("sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, base).count() == 0


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, "a"), (5, text, "a"), (5, text + " more", "a"), (3, text, "b"), (3, text, "b"), (None, text, "a"),
            (5, "another text of its own", "a"), (None, "no id", "a"), (None, "no id", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.distinct_texts(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[3], rows[6], rows[7]], key=str)


def test_clean_rows_under_the_id_of_a_benchmark_document_stay(spark, scratch):
    item = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, f"before {item} after"), (1, "a clean text"), (None, item), (None, "no id"), (2, None)]
    kept = corpus_pipeline.without_benchmarks(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 !", None), (3, None, None), (4, "漢", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.identified(spark, docs, "").collect()) == [1, 4]


def test_only_texts_in_learned_languages_stay(spark):
    rng = random.Random(3)
    clean = [(i, text_in(code, rng), code if i % 4 else None) for i, code in enumerate([*SYLLABLES] * 60)]
    noise = [(1000 + i, " ".join("".join(rng.choices("bdfghjlpqvwxyz", k=6)) for _ in range(60)), None) for i in range(20)]
    other = [(2000, "Это предложение на другом языке. " * 10, None)]
    docs = spark.createDataFrame(clean + noise + other + [(3000, "Ok", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.identified(spark, docs, "").collect()) == [*range(len(clean)), 3000]
