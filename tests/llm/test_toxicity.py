"""The toxicity classifier on held-out made-up texts and odd rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.llm.toxicity import learn_toxicity, score_toxicity


def made_up(rng, n, marks, common):
    """Texts of invented words; toxic ones hold a made-up marker word or another form of it."""
    rows = []
    for i in range(n):
        words = [rng.choice(common) + rng.choice(["", "en", "ly"]) for _ in range(rng.randint(3, 60))]
        toxic = rng.random() < 0.3
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(marks) + rng.choice(["", "a", "ero", "ix"]))
        rows.append((i, " ".join(words), int(toxic), "xx"))
    return rows


def taught(rows):
    """Documents may have columns that are named like those used within."""
    docs = rows.drop("toxic").selectExpr("*", "0 AS key", "'x' AS label", "1 AS of")
    return learn_toxicity(docs, rows.select("doc_id", "toxic"))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(3)
    common = ["".join(rng.choice("abdeiklmnorst") for _ in range(rng.randint(3, 8))) for _ in range(300)]
    rows = made_up(rng, 1500, ["grobnak", "zurvlist"], common)
    schema = "doc_id long, text string, toxic int, lang string"
    learned = taught(spark.createDataFrame(rows[:1000] + [(5000, None, 0, None), (5001, "grobnak", None, None)], schema))
    held = spark.createDataFrame(rows[1000:] + [(6000, None, 0, None), (6001, "", 0, None), (None, "12 !!", 0, None)], schema)
    got = score_toxicity(held, learned).collect()
    assert len(got) == 503 and all(0 <= r.score <= 1 for r in got)
    right = {i: t for i, _, t, _ in rows[1000:]}
    assert sum((r.score >= 0.5) == right[r.doc_id] for r in got if r.doc_id in right) / 500 > 0.93


def test_rows_beyond_the_first_are_learned_from(spark):
    """One made-up marker word occurs only in rows that aren't among those training starts with."""
    rng = random.Random(8)
    common = ["".join(rng.choice("abdeiklmnorst") for _ in range(rng.randint(3, 8))) for _ in range(200)]
    schema = "doc_id long, text string, toxic int, lang string"
    rows = spark.createDataFrame(made_up(rng, 4000, ["grobnak"], common), schema)
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id")))
    late = (F.col("place") > 200) & (F.col("doc_id") % 2 == 0)
    rows = rows.withColumn("place", place).withColumn("text", F.when(late, F.replace("text", F.lit("grobnak"), F.lit("zurvlist"))).otherwise(F.col("text")))
    rows = rows.select("doc_id", "text", "toxic", "lang").repartition(4, "doc_id")
    learned = learn_toxicity(rows, rows.select("doc_id", "toxic"), max_rows=400)
    held = made_up(rng, 400, ["zurvlist"], common)
    got = {r.doc_id: r.score >= 0.5 for r in score_toxicity(spark.createDataFrame(held, schema), learned).collect()}
    assert sum(got[i] == toxic for i, _, toxic, _ in held) / 400 > 0.9


def test_one_label_or_none(spark):
    schema = "doc_id long, text string, toxic int, lang string"
    for rows in ([], [(1, "a text", 0, "xx")]):
        learned = taught(spark.createDataFrame(rows, schema))
        docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
        assert 0 <= score_toxicity(docs, learned).first().score <= 1
        assert score_toxicity(docs.limit(0), learned).count() == 0
