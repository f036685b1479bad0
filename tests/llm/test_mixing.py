"""The source mix: targets against an iterative rule, taken words against targets."""

import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm.mixing import mix_sources, source_targets


def iterated_targets(sizes, weights=(5, 2, 1), share=1.5):
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not above:
            return target | {s: level * weight[s] for s in free}
        target |= {s: 2 * sizes[s] for s in above}
        left -= sum(2 * sizes[s] for s in above)
        free -= above
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 5, 100, 900, 20_000]) for s in ["a", "B", "é", "zz", "c", None]}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    assert got == pytest.approx(iterated_targets(sizes))


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * int(rng.paretovariate(1.1) * 5), rng.choice(["a"] * 6 + ["b", "c", None])) for i in range(3000)]
    rows += [(i, t, "d") for i, t in [(1, None), (1, "x y"), (1, "x y"), (None, " z "), (5, "")]]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, size int")
    mix = mix_sources(docs)
    assert mix.agg(F.sum("rows")).first()[0] == len(rows)
    assert mix.where("copies not between 0 and 2").count() == 0
    for r in mix.groupBy("source").agg(F.sum(F.expr("size * rows")).alias("size"), F.sum(F.expr("size * rows * copies")).alias("taken"),
                                       F.any_value("source_size").alias("source_size"), F.any_value("target").alias("target")).collect():
        assert r["size"] == r.source_size
        assert abs(r.taken - r.target) <= max(5, 0.002 * r.target), r
    assert sorted(map(str, mix.collect())) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
