"""MinHash likeness against exact Jaccard likeness, and rows beside their neighbours."""

import random
import statistics

import pytest

from tidemark.llm.minhash import BINS, beside_next, likeness, packed, with_fingerprint


def test_likeness_estimates_jaccard(spark):
    rng = random.Random(6)
    shingles = lambda t: {tuple(t.lower().split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))}
    rows = []
    for n in [6, 12, 40, 150, 600] * 30:
        a = [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
        cut = rng.randint(0, n)
        b = a[:cut] + [f"w{rng.randint(0, 10**6)}" for _ in range(n - cut)]
        rows.append((" ".join(a), " ".join(b)))
    df = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "pa"), "b", "pb")
    errors = []
    for r in df.select("a", "b", likeness("pa", "pb").alias("near")).collect():
        a, b = shingles(r.a), shingles(r.b)
        errors.append(r.near - len(a & b) / len(a | b))
    assert abs(statistics.mean(errors)) < 0.02
    assert statistics.pstdev(errors) < 0.07


def test_odd_texts(spark):
    texts = [None, "", " \t ", "One", "one", "one two", " ONE  two\n", "x " * 50_000]
    df = with_fingerprint(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "print")
    got = [r[0] for r in df.select(packed("print")).collect()]
    assert all(len(p) == 2 * BINS for p in got)
    assert got[0] == got[1] == got[2] and got[3] == got[4] and got[5] == got[6]
    assert len(set(got)) == 4


@pytest.mark.parametrize("ids", [[5], [1, 2, 3], [9000, 5, 2_000_000, 1023, 1024, 1025, -7, 70_000], list(range(0, 40_000, 37)), [3, 3, None, 8]])
def test_next_in_descending_order(spark, ids):
    rows = [(i, f"t{i}") for i in ids]
    got = beside_next(spark.createDataFrame(rows, "id long, v string").repartition(3), "id", ["v"]).collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0]), reverse=True)
    want = [(*r, order[(k + 1) % len(order)][1]) for k, r in enumerate(order)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert beside_next(spark.createDataFrame([], "id long, v string"), "id", ["v"]).count() == 0
