"""Hard negatives: the same rows as a search of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, leaf int"


def brute_force(rows, every=10):
    rows = [(i, label, np.floor(256 * np.asarray(v, float)).astype(int)) for i, v, label, *_ in rows
            if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    width = max((len(v) for *_, v in rows), default=0)
    rows = [(i, label, np.pad(v, (0, width - len(v)))) for i, label, v in rows]
    found = []
    for anchor, own, vector in rows:
        if anchor % every == 0:
            scores = sorted(((-int(v @ vector), i, label) for i, label, v in rows if i != anchor))
            for p, positive, _ in [s for s in scores if s[2] == own][:5]:
                fits = [s for s in scores if s[2] != own and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
                found += [(anchor, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(fits)]
    return sorted(found)


def clustered(n, seed, spread):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 8))
    return [(i, (centres[i % 12] + spread * rng.normal(size=8)).round(2).tolist(), int(rng.integers(4)), "x", -1) for i in range(n)]


ODD = [(600, None, 1, "a", 0), (610, [], 1, "a", 0), (620, [None] * 8, 2, "a", 0), (630, [float("nan")] * 8, 2, "a", 0), (640, [float("inf")] * 8, 2, "a", 0),
       (650, [1.0] * 8, None, "a", 0), (None, [1.0] * 8, 1, "a", 0), (660, [1.5, 2.0], 3, "a", 0), (670, [0.0] * 8, 3, "a", 0)]


@pytest.mark.parametrize("rows", [
    clustered(400, 1, 0.3) + ODD,
    [(i, [1.0, 0.5], i % 3, "same", 0) for i in range(90)] + [(90 + i, [0.6, 0.3], i % 3, "same", 0) for i in range(60)],  # ties only
    [(0, [1.0], 1, "alone", 0)],
    [],
], ids=["clusters", "ties", "one row", "empty"])
def test_same_as_all_pairs(spark, monkeypatch, rows):
    monkeypatch.setattr(negatives, "SAMPLE", 60)
    monkeypatch.setattr(negatives, "LEAF_ROWS", 20)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", 15)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = negatives.mine_negatives(df, F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_tree_rules_leaves_out_but_loses_no_row():
    rows = np.array([np.floor(256 * np.asarray(r[1])) for r in clustered(2000, 2, 0.05)]).astype(np.int64)
    tree = negatives.SplitTree(rows[:200], float((rows.astype(float) ** 2).sum(1).max()))
    leaf = tree.place(rows)
    scores = rows[:50] @ rows.T
    high = scores.max(1)
    low = (high * 0.9).astype(int)
    asked = {(i, n) for n, held in tree.visits(rows[:50], low, high) for i in held.tolist()}
    assert {(i, leaf[j]) for i, j in zip(*np.nonzero((scores >= low[:, None]) & (scores <= high[:, None])))} <= asked
    assert len(asked) < 50 * tree.leaves / 3


def test_large_components_are_multiplied_exactly():
    a = np.array([[2**31 - 1, 3]])
    assert negatives.inner_products(a, a).tolist() == [[(2**31 - 1) ** 2 + 9]]
