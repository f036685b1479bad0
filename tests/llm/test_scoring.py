"""Language-model scores: the base against counts, the model's normalisation, and odd rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import scoring


def base_score(text, counts):
    n, distinct = sum(counts.values()), len(counts)
    tokens = [*(text or "").encode().lower().split(), b""]
    return sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (distinct + 1))) for t in tokens), sum(counts[t] > 0 for t in tokens), len(tokens)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts in which each word says much about the next."""
    rng = random.Random(8)
    out = []
    for _ in range(400):
        word, text = rng.randint(0, 50), []
        for _ in range(rng.randint(1, 60)):
            text.append(f"W{word}")
            word = (3 * word + rng.choice([1, 1, 1, 2])) % 53 if rng.random() < 0.95 else rng.randint(100, 9999)
        out.append(" ".join(text))
    return out + ["", None, " \t\n", "x\x1cy é É", "w1 " * 20_000]


@pytest.mark.parametrize("frequent", [1 << 16, 10])
def test_scores(spark, texts, monkeypatch, frequent):
    monkeypatch.setattr(scoring, "FREQUENT", frequent)  # few places: most words go through the join
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(7, "same id", "s"), (None, "no id", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)
    training = docs.where("doc_id % 5 != 1")
    counts = Counter()
    for i, t, _ in rows:
        if i is not None and i % 5 != 1:
            counts.update([*(t or "").encode().lower().split(), b""])
    got = scoring.score_texts(docs, training).collect()
    key = lambda r: (r[0] or -1, r[1])
    want = sorted(((i, *base_score(t, counts)) for i, t, _ in rows), key=key)
    for r, (i, base, known, n) in zip(sorted(got, key=lambda r: (r.doc_id or -1, r.base_score)), want, strict=True):
        assert (r.doc_id, r.n_known, r.n_tokens, r.train_tokens) == (i, known, n, sum(counts.values()))
        assert r.base_score == pytest.approx(base)
    held = [r for r in got if r.doc_id and r.doc_id % 5 == 1]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    mass = rng.integers(1, 100, 60) + 0.5
    parameters = [p + rng.normal(0, 0.5, p.shape) for p in scoring._start(mass)]
    model = scoring.Model.of(parameters)
    for last, before in [(0, 0), (5, 59), (33, 2)]:
        every = np.arange(60)
        total = (10.0 ** model.log10(every, np.full(60, last), np.full(60, before))).sum()
        assert total == pytest.approx(1, abs=1e-4)


def test_each_frequent_word_is_predicted_by_its_context(spark, monkeypatch):
    monkeypatch.setattr(scoring, "SINGLE", 5)
    monkeypatch.setattr(scoring, "CLASS", 20)
    monkeypatch.setattr(scoring, "FREQUENT", 81)
    rng = random.Random(4)
    pairs = [(f"a{i}x", f"b{i}x") for i in range(40)]  # equal last bytes and frequencies: only the words tell them apart
    text = lambda: " ".join(w for _ in range(200) for w in rng.choice(pairs))
    training = spark.createDataFrame([(i, f"rare{i} {text()}") for i in range(200)], "doc_id long, text string").repartition(2)
    learned = scoring.learn_vocabulary(training)
    assert len(learned.place) == 81 and np.diff(learned.begin).max() <= 20
    docs = spark.createDataFrame([(1, " ".join(w for p in pairs for w in p)), (2, " ".join(w for (a, _), (_, b) in zip(pairs, pairs[1:]) for w in (a, b)))], "doc_id long, text string")
    right, wrong = (r.score / r.n_tokens for r in sorted(scoring.score_texts(docs, training).collect(), key=lambda r: r.doc_id))
    assert right > wrong + 0.1
    table = np.random.default_rng(1).normal(0, 1, (82, 2 * scoring.WIDTH + 1)).astype(np.float32)
    a, b = learned.begin[:2]
    logs = scoring.Words(learned, table).log10(np.arange(a, b), np.full(b - a, 3), lambda some: np.ones((len(some), scoring.WIDTH), np.float32))
    assert (10.0**logs).sum() == pytest.approx(1, abs=1e-4)


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    row = scoring.score_texts(docs, docs.limit(0)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert scoring.score_texts(docs.limit(0), docs).count() == 0
