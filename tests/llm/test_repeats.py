"""Repeated byte strings against a brute-force search over every window."""

import random
import time
from collections import defaultdict

import pytest

from tidemark.llm.repeats import remove_repeats, stored

SCHEMA = "doc_id long, text string, id string, tag string"


def made_up_texts(seed=3):
    """Random words with copied passages, periodic text and accents, made up for the test."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    fresh = lambda n: " ".join(word() for _ in range(n))
    shared = [fresh(30) for _ in range(4)]
    texts = []
    for i in range(60):
        parts = [fresh(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            cut = rng.randint(0, 20)
            parts += [passage[cut:], fresh(rng.randint(0, 10))]
        texts.append(" ".join(parts))
    return texts + [texts[5], texts[5], "ab" * 150, "x" + "ab" * 90, "a" * 130, "", None, "short"]


def brute(rows, width, keep_first):
    data = [(i, (t or "").encode()) for i, t in rows]
    places = defaultdict(list)
    for row, (i, b) in enumerate(data):
        for s in range(len(b) - width + 1):
            places[b[s : s + width]].append((row, s))
    covered = [bytearray(len(b)) for _, b in data]
    for found in places.values():
        for row, s in (found[1:] if keep_first else found if len(found) > 1 else []):
            covered[row][s : s + width] = b"\1" * width
    return [(i, bytes(x for x, c in zip(b, cov) if not c)) for (i, b), cov in zip(data, covered)]


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("width,deal", [(40, 3), (100, 10_000)])  # 3: also with fingerprints dealt to several tasks
def test_equals_brute_force(spark, monkeypatch, width, deal, keep_first):
    monkeypatch.setattr("tidemark.llm.repeats.DEAL", deal)
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).repartition(5)
    got = remove_repeats(docs, min_bytes=width, keep_first=keep_first).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in got) == brute(rows, width, keep_first)
    for r in got:
        assert r.n_bytes - len(r.kept) == sum(end - start for start, end in r.removed)


def test_repeated_and_null_ids(spark):
    long = "".join(chr(97 + i * i % 23) + str(i) for i in range(60))
    rows = [(1, long), (1, long), (1, "other"), (None, long + "z"), (None, None)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)
    got = remove_repeats(docs, min_bytes=50, keep_first=False).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in got) == [(0, b""), (0, b"z"), (1, b""), (1, b""), (1, b"other")]


def test_replayed_rows_keep_the_earliest_occurrence(spark):
    long = "".join(chr(97 + i * i % 23) + str(i) for i in range(60))
    docs = spark.createDataFrame([(i, t, None, None) for i, t in [(1, long), (1, long), (2, long), (2, "z" + long)]], SCHEMA)
    got = remove_repeats(docs, min_bytes=50, keep_first=True).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in got) == [(1, long.encode()), (1, long.encode()), (2, b""), (2, b"z")]


def test_a_stored_step_leaves_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {n for n in (files.apply(i).getName() for i in range(files.size())) if n.startswith("shuffle_")}

    before = shuffled()
    stored(spark.range(1000).repartition(3, "id"), "step")
    end = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not shuffled() - before


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
