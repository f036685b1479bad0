"""Benchmark matches against a comparison of every item with every place of every document."""

import random
import re
import string

from tidemark.llm.overlaps import benchmark_matches


def brute(docs, items, window=13, similarity=0.8):
    plain = lambda t: re.sub("[%s]" % re.escape(string.punctuation), "", (t or "").lower()).split()
    found = set()
    for i, text in docs:
        words = plain(text)
        for item, item_text in items:
            own = plain(item_text)
            width = min(window, len(own))
            for at in range(-len(own), len(words)):
                same = [0 <= at + k < len(words) and words[at + k] == w for k, w in enumerate(own)]
                if len(own) >= 4 and any(sum(same[k : k + width]) >= similarity * width for k in range(len(own) - width + 1)):
                    found.add((i, item, at, sum(same), len(own)))
    return found


def test_equals_brute_force(spark):
    rng = random.Random(4)
    fresh = lambda n: [f"w{rng.randint(0, 3000)}" for _ in range(n)]
    items = [(i, " ".join(fresh(rng.randint(14, 50)))) for i in range(20)]
    items += [(50, items[0][1]), (50, items[0][1]), (51, None), (52, "a b c"), (53, "four small words here")]
    docs = []
    for i in range(150):
        text = fresh(rng.randint(0, 60))
        if i % 3:
            part = items[rng.randrange(20)][1].split()
            part = part[rng.choice([0, 0, 5]):]
            if i % 3 == 2:  # substituted words
                part = ["other" if k % 7 == 3 else w for k, w in enumerate(part)]
            text[10:10] = part
        docs.append((i, " ".join(text)))
    docs += [(3, None), (3, "Four, small WORDS here!"), (None, docs[1][1]), (7, "")]
    got = benchmark_matches(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string").repartition(3),
                            spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute(docs, items)


def test_short_items_with_a_replaced_word(spark):
    items = [(n, " ".join(f"i{n}w{k}" for k in range(n))) for n in range(3, 14)]
    docs = [(100 * n + k, " ".join(["before", *(w if at != k else "other" for at, w in enumerate(text.split())), "after"]))
            for n, text in items for k in range(n + 1)]
    got = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {tuple(r) for r in got} == brute(docs, items)
    assert {r.doc_id for r in got} >= {100 * n + k for n in range(5, 14) for k in range(n + 1)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words that are here")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words that are here")], "item_id long, text string")
    assert benchmark_matches(docs, items).count() == 1
    assert benchmark_matches(docs.limit(0), items).count() == benchmark_matches(docs, items.limit(0)).count() == 0
