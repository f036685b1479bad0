"""SimHash groups against brute force over all pairs."""

import random

import numpy as np
import xxhash

from tidemark.llm.components import connected_components
from tidemark.llm.simhash import fingerprint, gray_rank, near_links, simhash_groups


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text, shingles in [("The  cat\nSat on É", ["the cat sat", "cat sat on", "sat on É"]), ("Two words", ["two words"])]:
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text.encode()) == want
    assert fingerprint(b" \t") == 0


def test_gray_rank_inverts_the_gray_code():
    n = np.arange(1000, dtype=np.uint64)
    assert (gray_rank(n ^ (n >> np.uint64(1))) == n).all()


def test_links_tie_all_near_fingerprints(spark, monkeypatch):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(30)]
    prints = {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 5))) & (2**64 - 1) for c in centres for _ in range(25)}
    prints |= {rng.getrandbits(64) for _ in range(200)} | {0, 2**64 - 1, 7}
    signed = sorted(p - 2**64 if p >> 63 else p for p in prints)
    near = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    want = components(signed, near)
    rows = spark.createDataFrame([(p,) for p in signed], "print long")
    for bucket in (20_000, 7):  # also with buckets dealt to several tasks
        monkeypatch.setattr("tidemark.llm.simhash.BUCKET", bucket)
        links = near_links(rows)
        assert components(signed, [(r.a, r.b) for r in links.collect()]) == want
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert {p: roots.get(p, p) for p in signed} == want


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901)], "a long, b long")
    assert {(r.node, r.root) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 301)} | {(901, 900)}


def test_groups_of_odd_rows(spark):
    text = " ".join(f"w{i * i % 91}" for i in range(400))
    rows = [(5, text, 1), (3, text.upper(), 1), (3, "other words here", 1), (9, None, 1), (8, " ", 1), (None, "lonely text", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print int")
    got = sorted(simhash_groups(docs).collect(), key=str)
    assert sorted((r.doc_id, r.component_id) for r in got if r.doc_id) == [(3, 3), (3, 3), (5, 3), (8, 8), (9, 8)]
    assert {r.fingerprint for r in got if r.doc_id in (8, 9)} == {"0" * 16}
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    assert simhash_groups(docs.limit(0)).count() == 0
