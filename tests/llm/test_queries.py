"""The queries over whole tables, each against a plain version of what it promises."""

import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from tests.support import data_dir
from tidemark.llm import queries
from tidemark.llm.simhash import fingerprint

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def docs():
    rows = pq.read_table(os.path.join(data_dir(SCALE), "documents.parquet")).to_pylist()
    return {r["doc_id"]: r for r in sorted(rows, key=lambda r: r["doc_id"])}


def fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def lowered(text):
    return (text or "").encode().lower().split()


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def by_id(spark, query):
    rows = query(spark, data_dir(SCALE)).collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_language_model_scores(spark, docs):
    counts = Counter()
    for i, row in docs.items():
        if fold(i) != 1:
            counts.update([*lowered(row["text"]), None])
    total, distinct = sum(counts.values()), len(counts)
    got = by_id(spark, queries.language_model_scores)
    assert got.keys() == docs.keys()
    for i, row in docs.items():
        tokens = [*lowered(row["text"]), None]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(i) == 1, len(tokens), sum(t in counts for t in tokens), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert math.isfinite(r.score) and r.score < 0


def test_source_mix(spark, docs):
    size = {i: len(lowered(row["text"])) for i, row in docs.items()}
    sources = defaultdict(int)
    for i, row in docs.items():
        sources[row["source"]] += size[i]
    names = sorted(sources, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[n % 3] for n, s in enumerate(names)}
    targets, left, open_sources = {}, 1.5 * sum(size.values()), set(names)
    while open_sources:
        each = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if each * weights[s] > 2 * sources[s]}
        for s in full or open_sources:
            targets[s] = 2 * sources[s] if full else each * weights[s]
        left -= sum(targets[s] for s in full)
        open_sources = open_sources - full if full else set()
    got = by_id(spark, queries.source_mix)
    assert got.keys() == docs.keys()
    taken = defaultdict(int)
    for i, row in docs.items():
        r = got[i]
        assert (r.size, r.source_size) == (size[i], sources[row["source"]])
        assert r.target == pytest.approx(targets[row["source"]])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[row["source"]] += r.taken
    for s in names:  # no nearer than the shortest document allows
        assert abs(taken[s] - targets[s]) <= max(size[i] for i, row in docs.items() if row["source"] == s)


def test_simhash_components(spark, docs):
    prints = {i: fingerprint((row["text"] or "").encode()) for i, row in docs.items()}
    least = {i: i for i in docs}
    changed = True
    while changed:
        changed = False
        for a in docs:
            near = min(least[b] for b in docs if (prints[a] ^ prints[b]).bit_count() <= 3)
            changed |= near < least[a]
            least[a] = min(least[a], near)
    got = by_id(spark, queries.simhash_components)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", least[i]) for i in docs}


def test_edited_text_likeness(spark, docs):
    def shingles(text):
        words = lowered(text)
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    def jaccard(a, b):
        return len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))

    got = by_id(spark, queries.edited_text_likeness)
    assert got.keys() == docs.keys()
    order = sorted(docs, reverse=True)
    errors = []
    for i, after in zip(order, order[1:] + order[:1]):
        text, following, r = docs[i]["text"] or "", docs[after]["text"] or "", got[i]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha256(edited.encode()))
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert (r.near_next == 1) >= (text == following)
        errors += [r.near_edited - jaccard(text, edited), r.near_next - jaccard(text, following)]
    assert math.sqrt(sum(e * e for e in errors) / len(errors)) < 0.06
    prints = defaultdict(set)
    for i, r in got.items():
        prints[docs[i]["text"] or ""].add(r.fingerprint)
    assert all(len(p) == 1 for p in prints.values())


def test_predicted_languages(spark, docs):
    got = by_id(spark, queries.predicted_languages)
    assert got.keys() == docs.keys()
    learned = {row["lang"] for i, row in docs.items() if fold(i)} - {None}
    assert all(r.held_out == (fold(i) == 0) and 0 <= r.score <= 1 and r.lang_pred in learned | {"und"} for i, r in got.items())
    held_out = [i for i, row in docs.items() if fold(i) == 0 and row["lang"] in learned]
    assert sum(got[i].lang_pred == docs[i]["lang"] for i in held_out) >= 0.9 * len(held_out)


def test_toxicity_scores(spark, docs):
    got = by_id(spark, queries.toxicity_scores)
    assert got.keys() == docs.keys()
    assert all(r.held_out == (fold(i) == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for i, r in got.items())


def test_page_texts(spark):
    pages = pq.read_table(os.path.join(data_dir(SCALE), "pages.parquet")).to_pylist()
    rows = queries.page_texts(spark, data_dir(SCALE)).collect()
    assert sorted((r.page_id, r.url) for r in rows) == sorted((p["page_id"], p["url"]) for p in pages)
    assert all(r.n_chars == len(r.text) and r.text == r.text.strip() for r in rows)


def test_repeated_passages(spark, docs):
    data = {i: (row["text"] or "").encode() for i, row in docs.items()}
    places = defaultdict(list)
    for i, text in data.items():
        for at in range(len(text) - 399):
            places[hashlib.blake2b(text[at : at + 400], digest_size=16).digest()].append((i, at))
    gone = {i: bytearray(len(text)) for i, text in data.items()}
    for found in places.values():
        if len(found) > 1:
            for i, at in found:
                gone[i][at : at + 400] = b"\1" * 400
    got = by_id(spark, queries.repeated_passages)
    assert {i: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for i, r in got.items()} == {
        i: (len(text), sum(gone[i]), len(bytes(gone[i]).replace(b"\0", b" ").split()), sha256(bytes(b for b, g in zip(text, gone[i]) if not g)))
        for i, text in data.items()}


def test_token_id_digests(spark, docs):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want, start = {}, 0
    for i, row in docs.items():
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        want[i] = (start, len(ids), zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids)))
        start += len(ids)
    got = by_id(spark, queries.token_id_digests)
    assert {i: (r.start, r.n_tokens, r.ids_crc32) for i, r in got.items()} == want


def test_piece_round_trip(spark, docs):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = {}
    for i, row in docs.items():
        ids = model.encode(row["text"] or "")
        want[i] = (len(ids), sha256(",".join(map(str, ids)).encode()), sha256(model.decode(ids).encode()))
    got = by_id(spark, queries.piece_round_trip)
    assert {i: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for i, r in got.items()} == want
