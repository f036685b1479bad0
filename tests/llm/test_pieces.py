"""SentencePiece encoding and decoding: the same ids and texts as the library gives."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.support import data_dir
from tidemark.llm import pieces, queries

ODD = ["", None, " ", "a", " " * 100, "a" + " " * 33 + "b", " " * 17 + "é", "a" * 3000, "the" * 300, "\n" * 50, "==" * 40, "▁▁ ▁x",
       "<s> </s> <unk> <0x0A>", "nul \x00 byte", "漢字 🙂🙂 ǆ", "Same text", "Same text"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def table(model):
    return pieces.load_pieces(model)


def test_random_texts_get_the_library_s_ids(table, library):
    random.seed(5)
    bits = ["a", "b", "th", "in", "ing", "the ", " ", "  ", "\n", "\t", "é", "漢", "🙂", "▁", "12", "--", "aaaa", " " * 37, "<s>"]
    texts = ["".join(random.choices(bits, k=random.randrange(40))) for _ in range(3000)]
    ids, sizes = table.encode([t.encode() for t in texts])
    got = [part.tolist() for part in np.split(np.asarray(ids), np.cumsum(sizes)[:-1])]
    assert got == library.encode(texts)
    assert table.decode(ids, np.cumsum(sizes)) == [library.decode(ids) for ids in got]


def test_any_ids_decode_as_in_the_library(table, library):
    """Also ids that no text has: marks, unknown pieces and bytes that are no UTF-8."""
    random.seed(6)
    for _ in range(500):
        marks = random.choices([1, 2], k=random.randrange(3))
        ids = marks + [random.choice([random.randrange(3, 32_000), random.randrange(3, 259), 0, 259]) for _ in range(9)] + marks
        assert table.decode(pa.array(ids, pa.int32()), np.array([len(ids)])) == [library.decode(ids)]


def test_very_long_text_is_encoded_in_parts(table, library, monkeypatch):
    monkeypatch.setattr(pieces, "SLICE_BYTES", 1000)
    for text in ("words and é " * 2000, "a" * 5000, "漢" * 5000, " " * 5000):
        ids, sizes = table.encode([text.encode()])
        assert ids.to_pylist() == library.encode(text) and sizes.tolist() == [len(ids)]


def test_every_row_of_a_table(spark, model, library):
    rows = [(i % 14, t, "x", -1) for i, t in enumerate(ODD)] + [(None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, id int").repartition(3)
    got = pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect()
    want = [(i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t, *_ in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert pieces.encode_pieces(docs.limit(0), model).count() == 0


def test_model_that_changes_texts_is_refused(monkeypatch, model):
    monkeypatch.setattr(SentencePieceProcessor, "normalize", lambda self, text: text.lower())
    with pytest.raises(ValueError):
        pieces.load_pieces(model)


def test_round_trip_of_documents(spark, library):
    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text or "" for r in queries.read_documents(spark, folder).collect()}
    got = queries.piece_round_trip(spark, folder).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(texts[row.doc_id])
        sums = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids))]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *sums]
