"""Token files: exact round trip against direct encoding."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import token_files

ODD = ["Hello, World! It's the dog's 123 bones and éclair ΑΣ \x1c x", "", None, " \n ", "<|endoftext|> a<|endoftext|>b",
       "zü ̈x 漢字 🙂🙂!!", "word " * 30_000, "I'LL'S we're 'sun ' s x.'s—.y…,z", "A<|EndOfText|>.b C,d", "́ͅ a ́b"]


@pytest.fixture(scope="module")
def definition():
    return open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read()


def test_planes_give_the_ids_back():
    for n in (0, 1, token_files.BLOCK_IDS, token_files.BLOCK_IDS + 5):
        ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
        planes = token_files.pack_ids(ids)
        assert len(planes) == 4 * -(-n // token_files.BLOCK_IDS)
        assert (token_files.unpack_ids(planes) == ids).all()


def test_file_holds_what_the_tokenizer_gives(spark, definition, monkeypatch):
    tokenizer = Tokenizer.from_str(definition)
    rows = [(100 - i, t, -1) for i, t in enumerate(ODD)] + [(None, "no id", 0), (95, "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(4)
    path = token_files.write_token_file(docs, definition, end_id=2)
    at, want = 0, []
    for i, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((i, at, len(ids), np.array(ids, "<u4").tobytes()))
        at += len(ids)
    got = token_files.read_token_file(spark, path).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in got] == want


def test_empty_table(spark, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.read_token_file(spark, token_files.write_token_file(docs, definition)).count() == 0
