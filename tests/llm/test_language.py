"""Language identification on held-out made-up texts and on odd rows."""

import random

from tidemark.llm.language import identify_languages, learn_languages

SYLLABLES = {"aa": "ka ti mo re".split(), "bb": "schu berg ein tz".split(), "cc": "èa oux né ti".split()}


def text_in(language, rng, n=40):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, text_in(code, rng), code) for i, code in enumerate(["aa", "bb", "cc"] * 40)]
    learned = learn_languages(spark.createDataFrame(rows + [(900, None, "aa"), (901, "kati", None)], "doc_id long, text string, lang string"))
    assert learned.languages == ["aa", "bb", "cc"]
    fresh = [(i, text_in(code, rng, 15), code) for i, code in enumerate(["aa", "bb", "cc"] * 40)]
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 34 !!", "aa"), (None, "kati more", "aa"), (7, "漢", "aa")]
    got = identify_languages(spark.createDataFrame(fresh + odd, "doc_id long, text string, score string"), learned).collect()
    assert len(got) == len(fresh) + len(odd)
    found = {r.doc_id: r for r in got[: len(fresh)]}
    assert all(found[i].lang_pred == code for i, _, code in fresh)
    assert [r.lang_pred for r in got[len(fresh):]][:4] == ["und"] * 3 + ["aa"]
    assert all(0 <= r.score <= 1 for r in got)


def test_nothing_learned(spark):
    learned = learn_languages(spark.createDataFrame([], "text string, lang string"))
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [tuple(r) for r in identify_languages(docs, learned).collect()] == [(1, "und", 0.0)]
    assert identify_languages(docs.limit(0), learned).count() == 0
