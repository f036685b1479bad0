"""Language identification with bit-sliced Bloom filters of n-grams.

A filter slot is a word with one bit for each language. An n-gram of a language sets that
language's bit in ``PROBES`` slots; the AND of an n-gram's slots then gives, in one look-up, all
languages that hold it. A text goes to the language that holds most of its n-grams, after the matches that the
filter's fill lets through by chance are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import LETTER, fold, stored, text_slices

GRAM_BYTES = 5
PROBES = 3
SLOT_BITS = 20
#: An n-gram belongs to a language if it makes up this share of the language's n-grams, and is at least
#: this many times as frequent there as where it is most frequent.
LEAST_SHARE, LEAST_RATIO = 2e-6, 0.2

# ASCII letters in lower case; other ASCII characters count as spaces.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def grams(text: bytes) -> np.ndarray:
    """The n-grams of a text, as integers. The text counts as set between spaces."""
    data = np.frombuffer(b" " + b" ".join(text.translate(PLAIN).split()) + b" ", np.uint8).astype(np.uint64)
    n = max(0, len(data) - GRAM_BYTES + 1)
    found = np.zeros(n, np.uint64)
    for i in range(GRAM_BYTES):
        found |= data[i : i + n] << np.uint64(8 * i)
    return found


def slots(found: np.ndarray) -> list[np.ndarray]:
    """The filter slots of each n-gram."""
    mixed = found * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return [(mixed >> np.uint64(64 - SLOT_BITS * (i + 1))) & np.uint64(2**SLOT_BITS - 1) for i in range(PROBES)]


@dataclass
class LanguageFilter:
    """``table`` has a row of 64-bit words for each slot, with one bit for each of ``languages``."""

    languages: list[str]
    table: np.ndarray

    def __post_init__(self):
        fill = [np.count_nonzero(self._bit(self.table, i)) / len(self.table) for i in range(len(self.languages))]
        self.chance = np.array(fill) ** PROBES

    def _bit(self, held: np.ndarray, language: int) -> np.ndarray:
        return held[:, language // 64] >> np.uint64(language % 64) & np.uint64(1)

    def shares(self, text: bytes) -> np.ndarray:
        """For each language, the share of the text's n-grams that it holds."""
        total, n = np.zeros(len(self.languages)), 0
        for at in range(0, len(text), 1 << 20):
            found = grams(text[at : at + (1 << 20)])
            first, *others = slots(found)
            held = self.table[first]
            for slot in others:
                held &= self.table[slot]
            total += [np.count_nonzero(self._bit(held, i)) for i in range(len(self.languages))]
            n += len(found)
        return np.clip((total / max(n, 1) - self.chance) / (1 - self.chance), 0, 1)

    def most_known(self, text: bytes) -> tuple[str, float]:
        """The language, and the most that its share may be, as the n-grams of a short text say little; ``und`` and -1 without letters."""
        language, share = self.predict(text)
        n = len(b" ".join(text.translate(PLAIN).split())) + 1
        return (language, share + (GRAM_BYTES / n) ** 0.5) if language != "und" else (language, -1.0)

    def predict(self, text: bytes) -> tuple[str, float]:
        """The language and its share; ``und`` and 0 for texts without letters."""
        if not self.languages or not LETTER.search(text.decode("utf-8", "replace")):
            return "und", 0.0
        shares = self.shares(text)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams by language within the task, so that a common language is combined before the shuffle."""
    def rows(language: str, found: list) -> pa.RecordBatch:
        values, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
        n = np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)
        return values, n

    held: dict[str, list] = {}
    for batch in batches:
        for part, texts in text_slices(batch, "text"):
            by: dict[str, list] = {}
            for language, text in zip(part.column(0).to_pylist(), texts):
                by.setdefault(language, []).append(grams(text))
            for language, found in by.items():
                own = held.setdefault(language, [])
                own.append(np.unique(np.concatenate(found), return_counts=True))
                if len(own) > 8:
                    held[language] = [rows(language, own)]
    for language, found in held.items():
        values, n = rows(language, found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(values)), pa.array(values.view(np.int64)), pa.array(n)], ["language", "gram", "n"])


def _bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, index = np.asarray(batch.column(0)).view(np.uint64), np.asarray(batch.column(1)).astype(np.uint64)
        bit = np.tile(np.uint64(1) << index % np.uint64(64), PROBES)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(slots(found)).astype(np.int32)), pa.array(np.tile(index // np.uint64(64), PROBES).astype(np.int32)),
             pa.array(bit.view(np.int64))], ["slot", "word", "bits"])


def learn_languages(labelled: DataFrame, text_col: str = "text", language_col: str = "lang") -> LanguageFilter:
    """Build the filter from whole labelled texts. Rows without text or label teach nothing.

    All n-grams are counted by Spark; the driver gets the finished filter, whose size is fixed.
    """
    rows = labelled.select(F.col(language_col).alias("language"), F.col(text_col).alias("text")).dropna()
    counts = stored(rows.mapInArrow(_counts, "language string, gram long, n long")
                    .groupBy("language", "gram").agg(F.sum("n").alias("n")), "language-grams")
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    languages = sorted(r.language for r in totals.select("language").collect())
    index = F.array_position(F.array(*map(F.lit, languages)), F.col("language")).cast("int") - 1 if languages else F.lit(0)
    share = F.col("n") / F.col("total")
    kept = (counts.join(totals, "language").select("gram", index.alias("index"), share.alias("share"))
            .withColumn("top", F.max("share").over(Window.partitionBy("gram")))
            .where((F.col("share") >= LEAST_SHARE) & (F.col("share") >= LEAST_RATIO * F.col("top"))))
    words = (kept.select("gram", "index").mapInArrow(_bits, "slot int, word int, bits long")
             .groupBy("slot", "word").agg(F.bit_or("bits").alias("bits")).toArrow())
    table = np.zeros((2**SLOT_BITS, max(1, -(-len(languages) // 64))), np.uint64)
    slot, word, bits = (words.column(i).to_numpy() for i in range(3))
    table[slot, word] = bits.astype(np.int64).view(np.uint64)
    return LanguageFilter(languages, table)


def identify_languages(docs: DataFrame, learned: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: the id, ``lang_pred`` and ``score``, the share of the text's n-grams that the language holds.

    Texts that are null, empty or without letters get ``und`` and 0, as do all texts if nothing was
    learned. Ties go to the first language by name. One row per input row; other columns are not looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                found = [shared.value.predict(t) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                    ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, lang_pred string, score double").withColumnRenamed("id", id_col)


def _known_shares(batches: Iterator[pa.RecordBatch], learned: LanguageFilter) -> Iterator[tuple[pa.RecordBatch, list[tuple[str, float]]]]:
    """Slices of the batches, each with the language of its texts and the most that its share may be."""
    for batch in batches:
        for part, texts in text_slices(batch, "text"):
            yield part, [learned.most_known(text) for text in texts]


def least_shares(labelled: DataFrame, text_col: str = "text", language_col: str = "lang") -> dict[str, float]:
    """For each language, half the share of known n-grams that 99 % of its texts reach.

    It is measured on a fifth of the labelled texts, with a filter learned from the others. A language without texts
    in that fifth has no level.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(language_col).alias("lang")).dropna()
    held = fold(F.col("text")) == 0
    learned = learn_languages(rows.where(~held))
    if not learned.languages:
        return {}
    shared = labelled.sparkSession.sparkContext.broadcast(learned)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _known_shares(batches, shared.value):
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array([share for _, share in found], pa.float64())], ["lang", "share"])

    shares = rows.where(held).mapInArrow(known, "lang string, share double").where("share >= 0")
    return {r.lang: r.least / 2 for r in shares.groupBy("lang").agg(F.percentile_approx("share", 0.01).alias("least")).collect()}


def in_learned_language(docs: DataFrame, learned: LanguageFilter, least: dict[str, float]) -> DataFrame:
    """The rows whose ``text`` may be in a learned language: it has a letter, and as many known n-grams as ``least`` asks of its language.

    If no language was learned, every text with a letter stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def fluent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _known_shares(batches, shared.value):
            yield part.filter(pa.array([share >= least.get(language, 0.0) for language, share in found], pa.bool_()))

    def with_letter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                yield part.filter(pa.array([bool(LETTER.search(text.decode("utf-8", "replace"))) for text in texts], pa.bool_()))

    return docs.mapInArrow(fluent if learned.languages else with_letter, docs.schema)
