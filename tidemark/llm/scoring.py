"""Log-probabilities of whole texts under a log-bilinear language model.

The model predicts a word from the two before it. Each context word has a vector, each place in the context a matrix, and
their sum is matched with a vector and a bias of the word to predict. Probabilities have two levels. The first is that of
a class: each of the ``SINGLE`` most frequent words is one, and the other frequent words that end in the same byte are cut by frequency into
classes of ``CLASS`` words. The second is that of the word within its class, for which each word has vectors of its own. Their number grows
with the vocabulary. Words too rare to learn about form a class for each last byte, in which a word's
probability follows from its count in the corpus. Every word, known or not, so has a normalised probability.

Training of the classes is noise-contrastive: the model learns to tell each class in the corpus from ones drawn by frequency. Each task
trains on all the text of its partition from a common start, and the results are averaged by number of words.
Matrix products over all pairs of context classes then give the normalisers of the first level, once; those of the second are
sums over one class.

Counts of all words stay in Spark. Tasks hold those of the frequent words, one in ``SHARE`` or ``FREQUENT`` at least; the other words are joined
with the table of counts. None of these can be frequent, so no key of that join is hot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import lower_ascii, stored, text_slices, words

FREQUENT, SHARE = 1 << 16, 16
SINGLE, CLASS = 480, 256
ENDINGS = 32
WIDTH = 16
BATCH, NOISE, RATE = 2048, 32, 0.1
BLOCK = 4096  # words whose vectors are added up together
END = ""  # the token after each text


@dataclass
class Vocabulary:
    """Counts of the corpus. ``counts`` is the full table; ``place`` numbers the frequent words, for which the arrays have a value each."""

    counts: DataFrame
    tokens: int
    distinct: int
    place: dict[bytes, int]
    frequency: np.ndarray
    unit: np.ndarray  # the word's class
    unit_mass: np.ndarray  # smoothed count of each class
    begin: np.ndarray  # where the classes of several frequent words begin among the places, and the end of the last

    def units(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[list[bytes]], np.ndarray]:
        """Places and classes of all tokens, the words without a place by text, and the number of tokens by text."""
        tokens = [[*t.lower().split(), b""] for t in texts]
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        places = np.fromiter((p for t in tokens for p in map(self.place.get, t, repeat(-1))), np.int64, sizes.sum())
        rare = np.flatnonzero(places < 0)
        text = np.searchsorted(np.cumsum(sizes), rare, side="right")
        begin = np.cumsum(sizes) - sizes
        found: list[list[bytes]] = [[] for _ in texts]
        endings = np.empty(len(rare), np.int64)
        for n, (row, at) in enumerate(zip(text.tolist(), (rare - begin[text]).tolist())):
            word = tokens[row][at]
            found[row].append(word)
            endings[n] = word[-1] % ENDINGS
        units = self.unit[places]
        units[rare] = endings
        return places, units, found, sizes


def learn_vocabulary(texts: DataFrame, text_col: str = "text") -> Vocabulary:
    """Count the lower-cased words of whole texts, and one end for each text."""
    tokens = texts.select(F.explode(F.concat(words(lower_ascii(F.col(text_col))), F.array(F.lit(END)))).alias("word"))
    counts = stored(tokens.groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    # Of each count, all words or none are taken, so that tasks send the driver no more than it keeps.
    rank = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, 0)
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("rank", F.sum("words").over(rank))
    least = sizes.where(F.col("rank") <= max(FREQUENT, counts.count() // SHARE)).agg(F.min("n")).first()[0]
    frequent = {r.word: r.n for r in sorted(counts.where(F.col("n") >= least).collect(), key=lambda r: (-r.n, r.word))}
    frequent.setdefault(END, counts.where(F.col("word") == END).agg(F.sum("n")).first()[0] or 0)
    ending = F.conv(F.hex(F.substring(F.col("word").cast("binary"), -1, 1)), 16, 10).cast("int") % ENDINGS
    byte = lambda word: word.encode()[-1] % ENDINGS
    others = [word for word in frequent if word != END]
    single, others = others[:SINGLE] + [END], sorted(others[SINGLE:], key=byte)  # within a last byte still by frequency
    order = others + single
    place = {word.encode(): i for i, word in enumerate(order)}
    frequency = np.array([*(frequent[word] for word in order), 0], np.float64)
    last = np.array([byte(word) for word in others], np.int64)
    new = (np.arange(len(last)) - np.searchsorted(last, last)) % CLASS == 0
    begin = np.append(np.flatnonzero(new), len(last))
    unit = np.concatenate([ENDINGS + np.cumsum(new) - 1, ENDINGS + len(begin) - 1 + np.arange(len(single)), [0]]).astype(np.int64)
    mass = np.bincount(unit[:-1], frequency[:-1], ENDINGS + len(begin) - 1 + len(single))
    mass = np.maximum(mass, 0.5)  # what a class gives to a word that it has never seen
    held = F.coalesce(F.col("n") >= least, F.lit(False)) | (F.col("word") == END)
    totals = counts.groupBy(F.when(held, -1).otherwise(ending).alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    for r in totals:
        if r.ending >= 0:
            mass[r.ending] += r.n + 0.5 * r.words
    return Vocabulary(counts, sum(r.n for r in totals), sum(r.words for r in totals), place, frequency, unit, mass, begin)


def _start(mass: np.ndarray) -> list[np.ndarray]:
    rng = np.random.default_rng(0)
    n = len(mass)
    vectors = rng.normal(0, 0.3, (n, WIDTH))
    return [vectors, np.zeros((n, WIDTH)), np.log(mass / mass.sum()), np.stack([np.eye(WIDTH), 0.5 * np.eye(WIDTH)])]


def _scatter(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(rows, column, n) for column in values.T], axis=1)


class Trainer:
    """Noise-contrastive training with steps scaled by each parameter's past gradients."""

    def __init__(self, start: list[np.ndarray], mass: np.ndarray):
        self.parameters = [p.copy() for p in start]
        self.past = [np.full_like(p, 1e-2) for p in start]
        self.noise = mass / mass.sum()
        self.offset = np.log(NOISE * self.noise)
        self.random = np.random.default_rng(1)

    def step(self, word: np.ndarray, last: np.ndarray, before: np.ndarray) -> None:
        context, target, bias, place = self.parameters
        n = len(bias)
        drawn = self.random.choice(n, NOISE, p=self.noise)
        x, y = context[last], context[before]
        seen = x @ place[0] + y @ place[1]
        of = target[word]
        right = 1 / (1 + np.exp(np.einsum("ij,ij->i", seen, of) + bias[word] - self.offset[word]))
        wrong = -1 / (1 + np.exp(-(seen @ target[drawn].T + bias[drawn] - self.offset[drawn])))
        back = right[:, None] * of + wrong @ target[drawn]
        own = _scatter(word, right[:, None] * seen, n)
        np.add.at(own, drawn, wrong.T @ seen)
        height = np.bincount(word, right, n)
        np.add.at(height, drawn, wrong.sum(axis=0))
        inner = _scatter(last, back @ place[0].T, n) + _scatter(before, back @ place[1].T, n)
        for p, past, gradient in zip(self.parameters, self.past, [inner, own, height, np.stack([x.T @ back, y.T @ back])]):
            gradient /= len(word)
            past += gradient**2
            p += RATE * gradient / np.sqrt(past)


class Words:
    """Probabilities of words within their classes.

    ``table`` has a row for each place: the vector that the word is predicted with, the one that it adds to the context
    as the last word, and its bias. The last row is that of all words without a place.
    """

    def __init__(self, vocabulary: Vocabulary, table: np.ndarray | None = None):
        self.begin = vocabulary.begin
        if table is None:
            table = np.zeros((len(vocabulary.frequency), 2 * WIDTH + 1), np.float32)
            table[:, -1] = np.log(vocabulary.frequency + 0.5)
        self.table = table

    def _parts(self, places: np.ndarray, order: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, int, int]]:
        """Tokens of one class at a time, at most ``size``, with the places where the class begins and ends."""
        group = np.searchsorted(self.begin, places[order], side="right") - 1
        by = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[by], np.arange(len(self.begin)))
        for k in range(len(self.begin) - 1):
            for at in range(edges[k], edges[k + 1], size):
                yield order[by[at : min(at + size, edges[k + 1])]], self.begin[k], self.begin[k + 1]

    def _logs(self, seen: np.ndarray, last: np.ndarray, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        context = seen + self.table[last, WIDTH:-1]
        scores = context @ self.table[a:b, :WIDTH].T + self.table[a:b, -1]
        scores -= scores.max(axis=1, keepdims=True)
        return context, scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def log10(self, places: np.ndarray, last: np.ndarray, seen) -> np.ndarray:
        """For each token, given the last word's place and ``seen``, which gives the context of some tokens; 0 for words that are a class."""
        found = np.zeros(len(places), np.float32)
        for some, a, b in self._parts(places, self.shared(places), 4096):
            found[some] = self._logs(seen(some), last[some], a, b)[1][np.arange(len(some)), places[some] - a]
        return found / np.float32(np.log(10))

    def shared(self, places: np.ndarray) -> np.ndarray:
        return np.flatnonzero((places >= 0) & (places < self.begin[-1]))

    def learn(self, places: np.ndarray, last: np.ndarray, seen, past: np.ndarray, order: np.ndarray) -> None:
        back = np.zeros((len(places), WIDTH), np.float32)
        for some, a, b in self._parts(places, order, 256):
            context, logs = self._logs(seen(some), last[some], a, b)
            wrong = -np.exp(logs)
            wrong[np.arange(len(some)), places[some] - a] += 1
            back[some] = wrong @ self.table[a:b, :WIDTH]
            self._move(slice(a, b), slice(0, WIDTH), wrong.T @ context / len(some), past)
            self._move(slice(a, b), -1, wrong.mean(axis=0), past)
        times = np.maximum(np.bincount(last[order], minlength=len(self.table)), 1)
        self._move(slice(0, len(self.table) - 1), slice(WIDTH, -1), (_scatter(last[order], back[order], len(self.table)) / times[:, None])[:-1], past)

    def _move(self, rows: slice, columns, gradient: np.ndarray, past: np.ndarray) -> None:
        past[rows, columns] += gradient**2
        self.table[rows, columns] += RATE * gradient / np.sqrt(past[rows, columns])


def _contexts(units: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of the last word and the one before it; before a text's start stand ends."""
    first = np.cumsum(sizes) - sizes
    last, before = np.roll(units, 1), np.roll(units, 2)
    last[first] = before[first] = end
    before[(first + 1)[sizes > 1]] = end
    return last, before


def _trained(vocabulary, start: list[np.ndarray], groups: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        trainer, seen = Trainer(start, known.unit_mass), 0
        inner, times = Words(known), np.zeros(len(known.frequency), np.int64)
        past = np.full_like(inner.table, 1e-4)
        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                places, units, _, sizes = known.units(texts)
                last, before = _contexts(units, sizes, len(known.unit_mass) - 1)
                order = np.random.default_rng(len(units)).permutation(len(units))
                for at in range(0, len(order), BATCH):
                    some = order[at : at + BATCH]
                    trainer.step(units[some], last[some], before[some])
                seen += len(units)
                word = _last_places(places, sizes, known)
                inner.learn(places, word, _seen(trainer.parameters, last, before), past, order[inner.shared(places[order])])
                times += np.bincount(places[places >= 0], minlength=len(times))
        if seen:
            flat = np.concatenate([p.ravel() for p in trainer.parameters]) * seen
            yield _sums(-1 - TaskContext.get().partitionId() % groups, np.array([0]), np.array([seen]), flat[None])
            for at in range(0, len(times), BLOCK):  # only words that the task has seen
                rows = np.flatnonzero(times[at : at + BLOCK])
                if len(rows):
                    yield _sums(at // BLOCK, rows, times[at + rows], inner.table[at + rows] * times[at + rows, None])
    return run


SUMS = "part int, rows binary, n binary, parameters binary"


def _sums(part: int, rows: np.ndarray, n: np.ndarray, parameters: np.ndarray) -> pa.RecordBatch:
    values = [rows.astype(np.int32), n.astype(np.int64), parameters.astype(np.float64 if part < 0 else np.float32)]
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *[pa.array([v.tobytes()], pa.binary()) for v in values]], ["part", "rows", "n", "parameters"])


def _read(part: int, rows: bytes, n: bytes, parameters: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.frombuffer(rows, np.int32)
    return rows, np.frombuffer(n, np.int64), np.frombuffer(parameters, np.float64 if part < 0 else np.float32).reshape(len(rows), -1)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for part, *values in zip(*(c.to_pylist() for c in batch.columns)):
            rows, n, parameters = _read(part, *values)
            if part not in held:
                size = 1 if part < 0 else BLOCK
                held[part] = np.zeros(size, np.int64), np.zeros((size, parameters.shape[1]))
            held[part][0][rows] += n
            held[part][1][rows] += parameters
    for part, (n, total) in held.items():
        rows = np.flatnonzero(n)
        yield _sums(part, rows, n[rows], total[rows])


def _last_places(places: np.ndarray, sizes: np.ndarray, known: Vocabulary) -> np.ndarray:
    """The place of the word before each token; words without one have the last row."""
    last = np.roll(places, 1)
    last[np.cumsum(sizes) - sizes] = known.place[b""]
    return np.where(last < 0, len(known.frequency) - 1, last)


def _seen(parameters: list[np.ndarray], last: np.ndarray, before: np.ndarray):
    """The context of some tokens, from the classes of the two words before them."""
    context, _, _, place = parameters
    x, y = (context @ place[0]).astype(np.float32), (context @ place[1]).astype(np.float32)
    return lambda some: x[last[some]] + y[before[some]]


def train_model(texts: DataFrame, vocabulary, mass: np.ndarray, text_col: str = "text") -> tuple[list[np.ndarray], np.ndarray]:
    """Train on all texts: the parameters of the classes, and the table of ``Words``. Sums are combined by tasks, so the driver gets few of them."""
    parameters = _start(mass)
    rows = texts.select(F.col(text_col).alias("text"))
    groups = max(1, int(rows.rdd.getNumPartitions() ** 0.5))
    table = Words(vocabulary.value).table
    seen, flat = 0, 0.0
    for r in rows.mapInArrow(_trained(vocabulary, parameters, groups), SUMS).repartition("part").mapInArrow(_added, SUMS).collect():
        places, n, total = _read(*r)
        if r.part < 0:
            seen, flat = seen + n[0], flat + total[0]
        else:
            table[r.part * BLOCK + places] = total / n[:, None]
    if seen:
        cuts = np.cumsum([p.size for p in parameters])[:-1]
        parameters = [x.reshape(p.shape) for x, p in zip(np.split(flat / seen, cuts), parameters)]
    return parameters, table


@dataclass
class Model:
    """Log scores of a class after its last word and after the one before; ``level`` normalises them for each such pair."""

    after_last: np.ndarray
    after_before: np.ndarray
    level: np.ndarray

    @classmethod
    def of(cls, parameters: list[np.ndarray]) -> Model:
        context, target, bias, place = parameters
        last = (context @ place[0] @ target.T + bias).astype(np.float32)
        before = (context @ place[1] @ target.T).astype(np.float32)
        # exp(a + b) summed over all words, for all pairs of context words, is one matrix product.
        top, side = last.max(axis=1, keepdims=True), before.max(axis=1, keepdims=True)
        level = np.log(np.exp(last - top) @ np.exp(before - side).T) + top + side.T
        return cls(last, before, level)

    def log10(self, word: np.ndarray, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        return (self.after_last[last, word] + self.after_before[before, word] - self.level[last, before]) / np.float32(np.log(10))


SCORES = "row long, id long, n_tokens long, n_known long, counted double, modelled double, rare array<string>"


def _scored(vocabulary, model, learned):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = vocabulary.value, TaskContext.get().partitionId() << 40
        parameters, table = learned.value
        inner = Words(known, table)
        logs = np.log10(known.frequency + 0.5)
        logs[-1] = 0  # words without a place are counted by the join
        shared = np.append(np.log10(known.unit_mass[:ENDINGS]), np.zeros(len(known.unit_mass) - ENDINGS))
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                places, units, rare, sizes = known.units(texts)
                last, before = _contexts(units, sizes, len(known.unit_mass) - 1)
                first = np.cumsum(sizes) - sizes
                counted = logs[places]
                modelled = model.value.log10(units, last, before) - shared[units] + np.where(units < ENDINGS, counted, 0)
                modelled += inner.log10(places, _last_places(places, sizes, known), _seen(parameters, last, before))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(texts))), part.column(0), pa.array(sizes),
                     pa.array(np.add.reduceat((known.frequency[places] > 0).astype(np.int64), first)), pa.array(np.add.reduceat(counted, first)),
                     pa.array(np.add.reduceat(modelled.astype(np.float64), first)),
                     pa.array(rare, pa.list_(pa.binary())).cast(pa.list_(pa.string()))],
                    ["row", "id", "n_tokens", "n_known", "counted", "modelled", "rare"])
                row += len(texts)
    return run


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts with a model learned from ``training``.

    Returns one row per input row: the id, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` and ``score``. The base adds up log10((c + 0.5) / (N + 0.5 * (V + 1))) for counts c, all N tokens and V distinct
    ones. The score is the model's log10 probability of the text. Null texts count as empty. Without training
    texts every word is unknown. Rows with equal ids are scored on their own; other columns are not looked at.
    """
    spark = docs.sparkSession
    learned = learn_vocabulary(training, text_col)
    counts, learned.counts = learned.counts, None
    vocabulary = spark.sparkContext.broadcast(learned)
    trained = train_model(training, vocabulary, learned.unit_mass, text_col)
    model, trained = spark.sparkContext.broadcast(Model.of(trained[0])), spark.sparkContext.broadcast(trained)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = stored(rows.mapInArrow(_scored(vocabulary, model, trained), SCORES), "text-scores")
    rare = rows.select("row", F.explode("rare").alias("of")).join(counts, F.col("of") == F.col("word"), "left")
    added = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("added"), F.count("n").alias("found"))
    level = float(np.log10(learned.tokens + 0.5 * (learned.distinct + 1)))
    more = F.coalesce("added", F.lit(0.0))
    return rows.join(added, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(learned.tokens).cast("long").alias("train_tokens"), (F.col("counted") + more - F.col("n_tokens") * level).alias("base_score"),
        (F.col("modelled") + more).alias("score"))
