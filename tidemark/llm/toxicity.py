"""Toxicity scores from a small convolutional text classifier.

A word's vector is the mean of hashed embeddings of the word and of its beginnings, so that other forms of a
word count as like it. Filters over one, two and three neighbouring words run along the whole text, and each keeps its
highest answer; a weighted sum of these is the score. The network starts from a bounded number of labelled rows, half of
them toxic, and then learns from all of them: each task trains a copy on its own rows, and the copies' changes are averaged.
A quarter of the rows is left out of training and sets, for each language, the level from which a text counts as toxic.
"""

from __future__ import annotations

import copy
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored, text_slices
from tidemark.llm.language import PLAIN, LanguageFilter, learn_languages
from tidemark.operators.sizing import broadcast_if_small

BEGINNINGS = (4, 5, 6, 7, 8)  # bytes
ROWS = 1 << 16
WIDTH = 12
FILTERS = 8
SPANS = (1, 2, 3)
PASSES, LEAST_STEPS, RATE = 6, 20_000, 0.1  # few labelled rows are passed more often
LEAST_ROWS = 100  # of a language, for a level of its own


class Texts:
    """Texts as runs of word numbers, with the hashed features of each distinct word."""

    def __init__(self, texts: list[bytes]):
        number: dict[bytes, int] = {}
        self.texts = []
        for text in texts:  # one at a time: the words of all texts would take far more memory than their numbers
            words = text.decode("utf-8", "replace").lower().encode().translate(PLAIN).split() or [b""]
            self.texts.append(np.fromiter((number.setdefault(w, len(number)) for w in words), np.int32, len(words)))
        features = (zlib.crc32(word[:n], n) % ROWS for word in number for n in (*BEGINNINGS, len(word)))
        self.features = np.fromiter(features, np.int32, len(number) * (len(BEGINNINGS) + 1)).reshape(len(number), -1)


@dataclass
class Network:
    embeddings: np.ndarray
    filters: list[np.ndarray]  # for each span: word of the span, vector, filter
    biases: np.ndarray
    weights: np.ndarray
    level: float
    past: list  # sums of squared gradients: of each embedding, the filters, the biases and the weights

    @classmethod
    def new(cls) -> Network:
        rng = np.random.default_rng(0)
        embeddings = rng.normal(0, 0.3, (ROWS, WIDTH))
        filters, biases, weights = [rng.normal(0, 0.4, (n, WIDTH, FILTERS)) for n in SPANS], np.zeros((len(SPANS), FILTERS)), np.full((len(SPANS), FILTERS), 0.3)
        past = [np.full(ROWS, 1e-2), [np.full_like(f, 1e-2) for f in filters], np.full_like(biases, 1e-2), np.full_like(weights, 1e-2)]
        return cls(embeddings, filters, biases, weights, -2.0, past)

    def numbers(self) -> np.ndarray:
        """All parameters in a row."""
        return np.concatenate([self.embeddings.ravel(), *[f.ravel() for f in self.filters], self.biases.ravel(), self.weights.ravel(), [self.level]])

    def moved(self, by: np.ndarray) -> Network:
        """A copy with ``by`` added to its ``numbers``."""
        new, at = copy.deepcopy(self), 0
        for own in (new.embeddings, *new.filters, new.biases, new.weights):
            own += by[at : at + own.size].reshape(own.shape)
            at += own.size
        new.level += float(by[at])
        return new

    def answers(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest answer of each filter over a text, and where its span starts. Short texts are padded with zeros."""
        if len(vectors) < SPANS[-1]:
            vectors = np.concatenate([vectors, np.zeros((SPANS[-1] - len(vectors), WIDTH))])
        best, where = np.empty(self.biases.shape), np.empty(self.biases.shape, np.int64)
        for row, (span, weights) in enumerate(zip(SPANS, self.filters)):
            n = len(vectors) - span + 1
            found = sum(vectors[k : k + n] @ weights[k] for k in range(span))
            where[row] = found.argmax(axis=0)
            best[row] = found[where[row], np.arange(FILTERS)]
        return np.maximum(best + self.biases, 0), where

    def logits(self, texts: Texts) -> np.ndarray:
        vectors = self.embeddings[texts.features].mean(axis=1)
        return np.array([(self.answers(vectors[t])[0] * self.weights).sum() + self.level for t in texts.texts])

    def train(self, texts: Texts, labels: np.ndarray, share: float, passes: int) -> None:
        """Logistic loss, both labels weighted alike by the ``share`` of toxic rows; steps are scaled by each parameter's past gradients."""
        share, past = np.clip(share, 0.01, 0.99), self.past
        rng = np.random.default_rng(1)

        def step(value, history, gradient, at=...):
            history[at] += gradient**2
            value[at] -= RATE * gradient / np.sqrt(history[at])

        for _ in range(passes):
            for i in rng.permutation(len(labels)):
                words = texts.features[texts.texts[i]]
                answers, where = self.answers(self.embeddings[words].mean(axis=1))
                p = 1 / (1 + np.exp(-np.clip((answers * self.weights).sum() + self.level, -30, 30)))
                error = (p - labels[i]) * 0.5 / (share if labels[i] else 1 - share)
                back = error * self.weights * (answers > 0)
                step(self.weights, past[2], error * answers)
                np.maximum(self.weights, 0, out=self.weights)  # nothing in a text makes up for a toxic passage
                step(self.biases, past[3], back)
                self.level -= 0.01 * error
                for row, span in enumerate(SPANS):
                    for k in range(span):
                        inside = np.flatnonzero((where[row] + k < len(words)) & (back[row] != 0))
                        if not len(inside):
                            continue
                        own = words[where[row][inside] + k]
                        pull = (back[row][inside] * self.filters[row][k][:, inside]).T / own.shape[1]
                        gradient = np.zeros((WIDTH, FILTERS))
                        gradient[:, inside] = back[row][inside] * self.embeddings[own].mean(axis=1).T
                        step(self.filters[row], past[1][row], gradient, k)
                        np.add.at(past[0], own, (pull**2).mean(axis=1)[:, None])
                        np.add.at(self.embeddings, own, -RATE * pull[:, None, :] / np.sqrt(past[0][own])[:, :, None])


def _best_level(logits: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> float:
    """The level that parts the labels with the fewest errors, in the middle of the gap; each logit stands for so many ``rows``."""
    order = np.argsort(logits)
    x, y, n = logits[order], labels[order], rows[order]
    errors = np.append(0, np.cumsum(y * n)) + np.append(np.cumsum(((1 - y) * n)[::-1])[::-1], 0)
    best = np.flatnonzero(errors == errors.min())
    best = int(best[len(best) // 2])
    edges = np.concatenate([[x[0] - 1], x, [x[-1] + 1]])
    return float((edges[best] + edges[best + 1]) / 2)


@dataclass
class ToxicityModel:
    network: Network
    languages: LanguageFilter
    levels: dict[str, float]
    level: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        level = np.array([self.levels.get(self.languages.predict(t)[0], self.level) for t in texts])
        return 1 / (1 + np.exp(-np.clip(self.network.logits(Texts(texts)) - level, -30, 30)))


def _train_on_all(network: Network, rows: DataFrame, share: float) -> Network:
    """One pass over all ``rows``, shared by the tasks. Each number of the network moves by the mean of the changes that tasks made to it."""
    shared = rows.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = copy.deepcopy(shared.value)
        for batch in batches:
            for part, texts in text_slices(batch, "text", 1 << 20):
                own.train(Texts(texts), part.column(1).to_numpy(zero_copy_only=False).astype(int), share, 1)
        change = (own.numbers() - shared.value.numbers()).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([change.tobytes()], pa.binary())], ["change"])

    def both(a, b):
        return a[0] + b[0], a[1] + b[1]

    def counted(row):
        change = np.frombuffer(row.change, np.float32)
        return change, (change != 0).astype(np.float32)

    changes = rows.select("text", "label").mapInArrow(run, "change binary").rdd.map(counted)
    total, tasks = changes.treeReduce(both)
    return network.moved(total / np.maximum(tasks, 1))


def _counted_logits(network: Network, languages: LanguageFilter, rows: DataFrame) -> pa.Table:
    """How many ``rows`` of each language and label have a logit, in steps of 0.01 from -30 to 30."""
    shared = rows.sparkSession.sparkContext.broadcast((network, languages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, languages = shared.value
        for batch in batches:
            for part, texts in text_slices(batch, "text", 1 << 20):
                logits = np.clip(network.logits(Texts(texts)), -30, 30).round(2)
                yield pa.RecordBatch.from_arrays([pa.array([languages.predict(t)[0] for t in texts], pa.string()), part.column(1), pa.array(logits)],
                                                 ["language", "label", "logit"])

    found = rows.select("text", "label").mapInArrow(run, "language string, label boolean, logit double")
    return found.groupBy("language", "label", "logit").agg(F.count("*").alias("rows")).toArrow()


def learn_toxicity(docs: DataFrame, labels: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", language_col: str = "lang", max_rows: int = 12_000) -> ToxicityModel:
    """Fit the classifier on the whole texts of all labelled documents.

    Training starts on the driver with about ``max_rows`` of them at most, half of them toxic if there are enough, picked by a hash of
    the key. If there are more, all of them follow in a pass shared by the tasks. Null labels and labels without a document teach
    nothing, and null texts count as empty. ``language_col`` only teaches what the languages look like.
    """
    keyed = labels.select(F.col(key_col).alias("key"), (F.col(label_col) == 1).alias("label")).dropna()
    texts = docs.select(F.col(key_col).alias("of"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(language_col).alias("lang"))
    place = F.xxhash64("key")
    rows = stored(texts.join(broadcast_if_small(keyed), F.col("of") == F.col("key")).select("key", "label", "text", "lang"), "toxicity-rows")
    last = {label: rows.where(F.col("label") == label).select(place.alias("place")).orderBy("place").limit(max_rows // 2).agg(F.max("place")).first()[0]
            for label in (True, False)}
    first = rows.where(place <= F.when(F.col("label"), F.lit(last[True])).otherwise(F.lit(last[False])))
    aside_rows = F.pmod(place, F.lit(4)) == 3
    table = first.orderBy(F.desc("label"), place, "key", "text").select("text", "label", aside_rows.alias("aside")).toArrow()
    texts, labels = table["text"].to_pylist(), table["label"].to_numpy().astype(int)
    texts = [t.encode() for t in texts]
    languages, network = learn_languages(rows), Network.new()
    if len(set(labels)) < 2:
        return ToxicityModel(network, languages, {}, 0.0)
    size, toxic = rows.agg(F.count("*"), F.count_if("label")).first()
    more = size > len(texts)
    # Few rows are dealt in turn, so that both labels are left out in their shares.
    aside = table["aside"].to_numpy() if more else np.arange(len(texts)) % 4 == 3
    some = lambda chosen: Texts([texts[i] for i in np.flatnonzero(chosen)])
    network.train(some(~aside), labels[~aside], labels[~aside].mean(), max(PASSES, LEAST_STEPS // max(1, int((~aside).sum()))))
    if more:
        network = _train_on_all(network, rows.where(~aside_rows), toxic / size)
        counts = _counted_logits(network, languages, rows.where(aside_rows))
        found, labels, logits, n = (counts[c].to_numpy() for c in ("language", "label", "logit", "rows"))
        labels = labels.astype(int)
    else:
        logits, labels = network.logits(some(aside)), labels[aside]
        found, n = np.array([languages.predict(texts[i])[0] for i in np.flatnonzero(aside)]), np.ones(len(labels), int)
    own = [name for name in np.unique(found) if n[found == name].sum() >= LEAST_ROWS and len(set(labels[found == name])) == 2]
    level = _best_level(logits, labels, n) if len(labels) else 0.0
    return ToxicityModel(network, languages, {str(name): _best_level(*(a[found == name] for a in (logits, labels, n))) for name in own}, level)


def score_toxicity(docs: DataFrame, learned: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: the id and ``score``, 0 to 1; from 0.5 a text counts as toxic.

    Null texts are scored as empty ones. One row per input row; other columns are not looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text", 1 << 20):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(shared.value.scores(texts))], ["id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, score double").withColumnRenamed("id", id_col)
