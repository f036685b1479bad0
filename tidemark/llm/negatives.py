"""Hard negatives: for an anchor and each of its closest rows of its own label, the rows of other labels that are close, but less so.

Scores are integer inner products, and rows are found with a GNAT-style tree. A node has up to ``FANOUT`` split points, and each row
goes to the nearest one. For every split point the tree knows how near and how far the rows below each of its siblings are. A
search asks for the rows whose score with the anchor lies in a window; as all rows are given one length by a further coordinate, the
window is an annulus around the anchor. A split point at a known distance of the anchor rules out every sibling whose range, seen
from there, misses the annulus. Leaves are searched exactly, so the tree decides the work and never the result.

Split points, and lower bounds of the windows, come from a sample of at most ``SAMPLE`` rows, picked by a hash of the id.
Everything else is dealt out by leaf; leaves of over ``LEAF_ROWS`` rows, and the anchors that visit them, are dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

FANOUT = 8
SAMPLE = 2048
LEAF_ROWS = 50_000
ANCHOR_ROWS = 20_000
AT_ONCE = 1 << 21  # scores computed together

ROW = "id long, label int, vector array<long>"
LOWEST, HIGHEST = -(2**62), 2**62


def scaled_vectors(df: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """``id``, ``label`` and ``vector``, each component as floor(scale * x).

    Rows with a null id or label, a null or empty vector, or a component that is null or not finite take no part. Vectors
    shorter than the longest one count as ending in zeros.
    """
    parts = F.transform(vector_col, lambda x: x.cast("double"))
    usable = ~F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"), parts.alias("parts"), usable.alias("usable"))
    rows = rows.where("usable and size(parts) > 0").dropna(subset=["id", "label"])
    size = rows.agg(F.max(F.size("parts"))).first()[0] or 1
    vector = F.transform("parts", lambda x: F.floor(x * scale).cast("long"))
    return rows.select("id", "label", F.concat(vector, F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("parts"))).alias("vector"))


def _matrix(vectors: pa.ListArray, rows: int) -> np.ndarray:
    return np.asarray(vectors.flatten()).reshape(rows, -1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact scores; in floating point, which is faster, as long as that holds every sum exactly."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


@dataclass
class Node:
    """Split points, and for each of them the least and greatest distance of the rows below each sibling."""

    points: np.ndarray
    children: list  # a Node or the number of a leaf
    near: np.ndarray = field(init=False)
    far: np.ndarray = field(init=False)

    def __post_init__(self):
        self.near, self.far = np.full((len(self.points),) * 2, np.inf), np.full((len(self.points),) * 2, -np.inf)


class SplitTree:
    """The tree over rows that ``longest`` (the greatest squared length) gives one length."""

    def __init__(self, sample: np.ndarray, longest: float, levels: int = 2):
        self.longest, self.leaves = longest, 0
        self.root = self._node(self.lifted(sample), levels)

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        rows = rows.astype(float)
        return np.column_stack([rows, np.sqrt(np.maximum(self.longest - (rows**2).sum(1), 0))])

    def _leaf(self) -> int:
        self.leaves += 1
        return self.leaves - 1

    def _node(self, rows: np.ndarray, levels: int) -> Node | int:
        """Split points far from each other: each next one is the row farthest from those before it."""
        if not levels or len(rows) < 2:
            return self._leaf()
        picked, nearest = [0], distances(rows, rows[:1])[:, 0]
        while len(picked) < FANOUT and nearest.max() > 0:
            picked.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, distances(rows, rows[picked[-1:]])[:, 0])
        points = rows[picked]
        own = distances(rows, points).argmin(1)
        return Node(points, [self._node(rows[own == i], levels - 1) for i in range(len(points))])

    def nodes(self) -> list[Node]:
        found = [self.root] if isinstance(self.root, Node) else []
        for node in found:
            found += [c for c in node.children if isinstance(c, Node)]
        return found

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row. The ranges of the nodes on the way grow to hold it."""
        rows, leaf = self.lifted(rows), np.zeros(len(rows), np.int64)

        def descend(node: Node | int, held: np.ndarray) -> None:
            if isinstance(node, int):
                leaf[held] = node
                return
            away = distances(rows[held], node.points)
            own = away.argmin(1)
            for i, child in enumerate(node.children):
                if (own == i).any():
                    node.near[:, i] = np.minimum(node.near[:, i], away[own == i].min(0))
                    node.far[:, i] = np.maximum(node.far[:, i], away[own == i].max(0))
                    descend(child, held[own == i])
        descend(self.root, np.arange(len(rows)))
        return leaf

    def visits(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """The leaves that may hold rows scoring between ``low`` and ``high``, each with the anchors that ask for them."""
        size = (anchors.astype(float) ** 2).sum(1)
        inner, outer = (np.sqrt(np.maximum(size + self.longest - 2.0 * s, 0)) for s in (high, low))
        slack = 1e-6 * (1 + np.sqrt(size + self.longest))  # for rounding
        around = np.column_stack([anchors.astype(float), np.zeros(len(anchors))])
        found: list[tuple[int, np.ndarray]] = []

        def descend(node: Node | int, held: np.ndarray) -> None:
            if isinstance(node, int):
                found.append((node, held))
                return
            away = distances(around[held], node.points)[:, :, None]
            least = np.maximum(away - node.far, node.near - away).max(1)  # by anchor and child
            most = (away + node.far).min(1)
            open_ = (least <= (outer + slack)[held, None]) & (most >= (inner - slack)[held, None])
            for i, child in enumerate(node.children):
                if open_[:, i].any():
                    descend(child, held[open_[:, i]])
        if len(anchors):
            descend(self.root, np.arange(len(anchors)))
        return found


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((rows**2).sum(1)[:, None] + (points**2).sum(1) - 2 * (rows @ points.T), 0))


@dataclass
class Index:
    """Rows by leaf, with the tree and what is known of the sample."""

    rows: DataFrame
    tree: SplitTree
    parts: list[int]  # tasks for each leaf
    sample: tuple[np.ndarray, np.ndarray, np.ndarray]


def build_index(rows: DataFrame) -> Index:
    """Index rows of ``id``, ``label`` and ``vector``."""
    spark = rows.sparkSession
    picked = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    sample = np.asarray(picked["id"]), np.asarray(picked["label"]), _matrix(picked["vector"].combine_chunks(), picked.num_rows) if picked.num_rows else np.zeros((0, 1), np.int64)
    length = F.aggregate("vector", F.lit(0.0), lambda n, x: n + x.cast("double") * x)
    tree = SplitTree(sample[2], rows.agg(F.max(length)).first()[0] or 0.0)
    shared = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.place(_matrix(batch.column(2), batch.num_rows)) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf.astype(np.int32))], ["id", "label", "vector", "leaf"])

    placed = stored(rows.mapInArrow(place, f"{ROW}, leaf int"), "vector-leaves")

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each task's ranges, from the rows that it reads."""
        own = SplitTree(sample[2], shared.value.longest)
        count = np.zeros(own.leaves, np.int64)
        for batch in batches:
            if batch.num_rows:
                count += np.bincount(own.place(_matrix(batch.column(0), batch.num_rows)), minlength=own.leaves)
        near = np.concatenate([np.zeros(0), *[n.near.ravel() for n in own.nodes()]])
        far = np.concatenate([np.zeros(0), *[n.far.ravel() for n in own.nodes()]])
        cells = np.arange(max(len(near), len(count)))
        pad = [np.append(x, np.full(len(cells) - len(x), fill)) for x, fill in ((near, np.inf), (far, -np.inf), (count, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(cells), *map(pa.array, pad[:2]), pa.array(pad[2].astype(np.int64))], ["cell", "near", "far", "n"])

    cells = (placed.select("vector").mapInArrow(ranges, "cell long, near double, far double, n long")
             .groupBy("cell").agg(F.min("near").alias("near"), F.max("far").alias("far"), F.sum("n").alias("n")).orderBy("cell").toArrow())
    near, far, count, at = *(np.asarray(cells[c]) for c in ("near", "far", "n")), 0
    for node in tree.nodes():
        shape = node.near.shape
        node.near, node.far = (x[at : at + node.near.size].reshape(shape) for x in (near, far))
        at += node.near.size
    parts = [int(count[i]) // LEAF_ROWS + 1 if i < len(count) else 1 for i in range(tree.leaves)]
    return Index(placed, tree, parts, sample)


def _best(anchor: np.ndarray, score: np.ndarray, found: np.ndarray, k: int) -> np.ndarray:
    """The places of the first ``k`` of each anchor: by falling score, then by id."""
    order = np.lexsort((found, -score, anchor))
    new = np.append(True, np.diff(anchor[order]) != 0)[: len(order)]
    at = np.arange(len(order))
    return order[at - np.maximum.accumulate(np.where(new, at, 0)) < k] if len(order) else order


def _search(anchors: tuple, rows: tuple, k: int, same: bool) -> tuple[np.ndarray, ...]:
    """Each window's first ``k`` rows among ``rows``: the window's row in ``anchors``, the row's id and the score."""
    ids, labels, vectors, low, high = anchors
    found = []
    for start in range(0, len(ids), step := max(1, AT_ONCE // max(1, len(rows[0])))):
        of = slice(start, start + step)
        scores = inner_products(vectors[of], rows[2])
        fits = (scores >= low[of, None]) & (scores <= high[of, None]) & ((labels[of, None] == rows[1]) == same) & (ids[of, None] != rows[0])
        window, row = np.nonzero(fits)
        first = _best(window, scores[window, row], rows[0][row], k)
        found.append((window[first] + start, rows[0][row[first]], scores[window[first], row[first]]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def search(index: Index, windows: DataFrame, k: int, same: bool) -> DataFrame:
    """The first ``k`` rows, by falling score and then by id, that score within each window.

    ``windows`` has the anchor's ``id``, ``label`` and ``vector``, a ``window`` number, and the limits ``low`` and ``high``. With
    ``same``, only other rows of the anchor's label count, and else only rows of other labels. Returns ``id``, ``window``,
    ``rank``, ``found`` and ``score``.
    """
    tree = windows.sparkSession.sparkContext.broadcast((index.tree, index.sample))
    schema = f"{ROW}, window long, low long, high long"

    def unpacked(table) -> tuple:
        vectors = table["vector"] if isinstance(table, pa.RecordBatch) else table["vector"].combine_chunks()
        return np.asarray(table["id"]), np.asarray(table["label"]), _matrix(vectors, table.num_rows)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = (*unpacked(batch), low := np.asarray(batch["low"]).copy(), high := np.asarray(batch["high"]))
            # A window's k-th row in the sample bounds its k-th row overall.
            window, _, score = _search(anchors, tree.value[1], k, same)
            full = np.flatnonzero(np.bincount(window, minlength=len(low)) == k)
            least = np.full(len(low), HIGHEST)
            np.minimum.at(least, window, score)
            low[full] = least[full]
            batch = batch.set_column(batch.schema.get_field_index("low"), "low", pa.array(low))
            for leaf, held in tree.value[0].visits(anchors[2], low, high):
                part = batch.take(pa.array(held))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.full(len(held), leaf, np.int32))], [*part.schema.names, "leaf"])

    def look(key: tuple, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not anchors.num_rows or not rows.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("id", "window", "found", "score")})
        window, found, score = _search((*unpacked(anchors), np.asarray(anchors["low"]), np.asarray(anchors["high"])), unpacked(rows), k, same)
        return pa.table({"id": np.asarray(anchors["id"])[window], "window": np.asarray(anchors["window"])[window], "found": found, "score": score})

    # Each part of a leaf's rows meets each part of the anchors that visit the leaf.
    asking = windows.count() // ANCHOR_ROWS + 1
    parts = F.get(F.array(*map(F.lit, index.parts)), F.col("leaf"))
    visits = (windows.select("id", "label", "vector", "window", "low", "high").mapInArrow(route, f"{schema}, leaf int")
              .withColumn("asking", F.pmod(F.xxhash64("id"), F.lit(asking))).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))))
    rows = (index.rows.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
            .withColumn("asking", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(asking - 1).cast("long")))))
    key = ["leaf", "part", "asking"]
    found = visits.groupBy(*key).cogroup(rows.groupBy(*key)).applyInArrow(look, "id long, window long, found long, score long")
    order = Window.partitionBy("id", "window").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(df: DataFrame, is_anchor, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                   positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """Hard negatives for the rows that ``is_anchor``, a condition on the column ``id``, picks.

    An anchor's positives are its ``positives`` best-scoring other rows of the same label. Each one's negatives are the first
    ``negatives`` rows of other labels that score between ``least_percent`` and ``most_percent`` of it. Ties go to the smaller id.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows that ``scaled_vectors`` leaves out take no part. Ids are taken to be unique: a row never meets one with its own id. An
    anchor without positives, or a positive without negatives, gives no rows, nor does an empty table.
    """
    vectors = scaled_vectors(df, id_col, label_col, vector_col)
    index = build_index(vectors)
    anchors = index.rows.where(is_anchor).select("id", "label", "vector")
    everything = anchors.select("*", F.lit(0).cast("long").alias("window"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    near = stored(search(index, everything, positives, same=True).select(
        "id", F.col("found").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = F.ceil(F.col("positive_score") * least_percent / 100), F.floor(F.col("positive_score") * most_percent / 100)
    windows = anchors.join(near, "id").select(*anchors.columns, F.col("positive_id").alias("window"), low.alias("low"), high.alias("high")).where("low <= high")
    found = search(index, windows, negatives, same=False)
    return found.join(near, (found["id"] == near["id"]) & (found["window"] == near["positive_id"])).select(
        found["id"].alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
