"""Hard negatives for training embeddings: rows of other labels that score close to an anchor's positives.

Rows lie in a multiway tree.  A node has several split points, and every row goes to the nearest one.  For
each split point the node knows the range of distances to the rows under each of its siblings, so a whole
subtree is passed over when those ranges rule out every score that is still wanted.  All rows of the other
leaves are scored, so results are exact.

The tree is fitted to a sample; the ranges cover all rows.  Anchors go through the rows in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import checkpointed

SAMPLE_ROWS = 8192  # that the tree is fitted to, about
SPLIT_POINTS = 12
LEAF_SAMPLE = 64
ANCHOR_BLOCK = 10_000  # anchors that are broadcast at a time
SCALE = 256  # a component counts as floor(SCALE * component), which makes scores whole numbers
_SCORED_CELLS = 1 << 21


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    square = (rows**2).sum(1)[:, None] + (points**2).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(square, 0))


@dataclass
class Node:
    """Split points, the node or leaf number below each, and distance ranges ``[point, child]``."""

    points: np.ndarray
    below: list[Node | int] = field(default_factory=list)
    low: np.ndarray | None = None
    high: np.ndarray | None = None


class SplitTree:
    def __init__(self, sample: np.ndarray, width: int = SPLIT_POINTS, leaf_sample: int = LEAF_SAMPLE):
        self.nodes: list[Node] = []
        self.leaves = 0
        self.width = width
        self.root = self._split(sample, leaf_sample)
        self.norms = np.zeros((2, self.leaves))

    def _split(self, sample: np.ndarray, leaf_sample: int) -> Node | int:
        chosen, nearest = [0], np.full(len(sample), np.inf)
        while len(sample) > leaf_sample and len(chosen) <= self.width:
            nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
            chosen.append(int(nearest.argmax()))
            if nearest[chosen[-1]] == 0:
                break
        if len(chosen) < 3:  # few rows, or all alike
            self.leaves += 1
            return self.leaves - 1
        node = Node(sample[chosen[:-1]])
        self.nodes.append(node)
        side = _distances(sample, node.points).argmin(1)
        node.below = [self._split(sample[side == child], leaf_sample) for child in range(len(node.points))]
        return node

    def place(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's leaf, and the least and greatest distances seen, laid out as in ``learn_ranges``."""
        leaf, size = np.zeros(len(rows), np.int32), self.width**2
        low = np.full(len(self.nodes) * size + self.leaves, np.inf)
        high = np.full(len(low), -np.inf)
        numbers = {id(node): n for n, node in enumerate(self.nodes)}

        def descend(at: Node | int, own: np.ndarray) -> None:
            if isinstance(at, int):
                leaf[own] = at
                if len(own):
                    norms = np.sqrt((rows[own]**2).sum(1))
                    low[at - self.leaves], high[at - self.leaves] = norms.min(), norms.max()
                return
            distances = _distances(rows[own], at.points)
            side = distances.argmin(1)
            for child, below in enumerate(at.below):
                here = side == child
                if here.any():
                    cells = numbers[id(at)] * size + np.arange(len(at.points)) * self.width + child
                    low[cells], high[cells] = distances[here].min(0), distances[here].max(0)
                    descend(below, own[here])

        descend(self.root, np.arange(len(rows)))
        return leaf, low, high

    def learn_ranges(self, low: np.ndarray, high: np.ndarray) -> None:
        """Take over ranges of all rows: ``width * width`` cells per node, then the norms of each leaf."""
        size = self.width**2
        for n, node in enumerate(self.nodes):
            cells = slice(n * size, (n + 1) * size)
            m = len(node.points)
            node.low = low[cells].reshape(self.width, -1)[:m, :m]
            node.high = high[cells].reshape(self.width, -1)[:m, :m]
        self.norms = np.array([low[len(self.nodes) * size:], high[len(self.nodes) * size:]])

    def score_bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product that each anchor can have with a row of each leaf."""
        nearest, farthest = np.zeros((2, len(anchors), self.leaves))

        def descend(at: Node | int, near: np.ndarray, far: np.ndarray) -> None:
            if isinstance(at, int):
                nearest[:, at], farthest[:, at] = near, far
                return
            distance = _distances(anchors, at.points)[:, :, None]
            near_all = np.maximum(distance - at.high, at.low - distance).max(1)
            far_all = (distance + at.high).min(1)
            for child, below in enumerate(at.below):
                descend(below, np.maximum(near, near_all[:, child]), np.minimum(far, far_all[:, child]))

        descend(self.root, np.zeros(len(anchors)), np.full(len(anchors), np.inf))
        square, (small, large) = (anchors**2).sum(1)[:, None], self.norms
        slack = 1 + 1e-9 * (square + large**2)  # for rounding
        return (square + small**2 - farthest**2) / 2 - slack, (square + large**2 - nearest**2) / 2 + slack


@dataclass
class Wanted:
    """What a block of anchors looks for: per window and anchor the ``most`` best scores from ``low`` to ``high``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray  # [window, anchor]
    high: np.ndarray
    same_label: bool
    most: int

    def search(self, tree: SplitTree | None, blocks: Iterable[tuple[np.ndarray, ...]]) -> np.ndarray:
        """``window, anchor, score, id`` (columns) of the best rows of all ``leaf, ids, labels, vectors``."""
        best, low = np.zeros((4, 0), np.int64), self.low.copy()
        least, greatest = tree.score_bounds(self.vectors) if tree else (None, None)
        for leaves, ids, labels, vectors in blocks:
            for leaf in np.unique(leaves):
                rows = np.flatnonzero(leaves == leaf)
                open_ = ((greatest[:, leaf] >= low) & (least[:, leaf] <= self.high)).any(0) if tree else (low <= self.high).any(0)
                anchors = np.flatnonzero(open_)
                step = max(1, _SCORED_CELLS // len(rows))
                for start in range(0, len(anchors), step):
                    own = anchors[start:start + step]
                    best = self._merge(best, self._hits(own, low, ids[rows], labels[rows], vectors[rows]))
                    full = best[:, self._rank(best) == self.most - 1]
                    low[full[0], full[1]] = np.maximum(low[full[0], full[1]], full[2])
        return best

    def _hits(self, own: np.ndarray, low: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        scores = self.vectors[own] @ vectors.T
        fits = (self.labels[own, None] == labels) == self.same_label
        if self.same_label:
            fits &= self.ids[own, None] != ids
        found = []
        for window in range(len(low)):
            a, r = np.nonzero(fits & (scores >= low[window, own, None]) & (scores <= self.high[window, own, None]))
            found.append(np.array([np.full(len(a), window), own[a], scores[a, r].astype(np.int64), ids[r]]))
        return np.concatenate(found, axis=1)

    def _merge(self, best: np.ndarray, more: np.ndarray) -> np.ndarray:
        every = np.concatenate([best, more], axis=1)
        every = every[:, np.lexsort((every[3], -every[2], every[1], every[0]))]
        return every[:, self._rank(every) < self.most]

    def _rank(self, rows: np.ndarray) -> np.ndarray:
        """The place of each sorted row among those of its window and anchor."""
        changes = np.ones(rows.shape[1], bool)
        changes[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(0)
        return np.arange(len(changes)) - np.maximum.accumulate(np.where(changes, np.arange(len(changes)), 0))


def _whole_vectors(column: pa.ListArray, dimensions: int) -> np.ndarray:
    """``floor(SCALE * x)`` of every component, with zeros after the end of short vectors."""
    values = np.floor(column.flatten().to_numpy().astype(float) * SCALE)
    lengths = np.diff(column.offsets.to_numpy())
    if (lengths == dimensions).all():
        return values.reshape(len(lengths), dimensions)
    rows = np.zeros((len(lengths), dimensions))
    rows[np.arange(dimensions) < lengths[:, None]] = values
    return rows


def _arrays(table: pa.Table | pa.RecordBatch, dimensions: int) -> tuple[np.ndarray, ...]:
    vectors = table["embedding"]
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return table["vec_id"].to_numpy(), table["label"].to_numpy(), _whole_vectors(vectors, dimensions)


def _leaf_ranges(rows: DataFrame, tree: SplitTree, dimensions: int) -> None:
    """Measure the tree's distance ranges over all rows."""
    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = high = None
        for batch in batches:
            _, least, greatest = tree.place(_arrays(batch, dimensions)[2])
            low = least if low is None else np.minimum(low, least)
            high = greatest if high is None else np.maximum(high, greatest)
        if low is not None:
            seen = np.flatnonzero(np.isfinite(low))
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(low[seen]), pa.array(high[seen])], ["cell", "low", "high"])

    cells = len(tree.nodes) * tree.width**2 + tree.leaves  # the tree's size bounds what the driver gets
    low, high = np.full(cells, np.inf), np.full(cells, -np.inf)
    for row in rows.mapInArrow(measured, "cell long, low double, high double").groupBy("cell").agg(
            F.min("low").alias("low"), F.max("high").alias("high")).collect():
        low[row.cell], high[row.cell] = row.low, row.high
    tree.learn_ranges(low, high)


def _best(rows: DataFrame, tree: SplitTree, wanted: Wanted, dimensions: int) -> DataFrame:
    """``window, anchor, score, id, rank`` of the best rows over all tasks."""
    shared = rows.sparkSession.sparkContext.broadcast((tree, wanted))

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own = shared.value
        found = own.search(known, ((batch["leaf"].to_numpy(), *_arrays(batch, dimensions)) for batch in batches))
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], ["window", "anchor", "score", "id"])

    order = Window.partitionBy("window", "anchor").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(searched, "window long, anchor long, score long, id long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted.most))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` hold ``vec_id, embedding, label``.  An anchor's positives are the rows of its label with the
    highest inner products.  For each positive, the negatives are the best rows of other labels whose score
    lies within ``window`` percent of the positive's.  Ties go to the smaller id.  Rows with a null label or
    vector, or with a component that is null or not finite, take no part; short vectors are filled up with
    zeros; without rows or anchors the result is empty.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = (rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding",
                    F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    count, anchors, dimensions = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("embedding"))).first()
    # A hash picks the sample, so it is the same in every run.
    part = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= F.lit(int((1 << 30) * min(1, SAMPLE_ROWS / max(count, 1))))
    sample = _arrays(rows.where(part).select("vec_id", "label", "embedding").toArrow(), dimensions or 0)
    tree = SplitTree(sample[2])

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.place(_arrays(batch, dimensions)[2])[0]))

    # By leaf, and by id within a leaf that holds very many rows.
    rows = checkpointed(rows.mapInArrow(placed, f"{_ddl(rows)}, leaf int").repartitionByRange("leaf", "vec_id"))
    _leaf_ranges(rows, tree, dimensions)
    found = []
    blocks = math.ceil(anchors / ANCHOR_BLOCK)
    for block in range(blocks):
        own = rows.where(F.col("is_anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block))
        ids, labels, vectors = _arrays(own.select("vec_id", "label", "embedding").toArrow(), dimensions)
        found.append(_mine_block(rows, tree, sample, (ids, labels, vectors), positives, negatives, window))
    return reduce(DataFrame.unionByName, found, rows.sparkSession.createDataFrame([], _RESULT))


_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)


def _narrowed(wanted: Wanted, sample: tuple[np.ndarray, ...]) -> Wanted:
    """Raise the lower limits to the scores that the sample alone already reaches."""
    best = wanted.search(None, [(np.zeros(len(sample[0]), np.int32), *sample)])
    full = best[:, wanted._rank(best) == wanted.most - 1]
    wanted.low[full[0], full[1]] = full[2]
    return wanted


def _mine_block(rows: DataFrame, tree: SplitTree, sample: tuple[np.ndarray, ...], anchors: tuple[np.ndarray, ...],
                positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    ids, labels, vectors = anchors
    spark, dimensions = rows.sparkSession, vectors.shape[1]
    any_score = np.full((1, len(ids)), np.inf)
    nearest = _best(rows, tree, _narrowed(Wanted(ids, labels, vectors, -any_score, any_score, True, positives), sample), dimensions).collect()
    low, high = np.full((positives, len(ids)), np.inf), np.full((positives, len(ids)), -np.inf)
    for row in nearest:
        low[row.rank - 1, row.anchor] = -((-window[0] * row.score) // 100)
        high[row.rank - 1, row.anchor] = (window[1] * row.score) // 100
    best = _best(rows, tree, _narrowed(Wanted(ids, labels, vectors, low, high, False, negatives), sample), dimensions)
    pairs = spark.createDataFrame(
        [(row.rank - 1, row.anchor, int(ids[row.anchor]), row.id, row.score) for row in nearest],
        "window long, anchor long, anchor_id long, positive_id long, positive_score long")
    return checkpointed(best.join(F.broadcast(pairs), ["window", "anchor"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score")))
