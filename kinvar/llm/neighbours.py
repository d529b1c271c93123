"""Nearest neighbours by cosine, from vantage-point trees over shards of the vectors.

Each task cuts the vectors it reads into shards and builds a tree over each: a node splits its
vectors at the median distance from one of them, the vantage point, and remembers how near and
how far each half lies.  By the triangle inequality a half whose distances differ from the
query's by ``gap`` holds nothing nearer than ``gap``.  It is skipped if ``factor * gap`` is more
than the distance of the worst neighbour found so far: a factor of one gives the exact
neighbours, larger ones skip more and may miss some.

The queries are a stated part of the rows.  They are taken in blocks of a fixed size, and each
block is sent to all tasks once, so the vectors themselves are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinvar.llm.best import Best
from kinvar.llm.common import stored

NEIGHBOURS = 5
# Random vectors of 64 components, the hardest case for a tree, keep a recall of 0.998 with this factor.
FACTOR = 4.0
LEAF_VECTORS = 128
SHARD_NUMBERS = 1 << 22  # components in a shard: 32 MB as doubles
BLOCK_NUMBERS = 1 << 22  # components in a block of queries

_ROUNDING = 1e-12  # more than the order of summation changes a cosine


class Vectors:
    """Vectors of one length: their ids, the vectors scaled by a power of two, norms and unit vectors."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids = ids
        _, exponents = np.frexp(np.abs(values).max(axis=1))
        self.values = np.ldexp(values, -exponents[:, None])
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))
        self.units = self.values / self.norms[:, None]


def by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ids and vectors of a batch, for each length of vector in it."""
    ids, vectors = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        yield length, ids[rows], values.astype(np.float64).reshape(-1, length)


def chords(units: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Distances between unit vectors, which rise as the cosine falls and obey the triangle inequality."""
    return np.sqrt(np.maximum(2 - 2 * (units @ point), 0))


class Tree:
    """A vantage-point tree over one shard."""

    def __init__(self, vectors: Vectors):
        self.vectors = vectors
        self.leaves: list[np.ndarray] = []
        self.root = self._node(np.arange(len(vectors.ids)))

    def _node(self, rows: np.ndarray):
        """A leaf's number, or the vantage point and the two halves with their least and greatest distance."""
        if len(rows) <= LEAF_VECTORS:
            self.leaves.append(rows)
            return len(self.leaves) - 1
        point = self.vectors.units[rows[0]]
        distances = chords(self.vectors.units[rows], point)
        order = np.argsort(distances, kind="stable")
        halves = []
        for part in (order[:len(rows) // 2], order[len(rows) // 2:]):
            halves.append((distances[part[0]], distances[part[-1]], self._node(rows[part])))
        return point, halves

    def homes(self, units: np.ndarray) -> np.ndarray:
        """The leaf that each query would lie in."""
        home = np.empty(len(units), np.int64)
        left = [(self.root, np.arange(len(units)))]
        while left:
            node, queries = left.pop()
            if isinstance(node, int):
                home[queries] = node
                continue
            point, (near, far) = node
            inner = chords(units[queries], point) < (near[1] + far[0]) / 2
            left += [(near[2], queries[inner]), (far[2], queries[~inner])]
        return home


class Search:
    """The nearest vectors found so far for a block of queries."""

    def __init__(self, queries: Vectors, neighbours: int, factor: float):
        self.queries, self.factor = queries, factor
        self.best = Best(len(queries.ids), neighbours, -np.inf)

    def add(self, vectors: Vectors) -> None:
        """Search one shard: first the leaf each query lies in, then whatever may hold nearer vectors."""
        tree = Tree(vectors)
        home = tree.homes(self.queries.units)
        for leaf, rows in enumerate(tree.leaves):
            self._compare(np.flatnonzero(home == leaf), vectors, rows)
        left = [(tree.root, np.arange(len(home)))]
        while left:
            node, queries = left.pop()
            if not len(queries):
                continue
            if isinstance(node, int):
                self._compare(queries[home[queries] != node], vectors, tree.leaves[node])
                continue
            point, halves = node
            distances = chords(self.queries.units[queries], point)
            reach = np.sqrt(np.maximum(2 - 2 * self.best.scores[queries, -1], 0)) + 1e-6
            for least, greatest, child in halves:
                gap = np.maximum(least - distances, distances - greatest)
                left.append((child, queries[self.factor * gap <= reach]))

    def _compare(self, queries: np.ndarray, vectors: Vectors, rows: np.ndarray) -> None:
        """Keep the best of what the queries have and the vectors of a leaf; equal cosines by smaller id."""
        if not len(queries):
            return
        mine = self.queries
        near = mine.units[queries] @ vectors.units[rows].T >= self.best.scores[queries, -1:] - _ROUNDING
        near &= mine.ids[queries, None] != vectors.ids[rows]
        asked, place = np.nonzero(near)
        if not len(asked):
            return
        asked, place = queries[asked], rows[place]
        scores = (mine.values[asked] * vectors.values[place]).sum(axis=1) / (mine.norms[asked] * vectors.norms[place])
        self.best.add(asked, scores, vectors.ids[place])

    def rows(self) -> pa.RecordBatch:
        queries, ids, scores = self.best.rows()
        return pa.RecordBatch.from_arrays([pa.array(self.queries.ids[queries]), pa.array(ids), pa.array(scores)],
                                          names=["query_id", "vec_id", "score"])


def _searched(vectors: DataFrame, block: pa.Table, neighbours: int, factor: float) -> DataFrame:
    """The best of each task's vectors for every query of a block."""
    shared = vectors.sparkSession.sparkContext.broadcast(block)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value.combine_chunks().to_batches()
        searches = {length: Search(Vectors(ids, values), neighbours, factor)
                    for batch in asked for length, ids, values in by_length(batch)}
        waiting: dict[int, list] = {length: [] for length in searches}

        def search(length: int) -> None:
            ids, values = zip(*waiting[length], strict=True)
            searches[length].add(Vectors(np.concatenate(ids), np.concatenate(values)))
            waiting[length] = []

        for batch in batches:
            for length, ids, values in by_length(batch):
                if length in searches:
                    waiting[length].append((ids, values))
                    if sum(part.size for _, part in waiting[length]) >= SHARD_NUMBERS:
                        search(length)
        for length, rest in waiting.items():
            if rest:
                search(length)
            yield searches[length].rows()

    return vectors.mapInArrow(work, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_column: str = "vec_id",
                       vector_column: str = "embedding", neighbours: int = NEIGHBOURS,
                       factor: float = FACTOR) -> DataFrame:
    """The vectors of greatest cosine for each row where ``is_query`` holds, among all rows but its own.

    Returns ``query_id``, ``rank`` (from 1; equal cosines by smaller id), ``vec_id`` and ``score``.
    Rows without an id, and vectors that are NULL, all zero or hold a NULL or a component that is
    not finite, take no part; vectors of different lengths are never neighbours.  Rows that repeat
    an id are candidates of their own, but never for that id; as queries they count once, with
    the smallest vector.  Other columns are ignored.  An empty table gives no rows.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(F.col(id_column).isNotNull() & usable).select(
        F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"), is_query.alias("asked"))
    queries = stored(rows.where("asked").groupBy("vec_id").agg(F.min("vector").alias("vector")), "neighbour-queries")
    numbers = queries.agg(F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(numbers / BLOCK_NUMBERS))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    found = [stored(_searched(rows.select("vec_id", "vector"), queries.where(block == i).toArrow(), neighbours, factor),
                    "neighbours") for i in range(blocks)]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
