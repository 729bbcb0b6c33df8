"""Approximate nearest neighbours by collision counting.

Vectors are projected onto single random directions, and each projection is kept
as a sorted array.  Around the query's own value in every array a window grows,
as if the buckets of a hash were made wider from round to round.  A vector found
in enough windows is a candidate, and candidates are verified with the exact
inner product of the original vectors.

Windows of a given width find nearly all vectors up to a certain distance.  They
stop growing once as many verified vectors as wanted lie within that distance, so
the share of vectors verified follows from the data: small where vectors cluster.

Nearness is the largest inner product.  With one more component that brings all
vectors to the same length, it is the same as the smallest distance, which is
what close projections stand for.  That component must stay small to tell near
from far, so only vectors of similar length are indexed together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegauge.llm.arrow import steps

# Vectors indexed together, on average, and queries that one task searches for in them.
BLOCK = 16_384
QUERIES = 1_024
# Most tasks of a search; with more pairs of blocks and queries a task takes several, one after the other.
TASKS = 100_000
# Projections, and windows that must hold a vector before it is verified.
DIRECTIONS, NEEDED = 64, 55
# Half the width of the windows that find nearly all vectors up to a distance of 1.
WIDTH = 1.6
# How much wider windows become from round to round.
GROWTH = 1.5
# How many times as long as the shortest vector of a group its longest may be.
STRETCH = 1.1


class CollisionIndex:
    """Sorted single projections of vectors of similar length."""

    def __init__(self, vectors: np.ndarray, directions: int = DIRECTIONS, seed: int = 3):
        squares = (vectors**2).sum(1)
        self.size, self.longest = len(vectors), float(np.sqrt(squares.max()))
        self.axes = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, directions))
        rest = np.sqrt(squares.max() - squares)
        values = np.concatenate([vectors, rest[:, None]], 1) @ self.axes
        self.sorted = np.ascontiguousarray(np.sort(values, 0).T)
        # Where each vector stands in every sorted array.
        places = values.argsort(0, kind="stable").argsort(0, kind="stable").T
        self.places = np.ascontiguousarray(places.astype(np.min_scalar_type(self.size)))
        self.offsets, self.inside = np.empty_like(self.places), np.empty(self.places.shape, bool)
        # The first windows reach as far as the vectors usually lie from their centre, or a little if all are equal.
        self.first_reach = max(float(values.std(0).mean()), 1e-6 * self.longest)

    def project(self, directions: np.ndarray) -> np.ndarray:
        """Projections of queries of length 1, made as long as the vectors, which changes no order."""
        return self.longest * directions @ self.axes[:-1]

    def windows(self, values: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every query, the first place of its window in every array, and the number of places."""
        low = [np.searchsorted(line, v - reach, "left") for line, v in zip(self.sorted, values.T, strict=True)]
        high = [np.searchsorted(line, v + reach, "right") for line, v in zip(self.sorted, values.T, strict=True)]
        first, last = (np.stack(ends, 1).astype(self.places.dtype)[:, :, None] for ends in (low, high))
        return first, last - first

    def colliding(self, first: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Positions of the vectors that enough of a query's windows hold."""
        # Places before the window wrap around to the largest numbers.
        np.less(np.subtract(self.places, first, out=self.offsets), count, out=self.inside)
        return np.flatnonzero(self.inside.view(np.uint8).sum(0, dtype=np.uint8) >= NEEDED)

    def distance(self, product: float) -> float:
        """How far a vector with this inner product lies from a query of length 1 made as long as the vectors."""
        return math.sqrt(max(2 * self.longest * (self.longest - product), 0.0))


class Block:
    """Vectors in groups of similar length, each with an index; the longest come first."""

    def __init__(self, vectors: np.ndarray):
        lengths = np.sqrt((vectors**2).sum(1))
        self.order = np.argsort(lengths, kind="stable")
        self.vectors = vectors[self.order]
        self.rough = self.vectors.astype(np.float32)
        lengths = lengths[self.order]
        self.slack = 1e-4 * float(lengths[-1])
        self.indexes: list[tuple[int, CollisionIndex]] = []
        self.verified = 0
        end = len(lengths)
        while end:
            begin = min(int(np.searchsorted(lengths[:end], lengths[end - 1] / STRETCH)), end - 1)
            self.indexes.append((begin, CollisionIndex(self.vectors[begin:end])))
            end = begin

    def nearest(self, queries: np.ndarray, wanted: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every query, positions and exact inner products of the ``wanted`` best found, and of all that tie with them."""
        directions = queries / np.abs(queries).max(1, keepdims=True)
        directions /= np.sqrt((directions**2).sum(1, keepdims=True))
        best = [(np.zeros(0, np.int64), np.zeros(0, np.float32))] * len(queries)
        bars = np.full(len(queries), -np.inf)
        for begin, index in self.indexes:
            # No inner product is larger than the longest vector.
            active = np.flatnonzero(bars <= index.longest)
            if len(active):
                self._search(begin, index, directions, active, wanted, best, bars)
        for query, (near, _) in zip(queries, best, strict=True):
            yield self.order[near], exact_products(self.vectors[near], query)

    def _search(self, begin: int, index: CollisionIndex, directions: np.ndarray, active: np.ndarray, wanted: int, best: list, bars: np.ndarray) -> None:
        """Add what the index holds for the ``active`` queries to ``best``, and raise their ``bars``.

        Single precision tells which candidates can be among the best, with room for its error.
        """
        values, reach = index.project(directions), np.full(len(directions), index.first_reach)
        rough_directions = directions.astype(np.float32)
        while len(active):
            first, count = index.windows(values[active], reach[active])
            wider = []
            for number, query in enumerate(active.tolist()):
                near = index.colliding(first[number], count[number])
                positions = np.concatenate([best[query][0], near + begin])
                products = np.concatenate([best[query][1], self.rough.take(near + begin, 0) @ rough_directions[query]])
                bar, enough = -np.inf, np.inf
                if len(products) >= wanted:
                    bar = float(np.partition(products, -wanted)[-wanted]) - self.slack
                    enough = WIDTH * index.distance(bar)
                if len(near) < index.size and reach[query] < enough:
                    reach[query] = min(GROWTH * reach[query], enough)
                    wider.append(query)
                    continue
                self.verified += len(near)
                keep = products >= bar
                best[query], bars[query] = (positions[keep], products[keep]), bar
            active = np.array(wider, np.int64)


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null, not zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest vectors found for every query: ``query_id``, ``rank``, the id and ``score``.

    A query's own id is not among its neighbours.  Equal scores are ordered by
    id.  Vectors that are null, zero or not finite take no part, nor do rows
    without an id.  Repeated rows of one id count once; of different vectors for
    one id the smallest counts.  The length of all vectors must be the same.

    Vectors and queries are dealt into blocks by a hash of their id, and every
    block of queries meets every block of vectors in a task, which reports the
    ``k`` best of its block.  A task holds one block of vectors; queries pass by.
    """
    rows = lambda df: df.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector")
    )
    count = lambda df, size: -(-rows(df).count() // size) or 1
    blocks, parts = count(vectors, BLOCK), count(queries, QUERIES)
    unique = lambda df: rows(df).groupBy("id").agg(F.min("vector").alias("vector"))
    dealt = lambda number: F.pmod(F.xxhash64("id"), F.lit(number))
    every = lambda number: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))
    held = unique(vectors).select(every(parts).alias("part"), dealt(blocks).alias("block"), F.lit(False).alias("asks"), "id", "vector")
    asked = unique(queries).select(dealt(parts).alias("part"), every(blocks).alias("block"), F.lit(True).alias("asks"), "id", "vector")
    work = held.unionByName(asked).select((F.col("part") * blocks + F.col("block")).alias("work"), "asks", "id", "vector")
    tasks = min(blocks * parts, TASKS)
    together = work.repartitionById(tasks, F.pmod("work", F.lit(tasks)).cast("int")).sortWithinPartitions("work", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, parts, block = None, [], [], None
        for batch in (part for b in batches for part in _runs(b)):
            work, asks = batch.column(0)[0].as_py(), batch.column(1)[0].as_py()
            if work != current:
                current, ids, parts, block = work, [], [], None
            if not asks:
                ids.append(batch.column(2).to_numpy(zero_copy_only=False))
                parts.append(_matrix(batch.column(3), batch.num_rows))
            elif ids:
                if block is None:
                    block, block_ids, parts = Block(np.concatenate(parts)), np.concatenate(ids), []
                for some in steps(batch, QUERIES):
                    yield _answers(block, block_ids, some, k)

    kind = vectors.schema[id_col].dataType.simpleString()
    found = together.mapInArrow(search, f"query_id {kind}, id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def exact_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products in double precision, each row on its own, so that equal vectors get equal results."""
    return np.einsum("ij,j->i", vectors, query)


def _answers(block: Block, block_ids: np.ndarray, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """The ``k`` best of a block for every query."""
    query_ids = queries.column(2).to_numpy(zero_copy_only=False)
    out: list[tuple[np.ndarray, ...]] = []
    found = block.nearest(_matrix(queries.column(3), queries.num_rows), k + 1)  # the query itself may be among them
    for query_id, (near, score) in zip(query_ids, found, strict=True):
        near, score = near[other := block_ids[near] != query_id], score[other]
        best = np.lexsort((block_ids[near], -score))[:k]
        out.append((np.full(len(best), query_id), block_ids[near][best], score[best]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(np.float64)


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of rows that agree in the first two columns, by which the batch is sorted."""
    keys = [batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]
    changes = np.flatnonzero((keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])) + 1
    ends = [0, *changes.tolist(), batch.num_rows]
    for begin, end in zip(ends[:-1], ends[1:], strict=True):
        if end > begin:
            yield batch.slice(begin, end - begin)
