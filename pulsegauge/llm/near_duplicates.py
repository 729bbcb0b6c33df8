"""Groups of near-duplicate documents by circulant MinHash, with exact verification.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; a group is everything that links connect.

1. Documents with equal sets become one class at once.
2. One permutation spreads a set's shingles over a circle, and a second one ranks
   the places of the circle.  Shifting the second permutation by one place after
   the other gives all coordinates of the signature, each the smallest rank.
3. Classes that agree in a whole band of coordinates are candidates.  Connecting
   them gives clusters outside of which no link exists.
4. Inside a cluster, pairs whose signatures are close enough are compared by
   their full sets, unless links found before already connect them.  Large
   clusters are compared block by block, so that no task holds a whole one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegauge.llm.arrow import map_columns
from pulsegauge.llm.components import connected_components
from pulsegauge.operators import skew
from pulsegauge.session import new_run_dir

SHINGLE = 5  # words
# Bands and their coordinates, by the lowest percentage they serve; documents that similar share no band with a probability of 3e-6.
LAYOUTS = {85: (40, 8), 80: (54, 7)}
PLACES = 1 << 20  # of the circle
# Signatures estimate a similarity with a standard error of 0.02 here; five of them below the threshold are compared.
MARGIN = 0.1
# Classes of a cluster that one task compares with one other block of as many.
BLOCK = 1_000


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of five words, with A-Z in lower case.

    A text with fewer words is one run; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for offset in range(size):
        total = (total ^ hashes[offset : offset + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return np.unique(total)


def layout(percent: int) -> tuple[int, int]:
    """Bands, and coordinates in each, that find documents of this similarity."""
    return next(shape for least, shape in LAYOUTS.items() if percent >= least)


@cache
def _ranks(size: int) -> np.ndarray:
    """For every place of the circle the ranks of it and the places after it, ``size`` in all."""
    ranks = np.random.default_rng(11).permutation(PLACES).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:size]]), size)


def signature(hashes: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` coordinates of a non-empty set."""
    places = (hashes * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(44)).astype(np.int64)
    smallest = np.full(size, PLACES, np.uint32)
    for start in range(0, len(places), 4096):
        np.minimum(smallest, _ranks(size)[places[start : start + 4096]].min(0), out=smallest)
    return smallest


def band_keys(coordinates: np.ndarray, count: int) -> list[int]:
    """One hash per band; equal bands at different positions get different hashes."""
    bands = coordinates.reshape(count, -1)
    return [int.from_bytes(blake2b(band.tobytes(), digest_size=8, key=bytes([i])).digest(), "little", signed=True) for i, band in enumerate(bands)]


def set_key(hashes: np.ndarray) -> bytes | None:
    """Identifies a set; null for an empty one."""
    return blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None


class _Groups:
    """Which members of a list are connected so far."""

    def __init__(self, size: int):
        self.label = np.arange(size)

    def join(self, one: int, other: int) -> None:
        self.label[self.label == self.label[other]] = self.label[one]


def linked_pairs(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all members whose similarity reaches ``percent``, directly or through others.

    Members of different blocks are compared with each other only, unless there is a single block.
    """
    signatures = np.stack([signature(s, math.prod(layout(percent))) for s in sets]).astype(np.uint16)  # the lower bits tell them apart
    sizes = np.array([len(s) for s in sets])
    groups, single = _Groups(len(sets)), len(np.unique(blocks)) == 1
    for one in range(len(sets) - 1):
        rest = slice(one + 1, None)
        close = (signatures[rest] == signatures[one]).sum(1) >= (percent / 100 - MARGIN) * signatures.shape[1]
        close &= 100 * np.minimum(sizes[rest], sizes[one]) >= percent * np.maximum(sizes[rest], sizes[one])
        if not single:
            close &= blocks[rest] != blocks[one]
        for other in (np.flatnonzero(close) + one + 1).tolist():
            if groups.label[one] == groups.label[other]:
                continue
            both = np.sort(np.concatenate([sets[one], sets[other]]))
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= percent * (len(both) - common):
                groups.join(one, other)
                yield one, other


def near_duplicate_groups(
    documents: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``n_shingles``, ``component_id`` (the smallest id of the group) and ``kept`` for every row.

    A row is kept when its id is the smallest.  Texts that are null or without
    words are linked with nothing.  Rows without an id belong to no group and are
    kept.  Repeated rows of one document get the same result.  ``percent`` must
    be at least 80, which the number of bands is made for.
    """
    if percent < min(LAYOUTS):
        raise ValueError("similarities under 80 percent need more bands")
    count, width = layout(percent)
    spark = documents.sparkSession
    folder = new_run_dir(spark, "near_duplicates")
    kind = documents.schema[id_col].dataType.simpleString()
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))

    def describe(ids: list, bodies: list) -> list:
        sets = [shingles(body) for body in bodies]
        bands = [band_keys(signature(s, count * width), count) if len(s) else None for s in sets]
        return [ids, [len(s) for s in sets], [set_key(s) for s in sets], bands]

    schema = f"id {kind}, n_shingles long, set_key binary, bands array<long>"
    map_columns(texts, ["id", "body"], schema, describe).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    classes = sets.where("set_key is not null and id is not null").groupBy("set_key", "bands").agg(F.min("id").alias("id"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    clusters = _clusters(classes)
    links = _links(texts, classes, clusters, kind, percent)
    groups = connected_components(links)

    # Only classes of a group whose smallest id is another one need a look-up beyond their own id.
    named = classes.join(groups, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    # A text with very many copies, and texts without words, are divided over several tasks.
    members = skew.split_hot_join(sets.drop("bands"), named, "set_key", "left", "id", skew.hot_keys(sets, "set_key"))
    return (
        members.select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("id").isNotNull(), component).alias("component_id"),
            (F.col("id").isNull() | (F.col("id") == component)).alias("kept"),
        )
    )


def keep_one_of_each(
    documents: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents that :func:`near_duplicate_groups` keeps, with all their columns; repeated rows stay once."""
    groups = near_duplicate_groups(documents, percent, id_col, text_col).where(F.col(id_col).isNotNull())
    ids = groups.groupBy(id_col).agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    ids.where("not kept or n > 1").write.parquet(path := new_run_dir(documents.sparkSession, "copies"))
    special = documents.sparkSession.read.parquet(path)
    # Only rows that could be repeated are compared with each other; the texts of all others stay where they are.
    single = documents.where(F.col(id_col).isNotNull()).join(special.select(id_col), id_col, "left_anti")
    several = documents.join(special.where("kept").select(id_col), id_col, "left_semi")
    repeated = several.unionByName(documents.where(F.col(id_col).isNull())).dropDuplicates([id_col, text_col])
    return single.unionByName(repeated).select(documents.columns)


def _clusters(classes: DataFrame) -> DataFrame:
    """``id`` and ``cluster`` of all classes that share a band with another one."""
    banded = classes.select("id", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    shared = banded.join(first, "band").where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    found = connected_components(shared)
    return found.union(found.select("component", "component").distinct()).toDF("id", "cluster")


def _links(texts: DataFrame, classes: DataFrame, clusters: DataFrame, kind: str, percent: int) -> DataFrame:
    """Links between the classes of every cluster, as pairs of their ids."""
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # Every pair of blocks is one task's work; a single block is a pair with itself.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    members = placed.join(classes.select("id", "set_key"), "id").join(texts, "id")
    work = members.select("*", other).select(
        "id",
        "set_key",
        "body",
        "block",
        F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")).alias("work"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches):
            # An id that stands for several texts counts with the text of this class only, and once.
            found = {}
            for row_id, key, body, block in rows:
                hashes = shingles(body)
                if set_key(hashes) == key:
                    found[row_id, key] = (hashes, block)
            ids = [row_id for row_id, _ in found]
            if len(ids) > 1:
                pairs = linked_pairs([s for s, _ in found.values()], np.array([b for _, b in found.values()]), percent)
                ends = [(ids[one], ids[other]) for one, other in pairs]
                if ends:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*ends, strict=True)], ["a", "b"])

    dealt = work.repartition("work").sortWithinPartitions("work")
    return dealt.select("work", "id", "set_key", "body", "block").mapInArrow(compare, f"a {kind}, b {kind}")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows with the same value in the first column, without that column; they stand together."""
    current, rows = None, []
    for batch in batches:
        columns = [column.to_pylist() for column in batch.columns]
        for work, *row in zip(*columns, strict=True):
            if work != current and rows:
                yield rows
                rows = []
            current = work
            rows.append(tuple(row))
    if rows:
        yield rows
