"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted in a few rounds over all vectors.  Between rounds most parts
keep their entry, which a bound can prove without comparing all entries again: a
part remembers how far every other entry was at least, and in which round that
was measured.  All earlier codebooks are kept, so the bound shrinks only by the
way that entries have really moved since that round.  That way is never longer
than the sum of the steps in between.

Components are whole numbers, so results are exact and do not depend on how the
table is divided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegauge.session import new_run_dir

# A component x is stored as floor(SCALE * x).
SCALE = 256
# Larger components count as this, so that distances fit 64 bits.
LARGEST = 1 << 24
# Distances computed at once when parts are compared with all entries.
COMPARISONS = 1 << 20
# Share by which a bound must hold at least, for the rounding of square roots.
SLACK = 1e-9
FAR = np.iinfo(np.int64).max


def finite(vector: Column) -> Column:
    """Whether a vector is not null and all of its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole_numbers(vector: Column) -> Column:
    """Every component as floor(256 * x)."""
    limited = lambda x: F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))
    return F.transform(vector, lambda x: F.floor(limited(x)).cast("int"))


class Assignment:
    """The entry of every part of some vectors, and what is known about the other entries."""

    def __init__(self, codes: np.ndarray, others: np.ndarray, stamps: np.ndarray):
        self.codes = codes  # number of the nearest entry
        self.others = others  # squared distance that all other entries had at least ...
        self.stamps = stamps  # ... in this round

    @classmethod
    def unknown(cls, rows: int, parts: int) -> Assignment:
        return cls(np.zeros((rows, parts), np.uint8), np.zeros((rows, parts), np.int64), np.zeros((rows, parts), np.uint8))


def largest_moves(history: np.ndarray) -> np.ndarray:
    """How far any entry but one has moved at most since each round, by round, part and that one entry."""
    moved = np.sqrt(((history - history[-1]).astype(np.float64) ** 2).sum(-1))
    if moved.shape[-1] == 1:
        return np.zeros_like(moved)
    ordered = np.sort(moved, -1)
    first = moved.argmax(-1)[..., None] == np.arange(moved.shape[-1])
    return np.where(first, ordered[..., -2:-1], ordered[..., -1:])


def assign(vectors: np.ndarray, before: Assignment, history: np.ndarray) -> tuple[np.ndarray, int]:
    """Bring ``before`` up to date with the last codebooks of ``history``.

    ``vectors`` has the axes row, part and position; ``history`` has round, part,
    entry and position.  Returns the squared distances to the nearest entries, and
    how many parts had to be compared with all entries.
    """
    now, part = history[-1], np.arange(vectors.shape[1])
    distance = ((vectors - now[part, before.codes]) ** 2).sum(-1)
    least = np.sqrt(before.others) - largest_moves(history)[before.stamps, part, before.codes]
    row, open_part = np.nonzero(np.sqrt(distance) * (1 + SLACK) >= least * (1 - SLACK))
    step = max(1, COMPARISONS // now[0].size)
    for start in range(0, len(row), step):
        r, p = row[start : start + step], open_part[start : start + step]
        every = ((vectors[r, p, None] - now[p]) ** 2).sum(-1)
        nearest = every.argmin(1)  # the lowest number on ties
        place = np.arange(len(r))
        distance[r, p] = every[place, nearest]
        every[place, nearest] = FAR
        before.codes[r, p], before.others[r, p], before.stamps[r, p] = nearest, every.min(1), len(history) - 1
    return distance, len(row)


def _vectors(column: pa.ListArray, parts: int) -> np.ndarray:
    """A list column as an array of whole numbers; zeros fill up the last part."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return _padded(flat.reshape(len(column), len(flat) // max(1, len(column))), parts)


def _padded(vectors: np.ndarray, parts: int) -> np.ndarray:
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % parts)))
    return padded.reshape(len(vectors), parts, padded.shape[1] // parts)


def _bytes(array: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in array], pa.binary())


def _array(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).copy()


def _assigned(rows: DataFrame, history: np.ndarray, parts: int) -> DataFrame:
    """``rows`` with codes, bounds and error after one more assignment."""
    first = "codes" not in rows.columns

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch.column(1), parts)
            if first:
                state = Assignment.unknown(len(vectors), parts)
            else:
                state = Assignment(*(_array(batch.column(i), kind) for i, kind in ((2, np.uint8), (3, np.int64), (4, np.uint8))))
            distance, _ = assign(vectors, state, history)
            columns = [*batch.columns[:2], _bytes(state.codes), _bytes(state.others), _bytes(state.stamps), pa.array(distance.sum(1))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "vector", "codes", "others", "stamps", "error"])

    kept = rows.select("row", "vector") if first else rows.select("row", "vector", "codes", "others", "stamps")
    row = kept.schema["row"].dataType.simpleString()
    return kept.mapInArrow(update, f"row {row}, vector array<int>, codes binary, others binary, stamps binary, error long")


def _moved_entries(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry as the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            if batch.num_rows:
                slot = _array(batch.column(1), np.uint8) + np.arange(parts) * entries
                np.add.at(total, slot, _vectors(batch.column(0), parts))
                count += np.bincount(slot.ravel(), minlength=len(count))
        used = np.flatnonzero(count)
        columns = [np.repeat(used, width), np.tile(np.arange(width), len(used)), total[used].ravel(), np.repeat(count[used], width)]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["slot", "position", "total", "count"])

    sums = rows.select("vector", "codes").mapInArrow(add_up, "slot long, position long, total long, count long")
    moved = codebooks.reshape(parts * entries, width).copy()
    # One row per component of the codebooks, however many vectors there are.
    for slot, position, total, count in sums.groupBy("slot", "position").agg(F.sum("total"), F.sum("count")).collect():
        moved[slot, position] = total // count
    return moved.reshape(codebooks.shape)


def compress_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: tuple[str, ...] = (),
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks they refer to (part, entry, position).

    The codebooks begin as the parts of the vectors with the ``entries`` smallest
    ids.  In each round every part goes to its nearest entry, and entries move to the
    mean of their parts.  The table has the columns id, ``keep``, ``codes`` (one byte per
    part) and ``error`` (squared distance between a vector and what its code stands for).

    Vectors that are null, empty or not finite are left out, as are rows without an id
    and vectors of another length than that of the smallest id.  If the length
    is no multiple of ``parts``, zeros fill the last part.  Repeated rows count as often as
    they come.  Without any vector the table is empty and the codebooks have no entry.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte per part, so there can be 1 to 256 entries")
    spark = vectors.sparkSession
    usable = vectors.where(F.col(id_col).isNotNull() & finite(F.col(vector_col)) & (F.size(vector_col) > 0))
    row = F.struct(F.col(id_col).alias("id"), *(F.col(name).alias(f"kept_{i}") for i, name in enumerate(keep)))
    rows = usable.select(row.alias("row"), whole_numbers(F.col(vector_col)).alias("vector"))
    by_id = ["row.id", "vector"]
    first = rows.orderBy(*by_id).first()
    length = len(first["vector"]) if first else parts
    rows = rows.where(F.size("vector") == length)
    smallest = rows.orderBy(*by_id).limit(entries).collect()
    seeds = np.array([r["vector"] for r in smallest], np.int64).reshape(-1, length)
    codebooks = _padded(seeds, parts).transpose(1, 0, 2)
    if len(seeds):
        folder = new_run_dir(spark, "codebooks")
        history = codebooks[None]
        for number in range(rounds + 1):
            _assigned(rows, history, parts).write.parquet(f"{folder}/{number}")
            rows = spark.read.parquet(f"{folder}/{number}")
            if number < rounds:
                history = np.concatenate([history, _moved_entries(rows, history[-1])[None]])
        codebooks = history[-1]
    else:
        rows = rows.withColumns({"codes": F.lit(None).cast("binary"), "error": F.lit(None).cast("long")})
    names = [F.col(f"row.kept_{i}").alias(name) for i, name in enumerate(keep)]
    return rows.select(F.col("row.id").alias(id_col), *names, "codes", "error"), codebooks
