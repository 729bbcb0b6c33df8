"""Token sequences written to disk in a keyed random order.

Tokenised documents are packed into sequences of equal length and numbered.  A
keyed Feistel network permutes the numbers: it is a bijection on a range of a
power of four, and a number that leaves the wanted range is sent through again
until it is back inside (cycle-walking).  So every sequence gets its place in the
training order, its slot, without sorting or remembering anything, and the same
key always gives the same order.

Each task writes one range of slots as one file in which every sequence takes
the same number of bytes.  Slot ``s`` lies in file ``s // per_shard`` at byte
``(s % per_shard) * stride``, so a reader can stop anywhere and go on later.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType

from pulsegauge.llm.arrow import ROWS_PER_STEP, steps
from pulsegauge.session import new_run_dir


@dataclass(frozen=True)
class Layout:
    """How sequences lie in the files."""

    length: int = 1024  # tokens in a sequence
    token_bytes: int = 2
    per_shard: int = 8192  # sequences in a file

    @property
    def stride(self) -> int:
        """Bytes from one sequence to the next; a line end follows the tokens."""
        return self.length * self.token_bytes + 1


class Permutation:
    """A keyed bijection on ``range(size)``."""

    ROUNDS = 6

    def __init__(self, size: int, key: int):
        self.size = size
        self.half = max(1, -(-max(size - 1, 1).bit_length() // 2))
        self.keys = np.random.default_rng(key).integers(0, 1 << 63, self.ROUNDS, dtype=np.uint64)

    def _network(self, value: np.ndarray) -> np.ndarray:
        mask, half = np.uint64((1 << self.half) - 1), np.uint64(self.half)
        left, right = value >> half, value & mask
        for key in self.keys:
            mixed = (right + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ key
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(64 - self.half)) & mask
        return left << half | right

    def __call__(self, numbers: np.ndarray) -> np.ndarray:
        places = self._network(numbers.astype(np.uint64))
        while len(outside := np.flatnonzero(places >= np.uint64(self.size))):
            places[outside] = self._network(places[outside])
        return places.astype(np.int64)


def pack_sequences(
    encoded: DataFrame,
    layout: Layout,
    separator: int,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
    encode: Callable[[list], list] = list,
) -> DataFrame:
    """Join the documents of each partition, a separator after each, and cut them into sequences.

    Only the last sequence of a partition is filled up, with separators.  Returns
    ``part`` and ``place`` (partition and position in it), ``first_id`` and
    ``first_token`` (where the sequence begins), ``n_tokens`` without filling,
    and ``payload``.  Documents without tokens, or with null ones, add a separator only.
    ``encode`` turns values of ``ids_col`` that are not token ids yet into some, in the same
    step.  Token ids that do not fit into ``token_bytes`` are an error.
    """
    if separator >= 1 << 8 * layout.token_bytes:
        raise ValueError("token ids do not fit into token_bytes")
    kind = encoded.schema[id_col].dataType.simpleString()
    schema = f"part int, place long, first_id {kind}, first_token long, n_tokens int, payload binary"
    arrow_ids = to_arrow_type(encoded.schema[id_col].dataType)
    dtype, length = np.dtype(f"<u{layout.token_bytes}"), layout.length
    end = separator.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        rest, rest_id, rest_token = np.zeros(0, dtype), None, 0

        def rows(count: int, ids: list, offsets: list, sizes: list, data: bytes) -> pa.RecordBatch:
            width = length * layout.token_bytes
            payload = [data[i * width : (i + 1) * width] for i in range(count)]
            columns = [[part] * count, range(place, place + count), ids, offsets, sizes, payload]
            kinds = [pa.int32(), pa.int64(), arrow_ids, pa.int64(), pa.int32(), pa.binary()]
            names = ["part", "place", "first_id", "first_token", "n_tokens", "payload"]
            return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in (part for b in batches for part in steps(b, ROWS_PER_STEP)):
            ids = batch.column(0).to_pylist()
            tokens = [t or b"" for t in encode(batch.column(1).to_pylist())]
            if any(len(t) % 4 for t in tokens):
                raise ValueError("token ids must have 32 bits")
            wide = np.frombuffer(end.join([*tokens, b""]), "<u4")
            if wide.max() > np.iinfo(dtype).max:
                raise ValueError("token ids do not fit into token_bytes")
            starts = np.cumsum([len(rest), *(len(t) // 4 + 1 for t in tokens)])
            text = np.concatenate([rest, wide.astype(dtype)])
            count = len(text) // length
            cuts = np.arange(count + 1) * length
            owner = np.searchsorted(starts, cuts, "right") - 1  # -1: still the document before this batch
            first = [rest_id if o < 0 else ids[min(o, len(ids) - 1)] for o in owner.tolist()]
            offset = [c + rest_token if o < 0 else c - int(starts[o]) for o, c in zip(owner.tolist(), cuts.tolist(), strict=True)]
            if count:
                yield rows(count, first[:-1], offset[:-1], [length] * count, text[: count * length].tobytes())
                place += count
            rest, rest_id, rest_token = text[count * length :], first[-1], offset[-1]
        if len(rest):
            filled = np.append(rest, np.full(length - len(rest), separator, dtype))
            yield rows(1, [rest_id], [rest_token], [len(rest)], filled.tobytes())

    return encoded.select(id_col, ids_col).mapInArrow(pack, schema)


def write_training_order(
    encoded: DataFrame,
    path: str,
    key: int,
    separator: int,
    layout: Layout = Layout(),
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
    encode: Callable[[list], list] = list,
) -> DataFrame:
    """Write all sequences to ``path`` in the order that ``key`` gives; returns one row per sequence.

    The result has ``slot``, ``shard`` and ``byte_offset`` beside the columns of
    :func:`pack_sequences` that say where the sequence comes from.  The packed
    sequences are first written to the shared folder, so that their numbers stay
    the same if a task has to run again.  An empty input writes no sequences.  Repeated
    rows are documents of their own.  Which documents share a sequence depends on how
    the input is divided into partitions.
    """
    spark = encoded.sparkSession
    packed_path = new_run_dir(spark, "packed_sequences")
    packed = pack_sequences(encoded, layout, separator, id_col, ids_col, encode)
    packed.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", "9").parquet(packed_path)
    packed = spark.read.parquet(packed_path)
    # One number per task that packed sequences.
    counts = sorted(packed.groupBy("part").agg(F.count(F.lit(1))).collect())
    before = np.cumsum([0, *(count for _, count in counts)]).tolist()
    begins = {part: begin for (part, _), begin in zip(counts, before)}
    order = Permutation(max(before[-1], 1), key)

    @F.pandas_udf("long")
    def slot_of(part: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series(order(part.map(begins).to_numpy(np.int64) + place.to_numpy()))

    placed = packed.withColumn("slot", slot_of("part", "place")).withColumn(
        "shard", F.floor(F.col("slot") / layout.per_shard).cast("int")
    )
    shards = max(1, -(-before[-1] // layout.per_shard))
    # Sequences travel compressed one by one, which saves a fifth of the shuffle.
    (
        placed.select("shard", "slot", squeezed("payload").alias("squeezed"))
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("slot")
        .select(unsqueezed("squeezed").cast("string"))  # the bytes as they are
        .write.option("lineSep", "\n")
        .text(path)
    )
    return placed.select(
        "slot",
        "shard",
        ((F.col("slot") % layout.per_shard) * layout.stride).alias("byte_offset"),
        F.col("first_id").alias(id_col),
        "first_token",
        "n_tokens",
    )


@F.pandas_udf(BinaryType())
def squeezed(payload: pd.Series) -> pd.Series:
    return payload.map(zstandard.ZstdCompressor(write_checksum=False).compress)


@F.pandas_udf(BinaryType())
def unsqueezed(payload: pd.Series) -> pd.Series:
    return payload.map(zstandard.ZstdDecompressor().decompress)


def read_sequences(shard: BinaryIO, layout: Layout, first: int = 0) -> Iterator[np.ndarray]:
    """Sequences of an open shard file in training order, from the ``first`` one on."""
    shard.seek(first * layout.stride)
    while len(data := shard.read(layout.stride)) == layout.stride:
        yield np.frombuffer(data[:-1], f"<u{layout.token_bytes}")
