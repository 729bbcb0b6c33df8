"""Runs of words that earlier documents hold too, found by level-wise doubling.

A passage can only repeat if the shorter runs inside it do.  The search begins
with runs of a few words; only documents and places where such a run is shared
go on to runs of twice the length, until the wanted length is reached or nothing
is left.

At each level a passage is represented by the run with the smallest hash inside
it.  Equal passages have the same representative, and neighbouring ones mostly
share theirs, so that few runs have to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The shortest runs compared; doubled until they reach the wanted length.
SHORTEST = 5
# Text handled at once, in bytes; a longer text is handled alone.
CHUNK_BYTES = 4_000_000
# Groups that rows are spread over which need no comparison any more.
SPREAD = 1 << 30


def mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two 64-bit numbers, in this order."""
    mixed = first * np.uint64(0xC2B2AE3D27D4EB4F) ^ (second + np.uint64(0x9E3779B97F4A7C15))
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def levels(window: int) -> list[int]:
    """Lengths of the runs to compare, each twice the one before, and ``window`` last."""
    lengths = [window]
    while lengths[0] % 2 == 0 and lengths[0] // 2 >= SHORTEST:
        lengths.insert(0, lengths[0] // 2)
    return lengths


class Words:
    """The words of several texts in one row, and hashes of the runs that begin at each of them."""

    def __init__(self, texts: list[str | None]):
        self.texts = [(text or "").encode("utf-8", "replace").split() for text in texts]
        self.counts = np.array([len(words) for words in self.texts], np.int64)
        self.begins = np.cumsum(self.counts) - self.counts
        digest = xxhash.xxh3_64_intdigest
        self.hashes = np.fromiter((digest(word) for words in self.texts for word in words), np.uint64, self.counts.sum())

    def starts(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Places where a passage of ``window`` words begins, and the text of each."""
        room = np.maximum(self.counts - window + 1, 0)
        owner = np.repeat(np.arange(len(room)), room)
        return np.arange(room.sum()) + np.repeat(self.begins - (np.cumsum(room) - room), room), owner

    def representatives(self, window: int, wanted: list[int]) -> list[np.ndarray]:
        """For each length in ``wanted`` the smallest hash of a run of that length in the passage at each place."""
        lengths = levels(window)
        runs = self.hashes
        for offset in range(1, lengths[0]):
            runs = mix(runs[:-1], self.hashes[offset:])
        found = {}
        for length in lengths:
            if length > lengths[0]:
                runs = mix(runs[: -length // 2], runs[length // 2 :])
            if length in wanted:
                found[length] = _sliding_minimum(runs, window - length + 1)
        return [found[length] for length in wanted]


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def _chunks(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about :data:`CHUNK_BYTES` of text in column number ``text``."""
    for batch in batches:
        sizes = np.cumsum([len(value.as_buffer()) if value.is_valid else 0 for value in batch.column(text)])
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + CHUNK_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _runs_of(texts: DataFrame, window: int, length: int, kind: str, shared: DataFrame | None) -> DataFrame:
    """The different representatives of every text, as rows ``run`` and ``id``.

    Of equal ones in a chunk only that of the smallest id still has to be compared
    with other chunks.  ``others`` says whether the chunk already answers the
    question of the level; such rows are spread by ``part``.
    """
    last = length == window
    wanted = [length] if shared is None else [length // 2, length]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches, 1):
            words = Words(batch.column(1).to_pylist())
            starts, owner = words.starts(window)
            if not len(starts):
                continue
            *before, runs = (values[starts] for values in words.representatives(window, wanted))
            if before:
                alive = np.isin(before[0], batch.column(2).flatten().to_numpy().view(np.uint64))
                runs, owner = runs[alive], owner[alive]
            # The place of a text among all by id; repeated rows of one id have the same.
            ids, place = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_inverse=True)
            order = np.lexsort((place[owner], runs))
            runs, holder = runs[order], place[owner][order]
            new_run = np.concatenate([[True], runs[1:] != runs[:-1]])[: len(runs)]
            different = new_run | np.concatenate([[True], holder[1:] != holder[:-1]])[: len(runs)]
            runs, holder, new_run = runs[different], holder[different], new_run[different]
            group = np.cumsum(new_run) - 1
            others = ~new_run if last else np.bincount(group)[group] > 1 if len(group) else new_run
            part = np.where(new_run, 0, 1 + (runs ^ holder.astype(np.uint64) * np.uint64(0x9E3779B1)) % np.uint64(SPREAD))
            columns = [runs.view(np.int64), part.astype(np.int32), ids[holder], others]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["run", "part", "id", "others"])

    return texts.mapInArrow(describe, f"run long, part int, id {kind}, others boolean")


def _shared_runs(runs: DataFrame, last: bool) -> DataFrame:
    """Per id the runs that another id holds too; at the last level, that a smaller id holds."""
    same = Window.partitionBy("run", "part")
    held = F.col("others") | (F.min("id").over(same) < F.col("id"))
    if not last:
        held |= F.max("id").over(same) > F.col("id")
    return runs.withColumn("held", held).where("held").groupBy("id").agg(F.collect_list("run").alias("runs"))


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut every word inside a passage of ``window`` words that also begins earlier.

    Earlier means in a document with a smaller id, or further up in the same one.
    Words are divided by ASCII white space and compared as they are.  Passages are
    judged on the texts as given, not on what is left of them.

    Returns for every row its id, ``n_words``, ``removed`` (ranges of words, end
    exclusive) and ``remaining`` (the other words, joined by one space).  Null and
    empty texts have no words.  Repeated rows of one id get the same result and do
    not count as earlier for each other.  Rows without an id are compared with
    themselves only.

    Texts are shuffled once: all levels and the last step read the same exchange.
    A run that many documents share leaves each chunk of text as one row to compare.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    named = texts.where("id is not null")
    shared = None
    for length in levels(window):
        candidates = named if shared is None else named.join(shared, "id").select("id", "body", "runs")
        shared = _shared_runs(_runs_of(candidates, window, length, kind, shared), length == window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches, 1):
            words = Words(batch.column(1).to_pylist())
            ranges, remaining = _cut(words, batch.column(2), window)
            columns = [batch.column(0), pa.array(words.counts), pa.array(ranges, spans), pa.array(remaining, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "removed", "remaining"])

    spans = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    schema = f"id {kind}, n_words long, removed array<struct<first: int, last: int>>, remaining string"
    compared = named.join(shared, "id", "left").select("id", "body", "runs")
    unnamed = texts.where("id is null").withColumn("runs", F.lit(None).cast("array<long>"))
    return compared.union(unnamed).mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def _cut(words: Words, held: pa.ListArray, window: int) -> tuple[list[list[dict]], list[bytes]]:
    """Removed ranges and remaining words of each text; ``held`` lists the passages that smaller ids hold."""
    covered = np.zeros(len(words.hashes) + 1, np.int32)
    starts, owner = words.starts(window)
    if len(starts):
        own = mix(words.representatives(window, [window])[0][starts], owner.astype(np.uint64))
        sizes = held.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        known = mix(held.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64))
        order = np.argsort(own, kind="stable")
        again = np.zeros(len(own), bool)
        again[order[1:]] = own[order[1:]] == own[order[:-1]]
        if len(known):
            again |= np.isin(own, known)
        np.add.at(covered, starts[again], 1)
        np.add.at(covered, starts[again] + window, -1)
    gone = np.cumsum(covered[:-1]) > 0
    ranges: list[list[dict]] = []
    remaining = []
    for begin, text in zip(words.begins.tolist(), words.texts, strict=True):
        here = gone[begin : begin + len(text)]
        if not here.any():
            ranges.append([])
            remaining.append(b" ".join(text))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], here, [False]]).astype(np.int8))).reshape(-1, 2)
        ranges.append([{"first": first, "last": last} for first, last in edges.tolist()])
        remaining.append(b" ".join(word for word, cut in zip(text, here.tolist(), strict=True) if not cut))
    return ranges, remaining
