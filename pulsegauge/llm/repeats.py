"""Byte strings that earlier documents hold too, found with suffix arrays.

A string of :data:`LENGTH` bytes is a repeat if it also starts in a document with
a smaller id.  All strings with the same content have to meet in one place:

1. Each of them is dealt by the smallest hash among its 8-byte pieces.  Strings
   that follow each other mostly agree in it, so they travel together as one
   fragment, which is a third of the size of the strings one by one.  Of equal
   fragments in one task, only those of the smallest document travel.  Where a
   piece is so common that its fragments would fill a bucket, its strings are
   dealt by the 29 bytes around it, and if these are common too, one by one.
2. A suffix array over the different fragments of a bucket brings equal strings
   side by side.  Common prefixes of neighbours tell where a group of them ends,
   and the smallest document of the group decides for all others.
3. The ranges found go back to their documents, which are cut there.

Buckets have a fixed size, so their number grows with the data.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegauge.llm.suffixes import common_prefix_reaches, packed, suffix_array

LENGTH = 50
PIECES = LENGTH - 7  # 8-byte pieces in a string
# Text that fills a bucket on average, and text whose ranges and documents meet in one task.
BUCKET_BYTES = 1_500_000
TARGET_BYTES = 16_000_000
# Text that a task turns into fragments at once, and before it sends them off.
CHUNK_BYTES, SEND_BYTES = 1_000_000, 14_000_000

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _mix(value: np.ndarray) -> np.ndarray:
    value = (value ^ value >> np.uint64(31)) * _ODD[0]
    return (value ^ value >> np.uint64(29)) * _ODD[1]


def _surroundings(words: np.ndarray, begin: np.ndarray, offsets: tuple[int, ...] = (0, 8, 16, 21)) -> np.ndarray:
    """A hash of the 29 bytes from every place on, or of as many as the offsets of 8-byte words cover."""
    value = np.zeros(len(begin), np.uint64)
    for offset in offsets:
        value = _mix(value ^ words[begin + offset])
    return value


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is one of a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


_NONE = np.zeros(0, np.uint64)


def fragments(text: np.ndarray, ends: np.ndarray, crowded: np.ndarray = _NONE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and key of the fragments of joined documents that end at ``ends``.

    Equal strings have equal keys: the smallest hash of their pieces, or if
    ``crowded`` (sorted) holds that, a hash of the 29 bytes around the first such
    piece, or if it holds that as well, a hash of the string.
    """
    if len(text) < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (_NONE,)
    words = packed(text)
    hashes = keys = _mix(words[: len(text) - 7])
    for step in (1, 2, 4, 8, 16, PIECES - 32):  # the smallest of 2, 4, 8, 16, 32 and all pieces
        keys = np.minimum(keys[:-step], keys[step:])
    at = np.arange(len(keys))
    inside = at + LENGTH <= ends[np.searchsorted(ends, at, "right")]
    if len(crowded):
        runs = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        common = np.repeat(_among(keys[runs], crowded), np.diff(np.append(runs, len(keys))))
        common = np.flatnonzero(common & inside)
        pieces = np.lib.stride_tricks.sliding_window_view(hashes, PIECES)
        for first in range(0, len(common), 1 << 15):
            strings = common[first : first + (1 << 15)]
            place = pieces[strings].argmin(1)
            keys[strings] = _surroundings(words, strings + np.where(place > 21, place - 21, place))
        common = common[_among(keys[common], crowded)]
        keys[common] = _surroundings(words, common, _STRING)
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(new & inside)
    last = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    return starts, last + LENGTH, keys[starts]


# Words that cover a whole string.
_STRING = (*range(0, LENGTH - 7, 8), LENGTH - 8)


def crowded_keys(texts: list[bytes], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys whose different fragments in these texts hold ``least`` bytes or more, and how many.

    First come those of single pieces, then those of the surroundings of such pieces.
    """
    found, crowded = [], _NONE
    for _ in range(2):
        columns, base = [], 0
        for _, part in _sized(((None, text) for text in texts)):
            text, ends = np.frombuffer(b"".join(part), np.uint8), np.cumsum([len(t) for t in part])
            starts, stops, keys = fragments(text, ends, crowded)
            words = packed(text)
            same = _surroundings(words, starts, _STRING) ^ _mix(_surroundings(words, stops - LENGTH, _STRING) ^ (stops - starts).astype(np.uint64))
            columns.append((starts + base, stops + base, keys, same))
            base += len(text)
        if not columns:
            break
        starts, stops, keys, same = (np.concatenate(c) for c in zip(*columns, strict=True))
        different = np.unique(same, return_index=True)[1]
        starts, stops, keys = starts[different], stops[different], keys[different]
        names, kind = np.unique(keys, return_inverse=True)
        size = np.bincount(kind, stops - starts, len(names))
        crowded = names[size >= least]
        found.append((crowded, size[size >= least].astype(np.int64)))
        data, chosen = b"".join(texts), _among(keys, crowded)
        texts = [data[a:b] for a, b in zip(starts[chosen].tolist(), stops[chosen].tolist(), strict=True)]
    keys, size = zip(*found, strict=True) if found else ([_NONE], [np.zeros(0, np.int64)])
    return np.concatenate(keys), np.concatenate(size)


def _compress(data: bytes, level: int) -> bytes:
    body = pa.Codec("zstd", compression_level=level).compress(data, asbytes=True)
    return struct.pack("<II", len(data), len(body)) + body


def _pack(columns: list[np.ndarray], text: bytes) -> bytes:
    """Integer columns as differences, and text, each compressed on its own, which suits them best."""
    changes = [np.diff(column, prepend=column.dtype.type(0)).tobytes() for column in columns]
    return b"".join([*(_compress(change, 1) for change in changes), _compress(text, 6)])


def _unpack(data: bytes, kinds: tuple[type, ...]) -> tuple[list[np.ndarray], bytes]:
    parts, at = [], 0
    while at < len(data):
        size, packed_size = struct.unpack_from("<II", data, at)
        body = memoryview(data)[at + 8 : at + 8 + packed_size]
        parts.append(pa.decompress(body, size, codec="zstd", asbytes=True))
        at += 8 + packed_size
    columns = [np.cumsum(np.frombuffer(part, kind), dtype=kind) for part, kind in zip(parts, kinds)]
    return columns, parts[-1]


# Document, stamp of its text, start and length of a fragment or range.
_KINDS = (np.int64, np.uint16, np.uint32, np.uint32)


def stamp(data: bytes) -> int:
    """Tells texts apart that share an id."""
    return zlib.crc32(data) & 0xFFFF


class _Sender:
    """Collects the fragments of a task and packs them by bucket."""

    def __init__(self, buckets: int, crowded: np.ndarray):
        self.buckets, self.crowded = buckets, crowded
        self.clear()

    def clear(self) -> None:
        self.columns: list[list[np.ndarray]] = []
        self.texts: list[bytes] = []
        self.size = 0

    def add(self, ids: list[int], texts: list[bytes]) -> None:
        data = b"".join(texts)
        ends = np.cumsum([len(t) for t in texts])
        starts, stops, keys = fragments(np.frombuffer(data, np.uint8), ends, self.crowded)
        owner = np.searchsorted(ends, starts, "right")
        bucket = (_mix(keys ^ _ODD[2]) >> np.uint64(1)).astype(np.int64) % self.buckets
        begin = np.concatenate([[0], ends])[owner]
        stamps = np.array([stamp(t) for t in texts], np.uint16)[owner]
        self.columns.append([bucket, np.array(ids, np.int64)[owner], stamps, (starts - begin).astype(np.uint32)])
        self.texts += [data[a:b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
        self.size += len(data)

    def send(self) -> Iterator[tuple[int, bytes | None, bytes | None]]:
        """``(bucket, fragments, ranges)``; ranges are those that equal fragments in this task settle."""
        if not self.texts:
            return
        bucket, doc, mark, start = (np.concatenate(c) for c in zip(*self.columns, strict=True))
        first: dict[bytes, int] = {}
        docs = doc.tolist()
        for text, owner in zip(self.texts, docs, strict=True):
            if owner < first.get(text, 1 << 63):
                first[text] = owner
        settled = np.fromiter((first[t] < d for t, d in zip(self.texts, docs, strict=True)), bool, len(docs))
        size = np.fromiter(map(len, self.texts), np.uint32, len(docs))
        # Within a bucket in the order of documents, whose differences are small.
        order = np.lexsort((start, doc, bucket))
        bounds = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            rows = order[begin:end]
            done, rest = rows[settled[rows]], rows[~settled[rows]]
            yield (
                int(bucket[rows[0]]),
                _pack([c[rest] for c in (doc, mark, start, size)], b"".join([self.texts[i] for i in rest.tolist()])) if len(rest) else None,
                _pack([c[done] for c in (doc, mark, start, size)], b"") if len(done) else None,
            )
        self.clear()


def repeated_ranges(doc: np.ndarray, size: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeats in the fragments of one bucket: the fragment's number, and start and end in it."""
    data = np.frombuffer(text, np.uint8)
    ends = np.cumsum(size, dtype=np.int64)
    starts = ends - size
    number: dict[bytes, int] = {}
    kind = np.fromiter(
        (number.setdefault(text[a:b], len(number)) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)), np.int64, len(size)
    )
    least = np.full(len(number), np.iinfo(np.int64).max)
    np.minimum.at(least, kind, doc)
    most = np.full(len(number), np.iinfo(np.int64).min)
    np.maximum.at(most, kind, doc)
    different = list(number)
    chosen = np.flatnonzero(_may_repeat(different, least, most))
    if not len(chosen):
        return (np.zeros(0, np.int64),) * 3
    # The suffix array over the different fragments that may hold a repeat.
    string = np.frombuffer(b"".join([different[i] for i in chosen.tolist()]), np.uint8)
    lengths = np.fromiter((len(different[i]) for i in chosen.tolist()), np.int64, len(chosen))
    words = packed(string)
    borders = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(chosen)), lengths)
    whole = np.arange(len(string)) + LENGTH <= borders[owner]
    order = suffix_array(string, words)
    order = order[whole[order]]
    groups = np.flatnonzero(~common_prefix_reaches(order, words, LENGTH))
    smallest = np.minimum.reduceat(least[chosen][owner[order]], groups)
    source = np.full(len(string), np.iinfo(np.int64).max)
    source[order] = np.repeat(smallest, np.diff(np.append(groups, len(order))))
    # Every fragment asks for each of its strings whether an earlier document has it.
    position = np.full(len(number), -1)
    position[chosen] = np.arange(len(chosen))
    asking = np.flatnonzero((position[kind] >= 0))
    base = (borders - lengths)[position[kind[asking]]]
    earliest = np.minimum.reduceat(source, borders - lengths)[position[kind[asking]]]
    asking, base = asking[earliest < doc[asking]], base[earliest < doc[asking]]
    strings = size[asking].astype(np.int64) - LENGTH + 1
    row = np.repeat(np.arange(len(asking)), strings)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    hit = source[base[row] + offset] < doc[asking][row]
    row, offset = row[hit], offset[hit]
    new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(offset, prepend=-2) != 1))
    last = np.append(new[1:], len(row)) - 1 if len(row) else new
    return asking[row[new]], offset[new], offset[last] + LENGTH


def _may_repeat(texts: list[bytes], least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Fragments that could share a string with another document.

    A shared string holds the piece with the smallest hash, and at least 21 bytes
    before or after it.  So a fragment is left out if no other document has the
    same 29 bytes on either side of any place where the piece occurs in it.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes) - sizes
    words = packed(np.frombuffer(b"".join(texts), np.uint8))
    hashes = _mix(words[: sizes.sum()])
    hashes[(np.repeat(starts + sizes, sizes) - np.arange(len(hashes))) < 8] = np.iinfo(np.uint64).max
    smallest = np.minimum.reduceat(hashes, starts)
    holds = np.flatnonzero(hashes == np.repeat(smallest, sizes))
    owner = np.searchsorted(starts, holds, "right") - 1
    possible = most > least
    for begin in (holds, holds - 21):
        fits = (begin >= starts[owner]) & (begin + 29 <= (starts + sizes)[owner])
        if not fits.any():
            continue
        value = _surroundings(words, begin[fits])
        order = np.argsort(value, kind="stable")
        value, text = value[order], owner[fits][order]
        groups = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
        shared = np.minimum.reduceat(least[text], groups) < np.maximum.reduceat(most[text], groups)
        possible[text[np.repeat(shared, np.diff(np.append(groups, len(text))))]] = True
    return possible


def _crowded_in_all(rows: DataFrame, total: int) -> np.ndarray:
    """Sorted keys whose fragments would fill a bucket.

    A task reports what has its share of half a bucket there, and at least a few
    fragments; so a key with a whole bucket is known by half of it.
    """
    bucket_bytes = BUCKET_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _sized(_pairs(batches), SEND_BYTES):
            share = sum(map(len, texts)) / total
            keys, size = crowded_keys(texts, max(bucket_bytes / 2 * share, 8 * LENGTH))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(size)], ["key", "size"])

    counted = rows.mapInArrow(count, "key long, size long").groupBy("key").agg(F.sum("size").alias("size"))
    found = counted.where(F.col("size") >= bucket_bytes / 2).select("key").collect()
    return np.sort(np.array([key for key, in found], np.int64).view(np.uint64))


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that a repeat covers; returns the id, ``removed`` ranges and the ``remaining`` bytes.

    One row per input row.  Ids must be integers.  Repeats are judged on the whole
    input, not on what other cuts leave, and never reach from one document into
    the next.  A null text counts as empty.  A row without an id is neither cut
    nor a reason to cut others.  Rows with the same id do not cut each other.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("data"))
    total = rows.agg(F.sum(F.length("data"))).first()[0] or 0
    buckets, targets = max(1, total // BUCKET_BYTES), max(1, total // TARGET_BYTES)
    crowded = _crowded_in_all(rows.where("id is not null"), total) if buckets > 1 else _NONE

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = _Sender(buckets, crowded)
        for ids, texts in _sized(_pairs(batches)):
            sender.add(ids, texts)
            if sender.size >= SEND_BYTES:
                yield from _rows(sender.send(), ["bucket", "fragments", "ranges"])
        yield from _rows(sender.send(), ["bucket", "fragments", "ranges"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[np.ndarray]] = []
        for parts in _buckets(batches, found):
            columns = [np.concatenate(c) for c in zip(*(p[0] for p in parts), strict=True)]
            doc, mark, start, size = columns
            row, begin, end = repeated_ranges(doc, size, b"".join(p[1] for p in parts))
            found.append([doc[row], mark[row], (start[row] + begin).astype(np.uint32), (end - begin).astype(np.uint32)])
        yield from _rows(_by_target(found, targets), ["target", "ranges"])

    sent = rows.where("id is not null").mapInArrow(send, "bucket long, fragments binary, ranges binary")
    ranges = sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(judge, "target long, ranges binary")
    target = F.pmod(F.coalesce("id", F.lit(0)), F.lit(targets))
    together = ranges.select("target", "ranges", F.lit(None).cast("long").alias("id"), F.lit(None).cast("binary").alias("data")).union(
        rows.select(target.alias("target"), F.lit(None).cast("binary"), "id", "data")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, known = None, {}
        for batch in batches:
            out = []
            for goal, packed_ranges, row_id, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if goal != current:
                    current, known = goal, defaultdict(list)
                if packed_ranges is not None:
                    doc, mark, start, size = (c.tolist() for c in _unpack(packed_ranges, _KINDS)[0])
                    for d, m, s, n in zip(doc, mark, start, size, strict=True):
                        known[d, m].append((s, s + n))
                else:
                    out.append((row_id, *_without(data, known.get((row_id, stamp(data)), []))))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out, strict=True), (pa.int64(), _SPANS, pa.binary()), strict=True)],
                    ["id", "removed", "remaining"],
                )

    # Ranges stand before the documents they belong to.
    dealt = together.repartition("target").sortWithinPartitions("target", F.col("ranges").isNull())
    schema = "id long, removed array<struct<first: int, last: int>>, remaining binary"
    return dealt.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def _without(data: bytes, ranges: list[tuple[int, int]]) -> tuple[list[dict[str, int]], bytes]:
    """Joined ranges, end exclusive, and the bytes outside of them."""
    spans: list[dict[str, int]] = []
    for start, end in sorted(ranges):
        if spans and start <= spans[-1]["last"]:
            spans[-1]["last"] = max(spans[-1]["last"], end)
        else:
            spans.append({"first": start, "last": end})
    edges = [0, *(edge for span in spans for edge in (span["first"], span["last"])), len(data)]
    return spans, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _rows(rows: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), *[pa.binary()] * (len(names) - 1)]
    made = list(rows)
    if made:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*made, strict=True), kinds, strict=True)], names)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    for batch in batches:
        yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)


def _sized(pairs: Iterator[tuple[int | None, bytes]], most: int | None = None) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Ids and texts, about ``most`` bytes at a time, or :data:`CHUNK_BYTES`."""
    ids, texts, size = [], [], 0
    for row_id, data in pairs:
        ids.append(row_id)
        texts.append(data)
        size += len(data)
        if size >= (most or CHUNK_BYTES):
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _buckets(batches: Iterator[pa.RecordBatch], found: list) -> Iterator[list[tuple[list[np.ndarray], bytes]]]:
    """Unpacked fragments of one bucket after the other; ranges that are already settled go to ``found``."""
    current, parts = None, []
    for batch in batches:
        for bucket, data, ranges in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if bucket != current and parts:
                yield parts
                parts = []
            current = bucket
            if data is not None:
                parts.append(_unpack(data, _KINDS))
            if ranges is not None:
                found.append(_unpack(ranges, _KINDS)[0])
    if parts:
        yield parts


def _by_target(found: list[list[np.ndarray]], targets: int) -> Iterator[tuple[int, bytes]]:
    """All ranges of a task, packed by the place where their documents will be."""
    if not found:
        return
    doc, mark, start, size = (np.concatenate(c) for c in zip(*found, strict=True))
    target = doc % targets
    order = np.lexsort((start, doc, target))
    bounds = np.flatnonzero(np.diff(target[order], prepend=-1, append=-1))
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        rows = order[begin:end]
        yield int(target[rows[0]]), _pack([c[rows] for c in (doc, mark, start, size)], b"")
