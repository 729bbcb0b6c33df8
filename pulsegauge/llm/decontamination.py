"""Passages of evaluation sets in documents, found by Wu-Manber search over words.

Texts are compared as sequences of words.  Every run of ``window`` words of an
evaluation item is a phrase to find; an item with fewer words is one phrase.
The search looks at a pair of words at the place where a phrase would need it: a
shift table tells how far to move on, which skips most positions, and pairs that
end a phrase's compared part lead to a bucket of phrases.  Each phrase of the
bucket is then compared word by word.  Many stretches of text advance at once,
as one NumPy step.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegauge.llm.arrow import add_columns
from pulsegauge.session import new_run_dir

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Evaluation words searched for in one pass over the documents; more items take more passes.
WORDS_PER_PASS = 500_000
# Words of text between the starting points of a search step.
STRETCH = 128
# The text of a document between passes.
BODY = "_searched_text"
# Phrase comparisons held in memory at once.
COMPARISONS = 1_000_000


def words_of(text: str | None) -> list[bytes]:
    """Words of a text, with A-Z in lower case; null has none."""
    return WORD.findall(text.encode("utf-8", "replace").lower()) if text else []


class ShiftTable:
    """Wu-Manber search for phrases of word numbers, at least ``reach`` words each."""

    def __init__(self, phrases: list[tuple[int, ...]], numbers: list[int]):
        self.reach = reach = min(map(len, phrases))
        self.bits = max(12, min(22, (8 * len(phrases) * reach).bit_length()))
        longest = max(map(len, phrases))
        words = np.zeros((len(phrases), longest), np.int32)
        for i, phrase in enumerate(phrases):
            words[i, : len(phrase)] = phrase
        self.shift = np.full(1 << self.bits, max(1, reach - 1), np.int16)
        for end in range(min(1, reach - 1), reach):
            np.minimum.at(self.shift, self._key(words[:, max(0, end - 1)], words[:, end]), reach - 1 - end)
        key = self._key(words[:, max(0, reach - 2)], words[:, reach - 1])
        order = np.argsort(key, kind="stable")
        self.words, self.numbers = words[order], np.array(numbers, np.int32)[order]
        self.lengths = np.array([len(phrases[i]) for i in order], np.int32)
        self.bucket = np.searchsorted(key[order], np.arange((1 << self.bits) + 1)).astype(np.int32)

    def _key(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """A hash of the pair of words that ends at a position; of one word if phrases are that short."""
        mixed = second.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        if self.reach > 1:
            mixed ^= first.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and indexes of all phrases in ``text``; word 0 stands for any other word."""
        back = self.reach - 1
        at = np.arange(0, len(text), STRETCH) + back
        stop = np.minimum(at + STRETCH, len(text))
        found = []
        while len(at := at[inside := at < stop]):
            stop = stop[inside]
            move = self.shift[self._key(text[np.maximum(at - 1, 0)], text[at])]
            found.append(at[move == 0] - back)
            at = at + np.maximum(move, 1)
        return self._compare(text, np.concatenate(found) if found else np.zeros(0, np.int64))

    def _compare(self, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        end = starts + self.reach - 1
        key = self._key(text[np.maximum(end - 1, 0)], text[end])
        first, sizes = self.bucket[key], self.bucket[key + 1] - self.bucket[key]
        total = np.cumsum(sizes, dtype=np.int64)
        text = np.concatenate([text, np.zeros(self.words.shape[1], text.dtype)])
        matched = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        begin = 0
        while begin < len(starts):
            done = total[begin - 1] if begin else 0
            stop = max(begin + 1, int(np.searchsorted(total, done + COMPARISONS, "right")))
            size = sizes[begin:stop]
            offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            place, phrase = np.repeat(starts[begin:stop], size), np.repeat(first[begin:stop], size) + offset
            for word in range(self.words.shape[1]):
                wanted = self.words[phrase, word]
                same = (wanted == 0) | (text[place + word] == wanted)
                place, phrase = place[same], phrase[same]
            matched.append((place, phrase))
            begin = stop
        return np.concatenate([m[0] for m in matched]), np.concatenate([m[1] for m in matched])


class PhraseSearch:
    """The phrases of some evaluation items, ready to be found in documents."""

    def __init__(self, items: Sequence[tuple[str | None, list[bytes]]], window: int):
        self.words: dict[bytes, int] = {}
        phrases: dict[tuple[int, ...], int] = {}
        self.items: list[set[str]] = []
        for item, words in items:
            known = [self.words.setdefault(word, len(self.words) + 1) for word in words]
            for start in range(max(1, len(known) - window + 1) if known else 0):
                number = phrases.setdefault(tuple(known[start : start + window]), len(phrases))
                if number == len(self.items):
                    self.items.append(set())
                if item is not None:
                    self.items[number].add(item)
        whole = [(p, n) for p, n in phrases.items() if len(p) == window]
        short = [(p, n) for p, n in phrases.items() if len(p) < window]
        self.tables = [ShiftTable(*map(list, zip(*part, strict=True))) for part in (whole, short) if part]

    def find(self, texts: list[str | None]) -> tuple[list[int], list[list[tuple[int, int]]], list[set[str]]]:
        """For each text its number of words, the ranges of words inside a phrase, and the items found."""
        numbers = self.words.get
        coded, counts = [], []
        for text in texts:
            words = words_of(text)
            counts.append(len(words))
            coded.append(np.fromiter((numbers(word, 0) for word in words), np.int32, len(words)))
            coded.append(np.zeros(1, np.int32))  # no phrase reaches from one text into the next
        begins = np.concatenate([[0], np.cumsum(np.array(counts, np.int64) + 1)])
        text = np.concatenate(coded) if coded else np.zeros(0, np.int32)
        ranges: list[list[tuple[int, int]]] = [[] for _ in texts]
        items: list[set[str]] = [set() for _ in texts]
        edge = np.zeros(len(text) + 1, np.int32)
        for table in self.tables:
            starts, phrases = table.search(text)
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + table.lengths[phrases], -1)
            owner = np.searchsorted(begins, starts, "right") - 1
            for row, phrase in np.unique(np.stack([owner, table.numbers[phrases]], 1), axis=0).tolist():
                items[row] |= self.items[phrase]
        change = np.diff(np.concatenate([[0], np.cumsum(edge) > 0]).astype(np.int8))
        first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        owner = np.searchsorted(begins, first, "right") - 1
        for row, start, end in zip(owner.tolist(), (first - begins[owner]).tolist(), (last - begins[owner]).tolist(), strict=True):
            ranges[row].append((start, end))
        return counts, ranges, items


def _passes(items: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[PhraseSearch]:
    """The evaluation items in groups of at most :data:`WORDS_PER_PASS` words, read one after the other."""
    group: list[tuple[str | None, list[bytes]]] = []
    size = 0
    for item, text in items.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        words = words_of(text)
        if group and size + len(words) > WORDS_PER_PASS:
            yield PhraseSearch(group, window)
            group, size = [], 0
        group.append((item, words))
        size += len(words)
    yield PhraseSearch(group, window)


def _join_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(joined[-1][1], end))
        else:
            joined.append((start, end))
    return joined


def find_benchmark_passages(
    documents: DataFrame,
    items: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Search every whole text for the phrases of all evaluation items.

    Adds ``n_words``, ``hits`` (ranges of words inside a phrase, end exclusive) and
    ``item_ids`` (the items found, as sorted strings) to the columns ``keep``, or to
    all; one row per input row.  Null and empty texts have no words and no hits;
    items without words are never found; the phrases of an item without an id count
    as hits but name no item.

    Items go to the executors in groups of a fixed size.  One group needs no
    shuffle and no written table; with more, each pass adds to the table that
    the one before it wrote to the shared folder.
    """
    spark = documents.sparkSession
    kept = documents.columns if keep is None else keep
    new = "n_words long, hits array<struct<first: int, last: int>>, item_ids array<string>"
    passes = _passes(items, item_col, item_text_col, window)
    first, second = next(passes), next(passes, None)
    body = text_col
    if second is not None:  # later passes search the text again
        body = BODY
        documents, kept = documents.withColumn(BODY, F.col(text_col)), [*kept, BODY]
    found = None
    for search in chain([first], [second] if second is not None else [], passes):
        shared = spark.sparkContext.broadcast(search)

        def step(texts: list, hits: list | None = None, known: list | None = None, shared=shared) -> list:
            counts, ranges, items = shared.value.find(texts)
            if hits is not None and known is not None:
                ranges = [_join_ranges(row + [(r["first"], r["last"]) for r in old]) for row, old in zip(ranges, hits, strict=True)]
                items = [row | set(old) for row, old in zip(items, known, strict=True)]
            return [counts, [[{"first": a, "last": b} for a, b in row] for row in ranges], [sorted(row) for row in items]]

        if found is None:
            found = add_columns(documents, [body], new, step, kept)
        else:
            path = new_run_dir(spark, "benchmark_passages")
            found.write.parquet(path)
            found = add_columns(spark.read.parquet(path), [BODY, "hits", "item_ids"], new, step)
    return found.drop(BODY)
