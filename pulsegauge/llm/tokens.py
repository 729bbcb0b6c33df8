"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every prefix of a byte string exactly one vocabulary token can end its
encoding: the one that stays apart from the last token of the prefix before it.
Storing that token per prefix gives the encoding of the whole string by walking
back from its end, in time linear in its length.  It also makes changes cheap:
appending bytes only adds entries, and after an edit the old entries hold again
as soon as a full token length of them has come out the same.

Texts are first split by a pattern, and each match is encoded on its own, as
the ``tiktoken`` library does; the ids are the same as that library's.
"""

from __future__ import annotations

import base64
import weakref
from array import array
from functools import cached_property
from itertools import chain, pairwise, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from pulsegauge.llm.arrow import map_columns

# Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words and pieces that a worker remembers the encoding of before it forgets those that did not come again.
REMEMBERED = 300_000
# Bytes of a piece up to which many are encoded at once; longer ones are encoded one by one.
SHORT = 32
# Slots for token pairs whose compatibility is known (a power of two).
PAIR_SLOTS = 1 << 20
# Above every rank.
ANY_RANK = 1 << 32


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a vocabulary file with one ``base64 rank`` pair per line."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Vocabulary:
    """A byte-pair vocabulary; workers build its search structures on first use and keep them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = pattern

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern}

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.ranks))

    @cached_property
    def halves(self) -> dict[int, tuple[int, int]]:
        """The two tokens whose merge makes each longer token."""
        self.__dict__["halves"] = halves = {}  # apart() below reads the entries of lower ranks
        for token, rank in sorted(self.ranks.items(), key=lambda item: item[1]):
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is None or right is None or max(left, right) >= rank:
                    continue
                if self.apart(left, right, rank):
                    halves[rank] = (left, right)
                    break
        return halves

    def apart(self, left: int, right: int, below: int) -> bool:
        """Whether no merge of a rank under ``below`` crosses the border between two adjacent tokens.

        Merges are undone from the latest to the earliest.  A pair across the
        border that would have merged before the merge just undone means that
        the two tokens cannot stand side by side.  Of equal ranks the leftmost
        pair merges first.
        """
        tokens, ranks, halves = self.tokens, self.ranks, self.halves
        while True:
            joined = ranks.get(tokens[left] + tokens[right])
            if joined is not None and joined < below:
                return False
            if right >= left and right in halves:
                below, right = right + 1, halves[right][0]
            elif left in halves:
                below, left = left, halves[left][1]
            elif right in halves:
                below, right = right + 1, halves[right][0]
            else:
                return True

    @cached_property
    def reachable(self) -> dict[bytes, int]:
        """Tokens that an encoding can hold: single bytes and results of merges."""
        return {token: rank for token, rank in self.ranks.items() if len(token) == 1 or rank in self.halves}

    @cached_property
    def matcher(self) -> ahocorasick.Automaton:
        """Finds every token that ends at a position; bytes are searched as Latin-1 characters."""
        found = ahocorasick.Automaton()
        for token, rank in self.reachable.items():
            found.add_word(token.decode("latin-1"), (rank, len(token)))
        found.make_automaton()
        return found

    @cached_property
    def splitter(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    @cached_property
    def encoder(self) -> BatchEncoder:
        return BatchEncoder(self)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        return self.encoder.encode(texts)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that :meth:`encode` was given."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class PrefixTable:
    """The last token of every prefix of a byte string, kept up to date through appends and edits."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last = array("q")
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; existing entries never change."""
        done = len(self.data)
        self.data += more
        self._fill(done, len(self.data))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of ``data[start:stop]``; returns how many entries were computed anew."""
        rest = self.last[stop:]
        self.data = self.data[:start] + new + self.data[stop:]
        self.last = self.last[:start]
        border, reach = start + len(new), self.vocabulary.longest
        self._fill(start, border)
        at = border
        while at < len(self.data):
            step = min(at + reach, len(self.data))
            self._fill(at, step)
            if step - at == reach and self.last[at:step] == rest[at - border : step - border]:
                self.last.extend(rest[step - border :])
                return step - start
            at = step
        return at - start

    def tokens(self) -> list[int]:
        """The encoding of the whole string."""
        found, end, lengths = [], len(self.data), self.vocabulary.tokens
        while end:
            found.append(self.last[end - 1])
            end -= len(lengths[found[-1]])
        return found[::-1]

    def _fill(self, begin: int, end: int) -> None:
        if begin == end:
            return
        last, apart = self.last, self.vocabulary.apart
        last.extend([-1] * (end - begin))
        offset = max(0, begin - self.vocabulary.longest)
        window = self.data[offset:end].decode("latin-1")
        for at, (token, length) in self.vocabulary.matcher.iter(window):
            at += offset
            if at < begin or last[at] >= 0:
                continue
            before = at - length
            if before < 0 or apart(last[before], token, ANY_RANK):
                last[at] = token


class TokenTable:
    """Finds tokens by a hash of their bytes, for whole arrays of byte strings at once."""

    FACTOR = 0x9E3779B97F4A7C15

    def __init__(self, tokens: dict[bytes, int]):
        powers = [pow(self.FACTOR, i, 1 << 64) for i in range(SHORT)]
        self.powers = np.array(powers, np.uint64)
        self.sums = np.zeros(max(tokens.values()) + 1, np.uint64)  # by rank
        hashes = {}
        for token, rank in tokens.items():
            if len(token) <= SHORT:
                total = sum((byte + 1) * power for byte, power in zip(reversed(token), powers)) % (1 << 64)
                self.sums[rank] = total
                hashes[total * self.FACTOR % (1 << 64)] = rank
        self.bits = (4 * len(hashes)).bit_length()
        self.hashes = np.zeros((1 << self.bits) + 64, np.uint64)
        self.ranks = np.full(len(self.hashes), -1, np.int64)
        self.most_steps = 1
        for value, rank in hashes.items():
            at = value >> (64 - self.bits)
            step = 0
            while self.ranks[at + step] >= 0:
                step += 1
            self.hashes[at + step], self.ranks[at + step] = value, rank
            self.most_steps = max(self.most_steps, step + 1)

    def find(self, sums: np.ndarray) -> np.ndarray:
        """Ranks for sums of ``(byte + 1) * power``, -1 where no token has them."""
        hashes = sums * np.uint64(self.FACTOR)
        at = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        found = np.where(self.hashes[at] == hashes, self.ranks[at], -1)
        for step in range(1, self.most_steps):
            left = np.flatnonzero((found < 0) & (self.ranks[at + step - 1] >= 0))
            if not len(left):
                break
            place = at[left] + step
            found[left] = np.where(self.hashes[place] == hashes[left], self.ranks[place], -1)
        return found


class BatchEncoder:
    """Encodes many texts at once and remembers the encodings of their words.

    All remembered token ids lie in one array.  Each piece, and each word with the
    space before it, has a number; ``ids[starts[n] : starts[n + 1]]`` belong to
    number ``n``, and number 0 has none.
    """

    def __init__(self, vocabulary: Vocabulary):
        # The vocabulary holds its encoder.  Without a way back, both go as soon as a worker drops the vocabulary.
        self.vocabulary = weakref.proxy(vocabulary)
        self.table = TokenTable(vocabulary.ranks)
        size = max(vocabulary.tokens) + 1
        self.lengths = np.zeros(size, np.int64)
        for rank, token in vocabulary.tokens.items():
            self.lengths[rank] = len(token)
        self.reachable = np.zeros(size + 1, bool)  # the last entry stands for "no token", -1
        self.reachable[list(vocabulary.reachable.values())] = True
        self.halves = np.full((2, size), -1, np.int64)
        for rank, pair in vocabulary.halves.items():
            self.halves[:, rank] = pair
        self.pairs = np.full(PAIR_SLOTS, np.iinfo(np.uint64).max, np.uint64)
        self.answers = np.zeros(PAIR_SLOTS, bool)
        self._start_over()

    def _start_over(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, "<u4")
        self.starts = np.zeros(2, np.int64)
        self.again = np.zeros(1, bool)  # by number: looked up since it was remembered

    def _forget(self) -> None:
        """Keep only what was looked up again since the last time."""
        kept = {text: number for text, number in self.known.items() if self.again[number]}
        ids, ends = self._look_up(np.fromiter(kept.values(), np.int64, len(kept)))
        self._start_over()
        if len(ids) <= 4 * REMEMBERED:
            self._remember(list(kept), ids, ends)

    def encode(self, texts: list[str]) -> list[bytes]:
        """With :data:`SPLIT_PATTERN`, a space before anything but white space always starts a new piece.

        So the stretches between spaces are looked up whole, each different one
        once.  Texts with a space before white space or at their end, and other
        patterns, are split by the pattern alone.
        """
        if not texts:
            return []
        if len(self.starts) > REMEMBERED or len(self.ids) > 8 * REMEMBERED:
            self._forget()
        if self.vocabulary.pattern != SPLIT_PATTERN:
            return self._encode_whole(texts)
        data = pa.array([text.encode("utf-8", "replace") for text in texts], pa.large_binary()).cast(pa.large_string())
        split = pc.split_pattern(data, " ")
        words = split.flatten().dictionary_encode()
        borders, places = split.offsets.to_numpy(), words.indices.to_numpy()
        heads = borders[:-1]  # the first word of a text has no space before it
        later = np.ones(len(places), bool)
        later[heads] = False
        used = np.zeros(len(words.dictionary), bool)
        used[places[later]] = True
        bare = pc.binary_length(pc.utf8_ltrim_whitespace(words.dictionary)).to_numpy()
        used &= (bare > 0) & (bare == pc.binary_length(words.dictionary).to_numpy())
        numbers = np.zeros(len(used), np.int64)
        text = lambda value: pa.scalar(value, pa.large_string())
        spaced = pc.binary_join_element_wise(text(" "), words.dictionary.filter(pa.array(used)), text(""))
        numbers[used] = self._number_words(spaced.to_numpy(zero_copy_only=False).tolist())
        numbers = numbers[places]
        loose = np.unique(np.searchsorted(borders, np.flatnonzero(later & (numbers == 0)), "right") - 1).tolist()
        numbers[heads] = 0
        for number in loose:
            numbers[borders[number] : borders[number + 1]] = 0
        first = words.dictionary.take(words.indices.take(pa.array(heads))).to_pylist()
        for number in loose:
            first[number] = texts[number]
        return [a + b for a, b in zip(self._encode_whole(first), self._join(numbers, borders), strict=True)]

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        """Split texts by the pattern and encode their pieces."""
        rows = [self.vocabulary.splitter.findall(text) for text in texts]
        return self._join(self._number_pieces(list(chain.from_iterable(rows))), np.cumsum([0, *map(len, rows)]))

    def _look_up(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all numbers, one after the other, and where each one's end."""
        begins = self.starts[numbers]
        sizes = self.starts[numbers + 1] - begins
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], ends

    def _join(self, numbers: np.ndarray, borders: np.ndarray) -> list[bytes]:
        """The token ids of the numbers between each two borders."""
        ids, ends = self._look_up(numbers)
        data, cuts = ids.tobytes(), (4 * np.append(0, ends)[borders]).tolist()
        return [data[begin:end] for begin, end in pairwise(cuts)]

    def _remember(self, texts: list[str], ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Keep the token ids of new texts; returns their numbers."""
        numbers = np.arange(len(self.starts) - 1, len(self.starts) - 1 + len(texts))
        self.known.update(zip(texts, numbers.tolist(), strict=True))
        self.starts = np.append(self.starts, len(self.ids) + ends)
        self.ids = np.append(self.ids, ids)
        self.again = np.append(self.again, np.zeros(len(texts), bool))
        return numbers

    def _recall(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of texts, -1 for new ones, and the places of these."""
        numbers = np.fromiter(map(self.known.get, texts, repeat(-1)), np.int64, len(texts))
        new = numbers < 0
        self.again[numbers[~new]] = True
        return numbers, np.flatnonzero(new)

    def _number_words(self, words: list[str]) -> np.ndarray:
        """Numbers of different words with a space before them, none of them empty or beginning with white space."""
        numbers, new = self._recall(words)
        if len(new):
            # A space always starts a piece here too, so all words can be split in one go.
            texts = [words[i] for i in new.tolist()]
            pieces = self.vocabulary.splitter.findall("".join(texts))
            found = self._number_pieces(pieces)
            firsts = np.flatnonzero([piece[0] == " " for piece in pieces])
            lasts = np.append(firsts[1:], len(pieces)) - 1
            numbers[new] = found[firsts]
            several = np.flatnonzero(lasts > firsts)
            if len(several):
                sizes = lasts[several] - firsts[several] + 1
                ends = np.cumsum(sizes)
                ids, cuts = self._look_up(found[np.repeat(lasts[several] + 1 - ends, sizes) + np.arange(ends[-1])])
                numbers[new[several]] = self._remember([texts[i] for i in several.tolist()], ids, cuts[ends - 1])
        return numbers

    def _number_pieces(self, pieces: list[str]) -> np.ndarray:
        numbers, missing = self._recall(pieces)
        if len(missing):
            texts = [pieces[i] for i in missing.tolist()]
            new = list(dict.fromkeys(texts))
            data = [piece.encode("utf-8", "replace") for piece in new]
            sizes = np.fromiter(map(len, data), np.int64, len(data))
            order = np.argsort(-sizes, kind="stable").tolist()
            n_long = int(np.count_nonzero(sizes > SHORT))
            if n_long:
                encoded = [self._encode_long(data[i]) for i in order[:n_long]]
                self._remember([new[i] for i in order[:n_long]], np.concatenate(encoded), np.cumsum([len(e) for e in encoded]))
            if n_long < len(new):
                short = order[n_long:]
                self._remember([new[i] for i in short], *self._encode_short([data[i] for i in short]))
            numbers[missing] = np.fromiter(map(self.known.__getitem__, texts), np.int64, len(texts))
        return numbers

    def _encode_long(self, data: bytes) -> np.ndarray:
        whole = self.vocabulary.ranks.get(data)
        return np.array(PrefixTable(self.vocabulary, data).tokens() if whole is None else [whole], "<u4")

    def _encode_short(self, data: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The steps of :class:`PrefixTable` for many short strings side by side, the longest first.

        Returns all token ids and where those of each string end.
        """
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        longest = int(sizes[0])
        text = np.array(data, f"S{longest}").view(np.uint8).reshape(-1, longest)
        columns = np.ascontiguousarray(text.T).astype(np.uint64) + np.uint64(1)
        last = np.full((longest + 1, len(data)), -1, np.int64)
        for end in range(1, longest + 1):
            active = int(np.searchsorted(-sizes, -end, "right"))  # strings of at least ``end`` bytes
            row, sums, here = np.arange(active), np.zeros(active, np.uint64), last[end]
            for length in range(1, end + 1):
                sums += columns[end - length, row] * self.table.powers[length - 1]
                token = self.table.find(sums)
                found = np.flatnonzero(self.reachable[token])
                if length < end:
                    found = found[self._may_follow(last[end - length, row[found]], token[found])]
                if len(found):
                    here[row[found]] = token[found]
                    left = np.ones(len(row), bool)
                    left[found] = False
                    row, sums = row[left], sums[left]
                    if not len(row):
                        break
        return self._walk_back(last, sizes)

    def _walk_back(self, last: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place, row, steps = sizes.copy(), np.arange(len(sizes)), []
        while len(row):
            token = last[place[row], row]
            steps.append((row, token))
            place[row] -= self.lengths[token]
            row = row[place[row] > 0]
        rows = np.concatenate([s[0] for s in steps[::-1]])
        tokens = np.concatenate([s[1] for s in steps[::-1]])[np.argsort(rows, kind="stable")]
        return tokens.astype("<u4"), np.cumsum(np.bincount(rows, minlength=len(sizes)))

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each token on the right may stand after the one on the left."""
        pair = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slot = ((pair * np.uint64(TokenTable.FACTOR)) >> np.uint64(44)).astype(np.int64) % PAIR_SLOTS
        answer = self.answers[slot]
        new = np.flatnonzero(self.pairs[slot] != pair)
        if len(new):
            answer[new] = self._apart(left[new], right[new])
            self.pairs[slot[new]], self.answers[slot[new]] = pair[new], answer[new]
        return answer

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """:meth:`Vocabulary.apart` for many pairs of short tokens side by side, below any rank."""
        apart, row, below = np.ones(len(left), bool), np.arange(len(left)), np.full(len(left), ANY_RANK)
        while len(row):
            joined = self.table.find(self.table.sums[left] * self.table.powers[self.lengths[right]] + self.table.sums[right])
            merged = (joined >= 0) & (joined < below)
            apart[row[merged]] = False
            of_left, of_right = self.halves[1, left], self.halves[0, right]
            undo_right = (of_right >= 0) & ((right >= left) | (of_left < 0))
            more = ~merged & (undo_right | (of_left >= 0))
            row, below = row[more], np.where(undo_right, right + 1, left)[more]
            left, right = np.where(undo_right, left, of_left)[more], np.where(undo_right, of_right, right)[more]
        return apart


def encode(
    documents: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """Encode every whole text.

    Returns one row per input row, repeated rows included: the id, ``n_tokens``
    and ``token_ids``, the ids as little-endian unsigned 32-bit integers.  A null
    or empty text has no tokens.  The vocabulary is sent to the executors; its
    size does not depend on the data.  With ``decoded``, the bytes that the ids stand for are
    added in the same step, to check a vocabulary.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def step(ids: list, texts: list) -> list:
        encoded = shared.value.encode([text or "" for text in texts])
        columns = [ids, [len(e) // 4 for e in encoded], encoded]
        return [*columns, [shared.value.decode(e) for e in encoded]] if decoded else columns

    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_tokens long, token_ids binary" + ", decoded binary" * decoded
    return map_columns(documents, [id_col, text_col], schema, step)


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes of each row's token ids; null ids give null.

    The columns of ``encoded`` are kept; one already named ``decoded`` is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [name for name in encoded.columns if name != "decoded"]
    at = kept.index(ids_col)

    def step(*columns: list) -> list:
        decode_ids = shared.value.decode
        return [*columns, [None if ids is None else decode_ids(ids) for ids in columns[at]]]

    kinds = ", ".join(f"`{name}` {encoded.schema[name].dataType.simpleString()}" for name in kept)
    return map_columns(encoded, kept, f"{kinds}, decoded binary", step)
