"""Language identification by cross-parsing.

For every language a suffix automaton holds all substrings of a sample of its
text.  A document is cut into phrases, each the longest match in that sample
from where the last one ended.  The closer the document is to the language, the
longer its phrases; the language that needs the fewest, after allowing for the
size of its sample, wins.

Texts are read as lower-case letters with single gaps between words.  They are
parsed in stretches of :data:`STRETCH` symbols, all of them at once and against
all languages, as one NumPy step per symbol.  A phrase that crosses into the next
stretch is then followed until both parses begin a phrase at the same symbol, so
the phrases are those of the undivided text.
"""

from __future__ import annotations

from collections import Counter
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegauge.llm.arrow import add_columns

UNKNOWN = "und"
STRETCH = 256
# Letters with a symbol of their own; all others share SPARE further symbols by their code.
LETTERS, SPARE = 111, 16
WIDTH = 1 + LETTERS + SPARE


def suffix_automaton(symbols: list[int]) -> np.ndarray:
    """Transitions of the automaton that accepts all substrings; state 0 stands for no match, 1 is the start."""
    moves: list[dict[int, int]] = [{}, {}]
    link, length = [0, 0], [0, 0]
    last = 1
    for symbol in symbols:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(1)
        before = last
        while before and symbol not in moves[before]:
            moves[before][symbol] = state
            before = link[before]
        if before:
            target = moves[before][symbol]
            if length[target] == length[before] + 1:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[before] + 1)
                link.append(link[target])
                while before and moves[before].get(symbol) == target:
                    moves[before][symbol] = copy
                    before = link[before]
                link[target] = link[state] = copy
        last = state
    table = np.zeros((len(moves), WIDTH), np.int32)
    for state, row in enumerate(moves):
        table[state, list(row)] = list(row.values())
    return table


class LanguageModel:
    """Suffix automata of sample texts per language."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        common = Counter(c for texts in samples.values() for text in texts for c in text.lower() if c.isalpha())
        self.alphabet = "".join(sorted(common, key=lambda c: (-common[c], c))[:LETTERS])
        tables, self.starts, weights, base = [], [], [], 0
        for language in self.languages:
            symbols = self.symbols(" ".join(samples[language]))
            table = suffix_automaton(symbols.tolist())
            tables.append(np.where(table > 0, table + base, 0))
            self.starts.append(base + 1)
            weights.append(np.log2(len(symbols) + 2))
            base += len(table)
        self.table = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)
        self.weights = np.array(weights)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "codes"}

    @cached_property
    def codes(self) -> np.ndarray:
        """The symbol of every character code; 0 for all that are not letters."""
        codes = np.zeros(0x110000, np.uint8)
        letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
        codes[letters] = 1 + LETTERS + letters % SPARE
        for number, letter in enumerate(self.alphabet):
            codes[ord(letter)] = 1 + number
        return codes

    def symbols(self, text: str) -> np.ndarray:
        """The text as symbols, with one gap for any run of other characters."""
        raw = self.codes[np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")]
        keep = raw > 0
        keep[1:] |= raw[:-1] > 0
        return raw[keep]

    def phrases(self, parts: list[np.ndarray]) -> np.ndarray:
        """Number of phrases of each text in each language."""
        sizes = np.array([len(p) for p in parts])
        text = np.concatenate(parts)
        stretches = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(parts)), stretches)
        place = (np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)) * STRETCH
        start = np.repeat(np.cumsum(sizes) - sizes, stretches) + place
        left = np.minimum(np.repeat(sizes, stretches) - place, STRETCH)
        order = np.argsort(-left, kind="stable")
        running = np.searchsorted(-left[order], -np.arange(STRETCH), "left")  # stretches longer than each offset
        begin = np.array(self.starts) * WIDTH
        state = np.zeros((len(begin), len(owner)), np.int64)
        begins = np.zeros((STRETCH, *state.shape), bool)  # where phrases begin; the longest stretches come first
        for offset in range(STRETCH):
            if not (active := running[offset]):
                break
            symbol = text[start[order[:active]] + offset]
            reached = self.table[state[:, :active] * WIDTH + symbol]
            begins[offset, :, :active] = ended = reached == 0
            state[:, :active] = np.where(ended, self.table[begin[:, None] + symbol], reached)
        column = np.argsort(order)
        language, stretch = (pairs.ravel() for pairs in np.meshgrid(np.arange(len(begin)), np.flatnonzero(place), indexing="ij"))
        while len(stretch):
            now = state[language, column[stretch - 1]]
            for offset in range(STRETCH):
                inside = left[stretch] > offset
                language, stretch, now = language[inside], stretch[inside], now[inside]
                if not len(stretch):
                    break
                symbol, at = text[start[stretch] + offset], (offset, language, column[stretch])
                reached = self.table[now * WIDTH + symbol]
                ended = reached == 0
                apart = ~(ended & begins[at])
                begins[at] = ended
                now = np.where(ended, self.table[begin[language] + symbol], reached)
                language, stretch, now = language[apart], stretch[apart], now[apart]
            # Stretches that end in another state than before change the one after them.
            changed = state[language, column[stretch]] != now
            state[language, column[stretch]] = now
            changed &= np.append(place, 0)[stretch + 1] > 0
            language, stretch = language[changed], stretch[changed] + 1
        count = begins.sum(0, dtype=np.int32)
        return np.stack([np.bincount(owner[order], c, len(parts)) for c in count], 1)

    def identify(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language and a score from 0 to 1 for each text."""
        symbols = [self.symbols(text) if text else np.zeros(0, np.uint8) for text in texts]
        known = [i for i, s in enumerate(symbols) if s.any()]
        languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if known and self.languages:
            cost = self.phrases([symbols[i] for i in known]) * self.weights
            share = (cost / cost.min(1, keepdims=True)) ** -8.0
            best = cost.argmin(1)
            for i, b, s in zip(known, best.tolist(), (share.max(1) / share.sum(1)).tolist(), strict=True):
                languages[i], scores[i] = self.languages[b], s
        return languages, scores


def train_language_model(
    labelled: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    id_col: str = "doc_id",
    texts_per_language: int = 60,
    chars_per_language: int = 30_000,
) -> LanguageModel:
    """Learn every non-null language from a bounded sample of its texts.

    The sample holds whole texts only: of the ``texts_per_language`` rows of a
    language that come first by a hash, those that fit into ``chars_per_language``
    characters together.  Longer texts are used only where a language has no
    other, and then a single one.  Rows without text or language teach nothing,
    and repeated rows count once.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("body"), F.xxhash64(id_col, text_col).alias("place")
    )
    sizes = rows.select("lang", "place", F.length("body").alias("size"))
    first = Window.partitionBy("lang").orderBy(F.col("size") > chars_per_language, "place")
    ranked = sizes.withColumn("n", F.dense_rank().over(first)).where(F.col("n") <= texts_per_language).distinct()
    total: dict[str, int] = {}
    places = []
    for lang, place, size, _ in sorted(ranked.collect(), key=lambda row: (row["lang"], row["n"])):
        if lang not in total or total[lang] + size <= chars_per_language:
            total[lang] = total.get(lang, 0) + size
            places.append(place)
    samples: dict[str, list[str]] = {}
    chosen = rows.where(F.col("place").isin(places)).groupBy("lang", "place").agg(F.min("body").alias("body"))
    for lang, _, body in sorted(chosen.collect()):
        samples.setdefault(lang, []).append(body)
    return LanguageModel(samples)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` for every whole text, one row per input row.

    ``keep`` names the columns to return beside them; all, if not given.  Null
    texts, and texts without any letter, get ``und`` and score 0.  Between
    languages that need equally many phrases the first by name wins.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def step(texts: list) -> list:
        return list(shared.value.identify(texts))

    return add_columns(documents, [text_col], "lang_pred string, score double", step, keep)


def is_held_out(id_column: Column) -> Column:
    """A fixed third of all rows, by a hash of their id, that models never learn from."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % 3 == 1
