"""Quality scores from a factorisation machine.

A document's features are its hashed words, a few statistics of its structure,
and metadata.  Beside a weight per feature, the machine learns a short vector per
feature; the product of two vectors weighs the pair.  The sum over all pairs
equals half of (square of the sum minus sum of the squares), so a score takes
time in proportion to the number of features.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegauge.llm.arrow import map_columns

WORD_BITS = 15
STATISTICS = 14
FEATURES = (1 << WORD_BITS) + STATISTICS
RANK = 8
# Words whose hash a worker remembers.
REMEMBERED_WORDS = 500_000

# Byte kinds for the statistics: letters, digits, white space and other characters of ASCII.
_KINDS = bytes(
    ord("u") if 65 <= b <= 90 else ord("l") if 97 <= b <= 122 else ord("d") if 48 <= b <= 57
    else ord("s") if b in b" \t\n\r\v\f" else ord("x") if b >= 128 else ord("p")
    for b in range(256)
)


class WordHashes(dict):
    """Hash of a word, for words seen so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        number = self[word] = zlib.crc32(word) & ((1 << WORD_BITS) - 1)
        return number


_hashes = WordHashes()


def features(text: str | None, size: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted feature numbers and their values; ``size`` is the recorded length, if any."""
    data = (text or "").encode("utf-8", "replace")
    words = data.lower().split()
    number, count = np.unique(np.fromiter(map(_hashes.__getitem__, words), np.int32, len(words)), return_counts=True)
    kinds = data.translate(_KINDS)
    total, letters = max(len(data), 1), kinds.count(b"u") + kinds.count(b"l")
    lines = data.split(b"\n")
    statistics = np.array(
        [
            np.log1p(len(data)) / 12,
            kinds.count(b"u") / max(letters, 1),
            kinds.count(b"d") / total,
            kinds.count(b"s") / total,
            kinds.count(b"p") / total,
            kinds.count(b"x") / total,
            kinds.count(b"pp") / max(len(words), 1),
            min(len(data) / max(len(words), 1), 50) / 10,
            len(number) / max(len(words), 1),
            len(set(lines)) / len(lines),
            min(len(data) / len(lines), 2000) / 500,
            float(not words),
            np.log1p(max(size or 0, 0)) / 12,
            float(size is None),
        ],
        np.float32,
    )
    values = count / np.sqrt(np.sum(count.astype(np.float64) ** 2)) if len(count) else count
    return (
        np.concatenate([number, (1 << WORD_BITS) + np.arange(STATISTICS, dtype=np.int32)]).astype(np.int32),
        np.concatenate([values, statistics]).astype(np.float32),
    )


class FactorisationMachine:
    """A second-order factorisation machine for two classes."""

    def __init__(self, seed: int = 7):
        self.bias = 0.0
        self.weights = np.zeros(FEATURES, np.float32)
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (FEATURES, RANK)).astype(np.float32)

    def margin(self, number: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sum that the logistic function turns into a score, and each row's sum of vectors."""
        scaled = self.vectors[number] * value[:, None]
        total = np.add.reduceat(scaled, starts, axis=0)
        pairs = 0.5 * (total**2 - np.add.reduceat(scaled**2, starts, axis=0)).sum(1)
        return self.bias + np.add.reduceat(self.weights[number] * value, starts) + pairs, total

    def score(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        if not rows:
            return np.zeros(0)
        starts = np.cumsum([0, *(len(r[0]) for r in rows)])[:-1]
        margin, _ = self.margin(np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows]), starts)
        return 1 / (1 + np.exp(-np.clip(margin.astype(np.float64), -30, 30)))

    def fit(
        self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 5, batch: int = 64, seed: int = 7
    ) -> FactorisationMachine:
        """Small-batch gradient steps with a step size per feature; both labels weigh the same in total."""
        if not rows:
            return self
        ones = labels.sum()
        balance = np.where(labels == 1, 0.5 * len(labels) / max(ones, 1), 0.5 * len(labels) / max(len(labels) - ones, 1))
        past, vector_past, bias_past = np.full(FEATURES, 1e-6), np.full((FEATURES, RANK), 1e-6), 1e-6
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for begin in range(0, len(order), batch):
                chosen = order[begin : begin + batch]
                sizes = np.array([len(rows[i][0]) for i in chosen])
                starts = np.cumsum(sizes) - sizes
                number, value = (np.concatenate([rows[i][k] for i in chosen]) for k in (0, 1))
                margin, total = self.margin(number, value, starts)
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) * balance[chosen] / len(chosen)
                each = np.repeat(error, sizes) * value
                used, place = np.unique(number, return_inverse=True)
                slope = np.bincount(place, each) + 1e-5 * self.weights[used]
                pull = each[:, None] * (np.repeat(total, sizes, axis=0) - self.vectors[number] * value[:, None])
                vector_slope = np.stack([np.bincount(place, column) for column in pull.T], 1) + 1e-5 * self.vectors[used]
                past[used] += slope**2
                vector_past[used] += vector_slope**2
                bias_past += error.sum() ** 2
                self.weights[used] -= 0.1 * slope / np.sqrt(past[used])
                self.vectors[used] -= 0.02 * vector_slope / np.sqrt(vector_past[used])
                self.bias -= 0.1 * error.sum() / np.sqrt(bias_past)
        return self


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    size_col: str = "n_chars",
    most_rows: int = 5_000,
) -> FactorisationMachine:
    """Fit on at most ``most_rows`` labelled documents, taken in the order of a hash of their id.

    Only the sample's features reach the driver.  Null labels are left out;
    without any labelled document every score is one half.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("string").alias("labelled_id"), F.col(label_col).cast("int").alias("label"))
        .distinct()
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label")
        .limit(most_rows)
    )
    texts = documents.select(
        F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("body"), F.col(size_col).cast("long").alias("size")
    )
    rows = texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled_id"))

    def step(ids: list, bodies: list, sizes: list, marks: list) -> list:
        made = [features(body, size) for body, size in zip(bodies, sizes, strict=True)]
        return [ids, marks, [m[0].tobytes() for m in made], [m[1].tobytes() for m in made]]

    found = map_columns(rows, ["id", "body", "size", "label"], "id string, label int, number binary, value binary", step)
    sample = sorted(found.collect())[:most_rows]
    made = [(np.frombuffer(r[2], np.int32), np.frombuffer(r[3], np.float32)) for r in sample]
    return FactorisationMachine().fit(made, np.array([r[1] for r in sample], np.float64))


def score_quality(
    documents: DataFrame,
    model: FactorisationMachine,
    id_col: str = "doc_id",
    text_col: str = "text",
    size_col: str = "n_chars",
) -> DataFrame:
    """The id and ``score`` (0 to 1) of every whole text, one row per input row; null texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def step(ids: list, texts: list, sizes: list) -> list:
        return [ids, shared.value.score([features(text, size) for text, size in zip(texts, sizes, strict=True)])]

    kind = documents.schema[id_col].dataType.simpleString()
    return map_columns(documents, [id_col, text_col, size_col], f"`{id_col}` {kind}, score double", step)
