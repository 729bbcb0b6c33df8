"""Allow and block decisions for URLs, by rules and by a classifier for the rest.

Rules name a host and the start of a path.  URLs that no rule fits are judged by
logistic regression on hashed character n-grams of their host and path, trained
from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegauge.llm.arrow import map_columns

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """A decision for a host with all its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


class UrlClassifier:
    """Logistic regression on hashed character n-grams."""

    SIZES = (3, 4, 5)
    PENALTY = 1e-4
    PAD = 4  # zero bytes between URLs, so that no n-gram reaches into the next one

    def __init__(self, bits: int = 16):
        self.bits = bits
        self.weights = np.zeros(1 << bits, np.float32)
        self.bias = 0.0

    def features(self, hosts: Sequence[str], paths: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Hashed n-grams, one row per size, and where each URL starts among them."""
        marked = [f"^{host} {path}$".encode("utf-8", "replace") for host, path in zip(hosts, paths, strict=True)]
        text = np.frombuffer((b"\0" * self.PAD).join([*marked, b""]), np.uint8).astype(np.uint64)
        starts = np.cumsum([0, *(len(m) + self.PAD for m in marked)])[:-1]
        n = len(text) - self.PAD
        gram, grams = text[:n].copy(), []
        for size in range(2, max(self.SIZES) + 1):
            gram |= text[size - 1 : n + size - 1] << np.uint64(8 * (size - 1))
            if size in self.SIZES:
                mixed = (gram ^ np.uint64(size << 56)) * np.uint64(0x9E3779B97F4A7C15)
                grams.append((mixed >> np.uint64(64 - self.bits)).astype(np.int64))
        return np.stack(grams), starts

    def score(self, hosts: Sequence[str], paths: Sequence[str]) -> np.ndarray:
        """Probability that each URL should be blocked."""
        if not len(hosts):
            return np.zeros(0)
        grams, starts = self.features(hosts, paths)
        return self._probability(grams, starts)

    def _probability(self, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        total = np.add.reduceat(self.weights[grams].sum(0, dtype=np.float64), starts)
        sizes = np.diff(np.append(starts, grams.shape[1]))
        return 1 / (1 + np.exp(-np.clip(total / np.sqrt(sizes) + self.bias, -30, 30)))

    def fit(self, hosts: Sequence[str], paths: Sequence[str], blocked: Sequence[bool], steps: int = 600) -> UrlClassifier:
        """Full-batch gradient steps with a step size per weight; both labels weigh the same.

        Weights pay for their size, so n-grams of single hosts stay at 0 and those that
        many blocked URLs share remain.
        """
        if not len(hosts):
            return self
        grams, starts = self.features(hosts, paths)
        label = np.array(blocked, np.float64)
        balance = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))
        sizes = np.diff(np.append(starts, grams.shape[1]))
        past, bias_past = np.full(len(self.weights), 1e-8), 1e-8
        for _ in range(steps):
            error = (self._probability(grams, starts) - label) * balance
            each = np.repeat(error / np.sqrt(sizes), sizes)
            slope = np.bincount(grams.ravel(), np.tile(each, len(grams)), len(self.weights))
            past += slope**2
            bias_past += error.sum() ** 2
            rate = 0.1 / np.sqrt(past)
            moved = self.weights - rate * slope
            self.weights = (np.sign(moved) * np.maximum(np.abs(moved) - rate * self.PENALTY, 0)).astype(np.float32)
            self.bias -= 0.1 * error.sum() / np.sqrt(bias_past)
        return self


def train_url_classifier(
    labelled: DataFrame, url_col: str = "url", label_col: str = "blocked", most_rows: int = 50_000
) -> UrlClassifier:
    """Fit on at most ``most_rows`` labelled URLs, taken in the order of a hash; rows with a null are left out.

    Without any labelled row the classifier gives every URL a probability of one half.
    """
    rows = (
        labelled.where(F.col(url_col).isNotNull() & F.col(label_col).isNotNull())
        .select(host_of(F.col(url_col)), path_of(F.col(url_col)), F.col(label_col).cast("boolean"), url_col)
        .orderBy(F.xxhash64(url_col), url_col)
        .limit(most_rows)
        .collect()
    )
    return UrlClassifier().fit([r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows])


def longest_rule(rules: dict[str, list[Rule]], host: str, path: str) -> Rule | None:
    """The longest rule for the host or a parent domain whose path starts the given one."""
    best = None
    name = host
    while name:
        for rule in rules.get(name, ()):
            if path.startswith(rule.path) and (best is None or len(rule.host + rule.path) > len(best.host + best.path)):
                best = rule
        name = name.partition(".")[2]
    return best


def judge_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[Rule] = (),
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` of every URL, one row per input row.

    The longest fitting rule decides; without one, a URL is blocked when the
    classifier's probability is above one half.  A null URL, or one without
    ``://``, has an empty host and path, which no rule fits.
    """
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)
    shared = pages.sparkSession.sparkContext.broadcast((classifier, by_host))

    def step(ids: list, hosts: list, paths: list) -> list:
        model, known = shared.value
        scores = model.score(hosts, paths).tolist()
        fitting = [longest_rule(known, host, path) for host, path in zip(hosts, paths, strict=True)]
        names = [rule and rule.host + rule.path for rule in fitting]
        verdicts = [rule.verdict if rule else (BLOCK if s > 0.5 else ALLOW) for rule, s in zip(fitting, scores, strict=True)]
        return [ids, hosts, paths, names, verdicts, scores]

    kind = pages.schema[id_col].dataType.simpleString()
    parts = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    schema = f"`{id_col}` {kind}, host string, path string, rule string, verdict string, block_score double"
    return map_columns(parts, ["id", "host", "path"], schema, step)
