"""Ranked search: the documents that fit each item of a query set best, by weighted shared terms.

Only terms that some item holds can add to a score.  Restricted to them, many
documents become the same bag: equal terms with equal counts and an equal length
factor.  A bag is scored once, and its documents take their ranks in the order of
their ids.

Scores are whole numbers, so ranks do not depend on the order of additions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsegauge.llm.arrow import add_columns
from pulsegauge.llm.decontamination import words_of
from pulsegauge.session import new_run_dir

# Terms and items searched for in one pass over the documents; more take more passes.
TERMS_PER_PASS = 500_000
ITEMS_PER_PASS = 5_000
# Scores held in memory at once.
SCORES = 1 << 21
BAG = ["bag_hash", "terms", "counts", "m"]


class Items:
    """Items of a pass: the number of each of their terms, and which items hold it."""

    def __init__(self, ids: list, terms: list[set[bytes]]):
        self.ids = ids
        self.numbers: dict[bytes, int] = {}
        holders: list[list[int]] = []
        for item, words in enumerate(terms):
            for word in sorted(words):
                number = self.numbers.setdefault(word, len(self.numbers))
                if number == len(holders):
                    holders.append([])
                holders[number].append(item)
        self.holders = [np.array(items) for items in holders]


def _passes(items: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    """The items in groups of a fixed size, read one after the other."""
    ids: list = []
    terms: list[set[bytes]] = []
    size = 0
    grouped = items.groupBy(F.col(id_col).alias("id")).agg(F.collect_list(text_col).alias("texts"))
    for item, texts in grouped.toLocalIterator():
        words = {word for text in texts for word in words_of(text)}
        if ids and (size + len(words) > TERMS_PER_PASS or len(ids) == ITEMS_PER_PASS):
            yield Items(ids, terms)
            ids, terms, size = [], [], 0
        ids.append(item)
        terms.append(words)
        size += len(words)
    if ids:
        yield Items(ids, terms)


def term_weight(documents: int, holding: int) -> int:
    """Rare terms weigh more."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Scorer:
    """Scores bags for all items of a pass and keeps the best ``k`` of each."""

    def __init__(self, holders: list[np.ndarray], weights: np.ndarray, items: int, k: int):
        self.holders, self.weights, self.items, self.k = holders, weights, items, k
        # Per candidate its item, score and smallest document, and the documents of its bag.
        self.item, self.score, self.first = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.members = np.zeros(0, object)

    def scores(self, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, m: np.ndarray) -> np.ndarray:
        """One row per bag and one column per item."""
        bag = np.repeat(np.arange(len(sizes)), sizes)
        share = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * m[bag]))
        order = np.argsort(terms, kind="stable")
        terms, bag, share = terms[order], bag[order], share[order]
        scores = np.zeros((len(sizes), self.items), np.int64)
        edges = np.flatnonzero(np.diff(terms, prepend=-1, append=-1))
        for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            scores[bag[start:stop, None], self.holders[terms[start]]] += share[start:stop, None]
        return scores

    def add(self, scores: np.ndarray, members: np.ndarray) -> None:
        """Take in scored bags; ``members`` has the ids of each bag's documents, smallest first."""
        bag, item = np.nonzero((scores > 0) & (scores >= self._least()))
        first = np.array([ids[0] for ids in members], np.int64)
        items, score = np.concatenate([self.item, item]), np.concatenate([self.score, scores[bag, item]])
        first = np.concatenate([self.first, first[bag]])
        order = np.lexsort((first, -score, items))
        items = items[order]
        begin = np.searchsorted(items, np.arange(self.items))
        best = order[np.arange(len(items)) - begin[items] < self.k]
        self.members = np.concatenate([self.members, members[bag]])[best]
        self.item, self.score, self.first = np.concatenate([self.item, item])[best], score[best], first[best]

    def _least(self) -> np.ndarray:
        """The score that a bag must reach for each item."""
        full = np.bincount(self.item, minlength=self.items) >= self.k
        least = np.full(self.items, np.iinfo(np.int64).max)
        np.minimum.at(least, self.item, self.score)
        return np.where(full, least, 0)


def _bags(documents: DataFrame, items: Items, id_col: str, text_col: str) -> DataFrame:
    """Per document its number of terms, and those that items hold with their counts."""
    shared = documents.sparkSession.sparkContext.broadcast(items.numbers)

    def count(texts: list) -> list:
        number = shared.value.get
        sizes, terms, counts = [], [], []
        for text in texts:
            words = words_of(text)
            known = np.fromiter((n for n in map(number, words) if n is not None), np.int32)
            found, times = np.unique(known, return_counts=True)
            sizes.append(len(words))
            terms.append(found)
            counts.append(times)
        return [sizes, terms, counts]

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    return add_columns(texts, ["body"], "n long, terms array<int>, counts array<long>", count, ["id"])


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: item, ``rank``, document and ``score``.

    Terms are runs of letters and digits, with A-Z in lower case.  A shared term adds more
    the rarer it is, the more often the document holds it and the shorter the document
    is.  Equal scores are ordered by document id; ids must be whole numbers.

    Null and empty texts have no terms and do not count as documents.  Rows without
    an id count, but are not listed.  Repeated rows are documents of their own.  Rows of
    one item id are one item with the terms of all of them; an item without terms has no rows.

    Items go to the executors in groups of a fixed size.  Each group takes one pass
    over the texts, whose bags are written to the shared folder.
    """
    spark = documents.sparkSession
    item_kind = items.schema[item_col].dataType.simpleString()
    kind = documents.schema[id_col].dataType.simpleString()
    found = spark.createDataFrame([], f"item {item_kind}, score long, members array<{kind}>")
    for group in _passes(items, item_col, item_text_col):
        path = new_run_dir(spark, "ranked_search")
        _bags(documents, group, id_col, text_col).write.parquet(path)
        found = found.union(_best_bags(spark.read.parquet(path), group, k, found.schema))
    listed = found.select("item", "score", F.explode("members").alias("id"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _best_bags(bags: DataFrame, items: Items, k: int, schema: StructType) -> DataFrame:
    """For each item the best bags of every task, with the first ``k`` documents of each."""
    spark = bags.sparkSession
    documents, terms = bags.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(items.numbers), np.int64)
    # One row per term of the items in this pass.
    for term, holding in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(documents, holding)
    shared = spark.sparkContext.broadcast((items.ids, items.holders, weights))

    factor = F.expr(f"50 + cast({50 * documents}BD * n as decimal(38, 0)) div {max(terms, 1)}BD").alias("m")
    known = bags.where("id is not null and size(terms) > 0").select("id", "terms", "counts", factor)
    hashed = known.withColumn("bag_hash", F.xxhash64("terms", "counts", "m"))
    # Rows meet by hash, and their terms and counts are compared.  No more than k documents of a bag can be listed.
    order = Window.partitionBy(*BAG).orderBy("id")
    first = hashed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    classes = first.groupBy(*BAG).agg(F.array_sort(F.collect_list("id")).alias("members"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, holders, weights = shared.value
        scorer = Scorer(holders, weights, len(ids), k)
        step = max(1, SCORES // len(ids))
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            sizes = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
            flat = [batch.column(i).flatten().to_numpy() for i in (0, 1)]
            members = np.fromiter(batch.column(3).to_pylist(), object, batch.num_rows)
            scorer.add(scorer.scores(sizes, *flat, batch.column(2).to_numpy()), members)
        columns = [[ids[i] for i in scorer.item], scorer.score, scorer.members.tolist()]
        for start in range(0, len(scorer.item), 10_000):
            part = [pa.array(c[start : start + 10_000], type=t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(part, ["item", "score", "members"])

    types = to_arrow_schema(schema).types
    return classes.select("terms", "counts", "m", "members").mapInArrow(score, schema)
