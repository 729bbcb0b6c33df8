"""The text operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, reads whole tables and returns one
row per document, page, sequence or match.  Long results are reported as digests,
so that two runs can be compared without moving texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegauge.llm import codebooks, decontamination, language, neighbours, passages, quality, ranking, repeats, secrets, tokens, url_examples, url_filter
from pulsegauge.llm import near_duplicates as near_duplicate_sets
from pulsegauge.llm import training_order as training_sequences
from pulsegauge.session import new_run_dir

# The token id after the last of the vocabulary file, which separates documents.
END_OF_TEXT = 50256


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary(name: str = "byte_bpe_50k.tiktoken") -> tokens.Vocabulary:
    """A vocabulary file of the folder that the environment variable TOKENIZER_DIR names."""
    return tokens.Vocabulary(tokens.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name)))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their token ids and of the bytes decoded from them."""
    return tokens.encode(read(spark, data_dir, "documents"), vocabulary(), decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat ten words in a row, or a whole short item, of the evaluation set."""
    found = decontamination.find_benchmark_passages(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), keep=["doc_id"]
    )
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["last"] - hit["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out third."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = quality.train_quality_model(documents, labels.where(~language.is_held_out(F.col("doc_id"))))
    return quality.score_quality(documents, model).select(
        "doc_id",
        language.is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out third."""
    documents = read(spark, data_dir, "documents")
    model = language.train_language_model(documents.where(~language.is_held_out(F.col("doc_id"))))
    return language.identify_languages(documents, model, keep=["doc_id"]).select(
        "doc_id", language.is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


# Hosts and beginnings of paths with a fixed decision.
URL_RULES = (
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rules and by a classifier for the rest."""
    classifier = url_filter.train_url_classifier(url_examples.labelled_urls(spark))
    return url_filter.judge_urls(read(spark, data_dir, "pages"), classifier, URL_RULES)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the base kinds, and all spans with their kinds."""
    found = secrets.find_secrets(read(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.listed(base).cast("binary"), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
    )


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences, written in a fixed random order; one row per sequence.

    The files lie in a new folder under the shared folder of the session.
    """
    words = spark.sparkContext.broadcast(vocabulary())
    path = new_run_dir(spark, "training_order")
    return training_sequences.write_training_order(
        read(spark, data_dir, "documents"),
        path,
        key=20,
        separator=END_OF_TEXT,
        ids_col="text",
        encode=lambda texts: words.value.encode([text or "" for text in texts]),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings to each one whose id is divisible by 20, by inner product."""
    embeddings = read(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % 20 == 0)).select(
        "query_id", "rank", "vec_id", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document is the one to keep."""
    return near_duplicate_sets.near_duplicate_groups(read(spark, data_dir, "documents"), percent=85)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 50 bytes that earlier documents hold too."""
    cut = repeats.remove_repeats(read(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"])
    return cut.select(
        "doc_id",
        (F.length("remaining") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that fit each evaluation item best."""
    return ranking.rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=50)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 20 words that begin earlier in the corpus."""
    cut = passages.remove_repeated_passages(read(spark, data_dir, "documents"), window=20)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("remaining", 256).alias("kept_sha256"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as 16 bytes, with its error, that of all embeddings with its label, and a digest of the codebooks."""
    coded, entries = codebooks.compress_vectors(read(spark, data_dir, "embeddings"), keep=("label",))
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.hex("codes")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
