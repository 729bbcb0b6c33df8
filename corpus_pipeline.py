"""From raw documents to token ids: the stages of a training corpus, one after the other.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps.  All but
the last return the columns of ``documents``, so stages can be left out or added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegauge.llm import decontamination, language, near_duplicates, secrets, tokens
from pulsegauge.llm.queries import read, vocabulary
from pulsegauge.session import new_run_dir


def _set_apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The same rows with numbered column names, which no result of an operator can replace, and these names."""
    names = {name: f"column_{number}" for number, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter; give the others a language where they have none.

    It stays null if no document has a language to learn from.
    """
    model = language.train_language_model(docs)
    apart, names = _set_apart(docs)
    found = language.identify_languages(apart, model, text_col=names["text"])
    known = F.col("lang_pred") != language.UNKNOWN
    written = found.where(known | F.col(names["text"]).rlike(r"\p{L}"))
    lang = F.coalesce(names["lang"], F.when(known, F.col("lang_pred")))
    return written.withColumn(names["lang"], lang).select(*names.values()).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates, which are at least 80 % alike."""
    return near_duplicates.keep_one_of_each(docs, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the evaluation set."""
    apart, names = _set_apart(docs)
    found = decontamination.find_benchmark_passages(apart, read(spark, data_dir, "benchmark"), text_col=names["text"])
    return found.where(F.size("hits") == 0).select(*names.values()).toDF(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials by a mark."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, as little-endian unsigned 32-bit integers."""
    return tokens.encode(docs, vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is written to the shared folder and read again."""
    docs = read(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
