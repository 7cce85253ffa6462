"""From raw documents to token ids: the corpus operators as one pipeline.

``STAGES`` lists (name, function) in order. Each function takes (spark, docs,
data_dir) and returns a DataFrame; ``run`` writes every result as Parquet and
reads it again as the next stage's ``docs``. All stages but the last return the
columns of the documents they were given.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.llm import lines, mixing, near_duplicates, pieces, quality, queries
from clickcart.plans.common import output_root


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.learn_quality(docs, queries.read(spark, data_dir, "labels"))
    return quality.keep_good(docs, model, queries.GOOD_SCORE)


def first_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that documents of smaller ids hold."""
    return with_length(lines.without_repeated_lines(docs), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``source`` and token ids of each document."""
    return docs.select("doc_id", "source", pieces.encoded(queries.piece_model()).alias("ids"))


def with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of documents whose text changed, with ``n_chars`` counted anew if present."""
    return docs.select(*(F.length("text").cast("bigint").alias(c) if c == "n_chars" else c
                         for c in columns))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", first_lines),
    ("near-duplicate removal", one_of_each_group),
    ("source mixing", weighted_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the last stage's rows."""
    root = f"{output_root(spark)}/corpus-{uuid4().hex}"
    docs = queries.read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
