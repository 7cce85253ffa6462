"""The corpus operators applied to a folder of tables.

Each function takes (spark, data_dir) and returns one row per document or
vector, with digests in place of texts so that results are quick to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.llm import credentials, embeddings, lines, mixing, pages, pieces, quality, rules, toxicity
from clickcart.llm.labels import fold
from clickcart.llm.near_duplicates import near_duplicate_groups
from clickcart.sources.tables import table_path

# The least quality score of a document that counts as good.
GOOD_SCORE = 0.7
# The least toxicity score of a document that counts as toxic.
TOXIC_SCORE = 0.5


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def digest(text: str | Column) -> Column:
    """Lowercase hex SHA-256 of a text in UTF-8."""
    return F.sha2(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"), 256)


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model of a tokenizer folder, by default $TOKENIZER_DIR."""
    return pieces.read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether fixed tests and learned rules keep it."""
    documents = read(spark, data_dir, "documents")
    learned = rules.learn_quality_rules(documents, read(spark, data_dir, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rules.apply_quality_rules(documents, learned).select(
        "doc_id", *(f"stats.{c}" for c in counts), "base_failed", "kept", "failed_rule")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; labels of fold 2 of 4 are held out from learning."""
    documents = read(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = quality.learn_quality(documents, read(spark, data_dir, "labels"), ~held_out)
    return (documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                             quality.quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text decoded from them."""
    model = piece_model()
    return (read(spark, data_dir, "documents").select("doc_id", pieces.encoded(model).alias("ids"))
            .select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                    digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
                    digest(pieces.decoded(model, "ids")).alias("decoded_sha256")))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document before and after dropping lines that earlier documents hold."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return lines.without_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", digest("text").alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, towards its source's target."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.with_copies(documents).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of fold 0 of 5 are held out from learning."""
    documents = read(spark, data_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.learn_toxic_words(documents, read(spark, data_dir, "labels"), ~held_out)
    return (documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                             toxicity.toxicity_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and whether it is the one to keep."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linked vectors of every vector, and whether it is the one to keep."""
    groups = embeddings.near_vector_groups(read(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document, and a digest of those that fixed patterns find."""
    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    ranks = credentials.ranked_words(pieces.frequent_words(piece_model()))
    found = credentials.secrets_found(read(spark, data_dir, "documents").select("doc_id", "text"), ranks=ranks)
    fixed = credentials.KINDS[:3]
    return found.select("doc_id", *(F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in fixed),
                        digest(credentials.joined_spans(of(*fixed))).alias("base_sha256"),
                        credentials.joined_spans(F.col("secrets")).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    found = pages.with_main_text(read(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
