"""Mixing sources to target weights by systematic sampling.

A source's *size* is the number of words in its documents. Each document of a
source is expected ``target / size`` times. The running sum of these
expectations, shifted by one random offset per source, crosses some integers at
each document; the document is taken once for every integer crossed.

The running sum follows the documents by length, so that what is taken is close
to the target in words as well as in documents. It is added up in steps: within
slices, over the slices of a length class, then over the classes of a source.
The number of slices grows with the square root of the number of rows, so
neither a slice nor the list of slices becomes too much for a task, whichever
source or length holds most rows.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Length classes per doubling of a document's size.
CLASSES = 8
OFFSET_STEPS = 1 << 20
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words (runs of characters other than ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_COPIES) -> DataFrame:
    """Adds ``target``, its share of all words, to rows of ``source`` and ``source_size``.

    Sources get the weights in turn, in code point order with null last, and
    share the total size by weight. A target above ``most`` times its source's
    size is cut to that, and the rest is shared again by weight. This ends at one
    level of words per unit of weight, which the sources fill in order of the
    level at which they are full.
    """
    everyone = Window.partitionBy()
    turn = F.row_number().over(everyone.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1)
    by_full = everyone.orderBy("_full", F.col("source").asc_nulls_last())
    later = by_full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = by_full.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("_most").over(earlier), F.lit(0))
    return (sources.withColumn("_weight", weight)
            .withColumn("_most", F.col("source_size") * most)
            .withColumn("_full", F.col("_most") / F.col("_weight"))
            .withColumn("_level", left / F.sum("_weight").over(later))
            .withColumn("_open", F.when(F.col("_full") >= F.col("_level"), F.col("_level")))
            .withColumn("_level", F.first("_open", ignorenulls=True).over(
                by_full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("target", F.least(F.col("_weight") * F.col("_level"), "_most").cast("double"))
            .drop("_weight", "_most", "_full", "_level", "_open"))


def with_copies(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``copies`` to each document.

    ``copies`` (0 to ``most``) is how often the mix takes the document. Null
    sources form one source. Null and empty texts have size 0. Repeated rows are
    taken independently. Columns of those names, or starting with ``_mix``, are
    replaced. The same rows and ``seed`` give the same copies.
    """
    own = [c for c in documents.columns
           if c not in ("size", "source_size", "target", "copies") and not c.startswith("_mix")]
    slices = isqrt(documents.count()) + 1
    size = F.col("size")
    rows = (documents.select(*own, word_count().alias("size"))
            # A source name is marked, so that null can be a key of its own.
            .withColumn("_mix_source", F.concat(F.lit("="), "source"))
            .fillna("", ["_mix_source"])
            .withColumn("_mix_class", F.floor(F.log2(size + 1) * CLASSES).cast("int"))
            .withColumn("_mix_order", F.xxhash64(F.lit(seed), "doc_id", "text"))
            .withColumn("_mix_slice", F.pmod(F.col("_mix_order"), F.lit(slices)).cast("int")))

    key = ["_mix_source", "_mix_class", "_mix_slice"]
    groups = (rows.groupBy(*key).agg(F.count("*").alias("_mix_rows"), F.sum("size").alias("_mix_words"))
              .checkpoint())
    classes = groups.groupBy(*key[:2]).agg(F.sum("_mix_rows").alias("_mix_rows"),
                                           F.sum("_mix_words").alias("_mix_words"))
    name = F.when(F.col("_mix_source") != "", F.substring("_mix_source", 2, 2**31 - 1))
    sources = source_targets(classes.groupBy("_mix_source").agg(F.sum("_mix_words").alias("source_size"))
                             .withColumn("source", name), weights, most).drop("source")

    def before(*within: str, order: str) -> Column:
        """Rows that come earlier in ``order``."""
        return F.sum("_mix_rows").over(Window.partitionBy(*within).orderBy(order)) - F.col("_mix_rows")

    starts = (classes.withColumn("_mix_start", before("_mix_source", order="_mix_class"))
              .join(sources, "_mix_source").drop("_mix_rows", "_mix_words"))
    starts = (groups.withColumn("_mix_first", before(*key[:2], order="_mix_slice"))
              .join(starts, key[:2])
              .select(*key, "source_size", "target",
                      (F.col("_mix_start") + F.col("_mix_first")).alias("_mix_start")))

    place = F.row_number().over(Window.partitionBy(*key).orderBy("size", "_mix_order"))
    each = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "_mix_source"), F.lit(OFFSET_STEPS)) / OFFSET_STEPS

    def crossed(rank: Column) -> Column:
        return F.floor(offset + each * rank)

    rank = F.col("_mix_start") + F.col("_mix_place")
    return (rows.join(starts, key, "left").withColumn("_mix_place", place)
            .select(*own, "size", "source_size", "target",
                    (crossed(rank) - crossed(rank - 1)).alias("copies")))


def mixed(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
          seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as ``with_copies`` takes it."""
    columns = documents.columns
    counted = with_copies(documents.select(F.struct(*columns).alias("row"), "doc_id", "text", "source"),
                          weights, most, seed)
    return (counted.where("copies > 0")
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select("row.*"))
