"""Board lists and award statistics of the rental business."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def board_members(advisors: DataFrame, investors: DataFrame) -> DataFrame:
    """One deduplicated list of advisors and investors tagged by ``type``.

    ``advisors`` has first_name and last_name; ``investors`` also company_name.
    An advisor who is also an investor appears once under each type. An investor
    appears once per company, and without one only if no row names any.
    """
    a = advisors.select(F.lit("advisor").alias("type"), "first_name", "last_name",
                        F.lit(None).cast("string").alias("company_name"))
    i = (investors.groupBy("first_name", "last_name")
         .agg(F.collect_set("company_name").alias("companies"))
         .select(F.lit("investor").alias("type"), "first_name", "last_name",
                 F.explode_outer("companies").alias("company_name")))
    return a.distinct().unionByName(i)


def award_coverage(actor_awards: DataFrame) -> DataFrame:
    """Share of award rows with a known actor id, per number of awards won.

    ``awards`` is a comma-separated list of award names; surrounding spaces are
    ignored, so 'Emmy, Oscar, Tony ' is three awards. Three names count as
    '3 awards', two as '2 awards', and anything else -- one name, an empty or
    a NULL value -- as '1 award'.
    """
    names = F.size(F.split(F.trim(F.col("awards")), r"\s*,\s*"))
    bucket = (F.when(F.col("awards").isNull(), "1 award")
              .when(names == 3, "3 awards").when(names == 2, "2 awards")
              .otherwise("1 award"))
    return (actor_awards.groupBy(bucket.alias("awards_won"))
            .agg(F.avg(F.col("actor_id").isNotNull().cast("double"))
                 .alias("percent_with_one_film")))
