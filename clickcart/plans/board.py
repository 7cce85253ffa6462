"""Reports for the rental chain's board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcart.operators import board
from clickcart.plans.common import tables


def advisors_and_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advisors and investors, each person once per type and company."""
    t = tables(spark, data_dir)
    return board.board_members(t.advisor, t.investor)


ADVISORS_AND_INVESTORS_SQL = """
SELECT 'advisor' AS type, first_name, last_name, NULL::VARCHAR AS company_name FROM advisor
UNION
SELECT 'investor', first_name, last_name, company_name FROM investor i
WHERE company_name IS NOT NULL
   OR NOT EXISTS (FROM investor o WHERE o.company_name IS NOT NULL
                  AND o.first_name IS NOT DISTINCT FROM i.first_name
                  AND o.last_name IS NOT DISTINCT FROM i.last_name)
"""


def award_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of award-winning actors with a known actor id, by number of awards won."""
    return board.award_coverage(tables(spark, data_dir).actor_award)


AWARD_COVERAGE_SQL = """
SELECT CASE WHEN trim(awards) LIKE '%,%,%' THEN '3 awards' WHEN trim(awards) LIKE '%,%' THEN '2 awards'
            ELSE '1 award' END AS awards_won,
       AVG(CASE WHEN actor_id IS NULL THEN 0.0 ELSE 1.0 END) AS percent_with_one_film
FROM actor_award GROUP BY 1
"""
