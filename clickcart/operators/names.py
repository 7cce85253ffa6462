"""Names that differ by few characters, found without comparing all pairs."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Most characters inserted, deleted or replaced between two names of one person.
MOST_EDITS = 2

# A name cut into one more piece than there may be edits keeps a piece whole, moved by as many
# characters at most. The pieces of a name, and all places where another name can hold them:
_OWN_PIECES = f"""transform(sequence(0, {MOST_EDITS}), i -> struct(length(name) AS size, i AS i,
    substring(name, length(name) * i div {MOST_EDITS + 1} + 1,
              length(name) * (i + 1) div {MOST_EDITS + 1} - length(name) * i div {MOST_EDITS + 1}) AS text))"""
_PIECES_OF_OTHERS = f"""array_distinct(flatten(transform(
    sequence(greatest(length(name) - {MOST_EDITS}, 0), length(name) + {MOST_EDITS}), size -> flatten(transform(
        sequence(0, {MOST_EDITS}), i -> transform(sequence(-{MOST_EDITS}, {MOST_EDITS}), moved -> struct(size AS size, i AS i,
            substring(name, greatest(size * i div {MOST_EDITS + 1} + moved, 0) + 1,
                      size * (i + 1) div {MOST_EDITS + 1} - size * i div {MOST_EDITS + 1}) AS text)))))))"""


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in lower case without accents, with single spaces between words."""
    def plain(name: str) -> str:
        letters = unicodedata.normalize("NFD", name.lower())
        return " ".join("".join(c for c in letters if not unicodedata.category(c).startswith("M")).split())

    return names.map(plain, na_action="ignore")


def similar_names(many: DataFrame, few: DataFrame, equal: Sequence[str] = ()) -> DataFrame:
    """Pairs ``a``, ``b`` of rows of ``many`` and ``few`` whose names are at most MOST_EDITS apart, with their ``distance``.

    Both have columns ``who`` and ``name``, and those of ``equal``, which must
    agree. Rows meet only if they share a piece of their names. A row of ``few``
    is repeated for every place of a piece, one of ``many`` for its own pieces.
    Spark does not see that growth, so it must not choose to broadcast the pieces.
    """
    own = many.select(*equal, F.col("who").alias("a"), F.col("name").alias("name_a"), F.explode(F.expr(_OWN_PIECES)).alias("piece"))
    others = few.select(*equal, F.col("who").alias("b"), F.col("name").alias("name_b"),
                        F.explode(F.expr(_PIECES_OF_OTHERS)).alias("piece"))
    return (own.join(others.hint("merge"), [*equal, "piece"]).where("a != b")
            .select("a", "b", F.levenshtein("name_a", "name_b", MOST_EDITS).alias("distance"))
            .where("distance >= 0").distinct())
