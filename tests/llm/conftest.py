from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def documents(spark):
    """Makes a documents table from (doc_id, text) or (doc_id, text, source) rows."""
    def make(rows: list[tuple]) -> DataFrame:
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return make


def labelled(spark, scale: str) -> tuple[DataFrame, DataFrame]:
    folder = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


@pytest.fixture(scope="session")
def sample(spark):
    """About a thousand documents, and labels of some."""
    return labelled(spark, "sf0.01")


@pytest.fixture(scope="session")
def large_sample(spark):
    """About ten thousand documents, and labels of some."""
    return labelled(spark, "sf0.1")
