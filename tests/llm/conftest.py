from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import create_df
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` with extra columns whose names collide with those the operators use."""
    extra_columns = (F.lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return create_df(spark, "doc_id long, text string", EDGE_CASE_ROWS).select(
        "*", *extra_columns
    )
