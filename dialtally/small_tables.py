"""Small DataFrames embedded in the query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from records embedded as a literal, avoiding Python workers."""
    records_array = F.from_json(
        F.lit(json.dumps(list(records))), f"array<struct<{schema}>>"
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(records_array))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from downstream plans."""
    return create_literal_table(spark, [], schema).filter(F.lit(False))
