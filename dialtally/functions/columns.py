"""General-purpose helpers for projections and aggregations."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_CORRELATION_PAIRS = 3


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def lookup(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Return the literal or column that ``key`` maps to, or null if there is no match."""
    cases = [F.when(key == candidate, value) for candidate, value in mapping.items()]
    return F.coalesce(*cases) if cases else F.lit(None)


def column_or_null(table: DataFrame, name: str, data_type: str) -> Column:
    """Return the column if it exists, otherwise a typed null with the same name."""
    return (
        F.col(name)
        if name in table.columns
        else F.lit(None).cast(data_type).alias(name)
    )


def with_pushdown_barrier(table: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown on it to avoid recomputation.

    Spark pushes a filter below a projection by inlining the projected expression, so a parsed
    date would be re-parsed for every predicate on it. Exploding a single-element array prevents
    this while preserving whole-stage codegen and pushdown for all other columns.
    """
    return table.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def correlation(left: str, right: str) -> Column:
    """Aggregate to the Pearson correlation, or null for too few pairs or a constant column."""
    is_defined = (
        (F.count("*") >= MIN_CORRELATION_PAIRS)
        & (F.min(left) < F.max(left))
        & (F.min(right) < F.max(right))
    )
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(is_defined, F.try_divide(F.covar_pop(left, right), stddev_product))
