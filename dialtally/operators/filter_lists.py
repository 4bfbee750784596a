"""Build the option lists for the report's filters."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtally.functions.dates import format_period_label


def build_filter_lists(values_by_list: Mapping[str, DataFrame]) -> DataFrame:
    """Rank the distinct values of each named single-column DataFrame in display order.

    A column named ``period`` is sorted newest first and labelled like ENE-26. Other numeric and
    string columns are sorted in ascending order.
    """
    items = reduce(
        DataFrame.union,
        (_build_list_items(name, df) for name, df in values_by_list.items()),
    )
    rank_window = Window.partitionBy("list_name").orderBy("number", "item")
    return items.distinct().select(
        "list_name", "item", "label", F.row_number().over(rank_window).alias("place")
    )


def _build_list_items(list_name: str, df: DataFrame) -> DataFrame:
    [(column_name, data_type)] = df.dtypes
    value = F.col(column_name)
    label = value
    sort_key = F.lit(None) if data_type == "string" else value
    if column_name == "period":
        label = format_period_label(value)
        sort_key = -value
    return df.filter(value.isNotNull()).select(
        F.lit(list_name).alias("list_name"),
        value.cast("string").alias("item"),
        label.cast("string").alias("label"),
        sort_key.cast("bigint").alias("number"),
    )
