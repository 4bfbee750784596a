"""Exact ranks, ntiles and percentiles within groups of any size.

A window partitioned by month would send all of a month's agents to one task, and Spark's exact
``percentile`` holds a group's distinct values in one task's memory. These operators instead
range-partition rows by sort order, distributing a large group evenly across tasks. A row's
position is its position within its partition plus the group's row count in preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtally.functions.numbers import integer_divide
from dialtally.storage.folders import checkpoint


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight: str | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    If ``weight`` names a frequency column, each row counts as that many rows and ``position`` is
    the cumulative weight. Group keys must not be null, and ``order_by`` should break all ties.
    """
    # Range partition boundaries are sampled. Checkpoint so that both uses below, and any retry
    # after executor loss, see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"slice": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned.groupBy(*group_cols, "slice")
        .agg(
            F.sum(weight or F.lit(1)).alias("size"),
            F.min("serial").alias("first_serial"),
        )
        .select(
            *group_cols,
            "slice",
            "first_serial",
            (F.sum("size").over(group_window.orderBy("slice")) - F.col("size")).alias(
                "offset"
            ),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    local_position = F.col("serial") - F.col("first_serial") + 1
    if weight:
        cumulative_window = Window.partitionBy(*group_cols, "slice").orderBy("serial")
        local_position = F.sum(weight).over(cumulative_window)
    return partitioned.join(offsets, [*group_cols, "slice"]).select(
        *df.columns, (F.col("offset") + local_position).alias("position"), "group_size"
    )


def with_ntile(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    num_tiles: int,
    output_col: str,
) -> DataFrame:
    """Split each group into ``num_tiles`` ordered buckets, larger ones first, like ``ntile``."""
    base_size = integer_divide(F.col("group_size"), F.lit(num_tiles))
    remainder = F.col("group_size") - base_size * num_tiles
    upper_bounds = (
        base_size * tile + F.least(remainder, F.lit(tile))
        for tile in range(1, num_tiles)
    )
    tile = sum(
        ((F.col("position") > bound).cast("int") for bound in upper_bounds), F.lit(1)
    )
    return with_row_number(df, group_cols, order_by).select(
        *df.columns, tile.alias(output_col)
    )


def with_dense_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, key: str
) -> DataFrame:
    """Add ``place``, the dense rank within each group by descending ``value_col``.

    One marker row per distinct value sorts before the rows with that value, and the rank is the
    running count of markers. Tied rows are distributed across tasks by ``key`` to avoid skew.
    """
    markers = (
        df.select(*group_cols, value_col).distinct().withColumn("marker", F.lit(1))
    )
    with_markers = df.withColumn("marker", F.lit(0)).unionByName(
        markers, allowMissingColumns=True
    )
    return (
        with_row_number(
            with_markers,
            group_cols,
            [F.desc(value_col), F.desc("marker"), key],
            weight="marker",
        )
        .filter(F.col("marker") == 0)
        .select(*df.columns, F.col("position").cast("int").alias("place"))
    )


def exact_percentile(
    df: DataFrame, group_cols: Sequence[str], value_col: str, quantile: float
) -> DataFrame:
    """Compute the ``value_count`` and interpolated ``percentile`` of non-null values per group."""
    histogram = df.groupBy(*group_cols, value_col).agg(
        F.count(value_col).alias("repeats")
    )
    ranked = with_row_number(histogram, group_cols, [value_col], weight="repeats")
    target_index = (F.col("group_size") - 1) * quantile

    def get_value_at(index: Column) -> Column:
        return F.min(F.when(F.col("position") > index, F.col(value_col)))

    return ranked.groupBy(*group_cols).agg(
        F.max("group_size").alias("value_count"),
        interpolate(
            get_value_at(F.floor(target_index)),
            get_value_at(F.ceil(target_index)),
            F.max(target_index - F.floor(target_index)),
        ).alias("percentile"),
    )


def interpolate(lower: Column, upper: Column, fraction: Column) -> Column:
    """Linearly interpolate between ``lower`` and ``upper`` by ``fraction``."""
    return lower + (upper - lower) * fraction
