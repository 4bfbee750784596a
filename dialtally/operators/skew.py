"""Broadcast and salting helpers for joins on skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of salt buckets per group.
SALT_BUCKETS = 1024

BROADCAST_BYTES = 32 * 2**20

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]
"""An aggregate function that can merge its own partial results (e.g. sum, min) and its input."""


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Measure a lookup table of unbounded size and add a broadcast hint if it fits ``max_bytes``.

    Spark's own estimate uses file sizes and ignores filters. Larger lookups use a shuffle join,
    where adaptive query execution splits the hot keys.
    """
    return F.broadcast(lookup) if measure_size_bytes(lookup) <= max_bytes else lookup


def measure_size_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the rows serialised as JSON; 0 only if there are no rows."""
    [size] = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return size or 0


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, agg_specs: Mapping[str, AggregateSpec]
) -> DataFrame:
    """Add group-level aggregates to each row. Rows with a null ``key`` are dropped.

    A window would put an entire group in one task. So would joining to the group aggregates,
    because Spark doesn't split a skewed join whose other side was aggregated on the join key.
    Instead, groups are salted by the ``salt_by`` column and only partial aggregates are merged.
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(SALT_BUCKETS)))
    group_window = Window.partitionBy(key)
    group_aggs = (
        salted.groupBy(key, "salt")
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in agg_specs.items())
        )
        .withColumns(
            {
                name: agg_fn(name).over(group_window)
                for name, (agg_fn, _) in agg_specs.items()
            }
        )
    )
    return salted.join(group_aggs, [key, "salt"]).select(*df.columns, *agg_specs)
