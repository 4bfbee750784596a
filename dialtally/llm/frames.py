"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.operators.skew import BROADCAST_BYTES
from dialtally.storage.folders import new_work_folder

# Estimated per-row overhead, so that empty texts still count toward partition sizing.
ROW_BYTES = 64


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    """Estimate a row's size in bytes as its text length plus the per-row overhead."""
    return F.octet_length(text_or_empty()).cast("long") + ROW_BYTES


def estimate_partition_count(documents: DataFrame, partition_bytes: int) -> int:
    """Return how many partitions of ``partition_bytes`` the texts need (at least one)."""
    [total_bytes] = documents.agg(F.sum(text_bytes())).first()
    return -(-(total_bytes or 1) // partition_bytes)


def broadcast_if_few(lookup: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if ``max_rows`` rows fit the size limit."""
    return F.broadcast(lookup) if max_rows * ROW_BYTES <= BROADCAST_BYTES else lookup


def spread(num_partitions: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a zero-based partition id that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).cast("int")


def materialize_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write a wide DataFrame to compressed Parquet in the shared folder and read it back.

    Unlike a checkpoint, the result supports column pruning.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
