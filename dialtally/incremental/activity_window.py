"""Rolling window of conformed activity, partitioned by month and advanced on each run."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.functions.columns import sum_columns
from dialtally.functions.numbers import null_to_zero
from dialtally.operators.conform import ACTIVITY_SCHEMA
from dialtally.storage.stored_table import VersionedTable


class ActivityWindow:
    """Materialised conformed activity, so that consumers don't have to parse raw rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, ACTIVITY_SCHEMA)

    def refresh(self, activity: DataFrame) -> DataFrame:
        """Sync the table with ``activity`` and return a per-month diff of the stored data.

        A month can change without gaining rows, e.g. when a product moves to another work order.
        Partitions are therefore compared by content, and only the changed ones are rewritten.
        """
        before_df = self.table.read()
        stored = self._fingerprints(before_df)
        incoming = self._fingerprints(activity)
        changed = [
            month
            for month in stored | incoming
            if stored.get(month) != incoming.get(month)
        ]
        if changed:
            self.table.replace(changed, activity.filter(F.col("period").isin(changed)))
        return _diff_periods(before_df, self.table.read(), changed)

    def _fingerprints(self, df: DataFrame) -> dict[int, Decimal]:
        """Compute an order-independent checksum for each month by summing its row hashes."""
        columns = (
            F.col(field.name).cast(field.dataType) for field in self.table.schema
        )
        return dict(
            df.groupBy("period")
            .agg(F.sum(F.xxhash64(*columns).cast("decimal(28,0)")))
            .collect()
        )


def _diff_periods(
    before_df: DataFrame, after_df: DataFrame, changed: list[int]
) -> DataFrame:
    rows_before = null_to_zero("rows_before")
    rows_after = null_to_zero("rows_after")
    action = (
        F.when(rows_after == 0, "dropped")
        .when(rows_before == 0, "added")
        .when(F.col("period").isin(changed), "refreshed")
        .otherwise("kept")
    )
    old = before_df.groupBy("period").agg(F.count("*").alias("rows_before"))
    new = after_df.groupBy("period").agg(
        F.count("*").alias("rows_after"), *sum_columns("attempts")
    )
    return old.join(new, "period", "full").select(
        "period",
        action.alias("action"),
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        null_to_zero("attempts").alias("attempts_after"),
    )
