"""The client's log with corrections applied: one current report per branch and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.functions.dates import to_period
from dialtally.sources.layouts import LOG_MEASURES
from dialtally.storage.stored_table import BatchId, VersionedTable

KEYS = ("branch_id", "day")
SCHEMA = (
    "branch_id bigint, day date, "
    + "".join(f"{measure} double, " for measure in LOG_MEASURES)
    + "loaded_at timestamp_ntz"
)


def get_latest_reports(log: DataFrame) -> DataFrame:
    """Return the most recently loaded report per branch and day, breaking ties by larger measures.

    Using a max aggregate makes the result independent of duplicates and row order, and lets
    partial aggregation drop most superseded rows before the shuffle.
    """
    return (
        log.groupBy(*KEYS)
        .agg(F.max(F.struct("loaded_at", *LOG_MEASURES)).alias("report"))
        .select(*KEYS, *(f"report.{name}" for name in (*LOG_MEASURES, "loaded_at")))
    )


class CurrentLog:
    """Persisted output of ``get_latest_reports``, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, SCHEMA, to_period(F.col("day")), get_latest_reports
        )

    def upsert(self, log: DataFrame) -> None:
        """Upsert conformed rows, which must include ``loaded_at``, rewriting the affected months.

        This is idempotent: replaying the same rows at any time leaves the data unchanged.
        """
        self.table.merge(log.drop("period"))

    def append(self, log: DataFrame, batch_id: BatchId) -> None:
        """Append reports as a merge-on-read alternative to ``upsert`` for frequent small loads."""
        self.table.append(get_latest_reports(log), batch_id)

    def read(self) -> DataFrame:
        """Return the current reports."""
        return self.table.read()
