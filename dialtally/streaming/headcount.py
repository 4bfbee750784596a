"""Streaming daily headcount, with late activity rows routed to a separate sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialtally.functions.numbers import null_to_zero
from dialtally.operators import conform
from dialtally.storage.stored_table import VersionedTable
from dialtally.streaming.job import StreamJob, count_row_occurrences

SCHEMA = "period int, day date, headcount bigint, late_rows bigint"


class HeadcountStream(StreamJob):
    """Counts each agent once per day, on their first on-time row.

    Lateness is based on the row's ``loaded_at`` rather than the stream's progress, so the result
    doesn't depend on arrival order. The state is one row per agent and day.
    """

    @property
    def table(self) -> VersionedTable:
        """The headcount table, partitioned by year."""
        return VersionedTable(
            self.spark,
            f"{self.folder}/headcount",
            SCHEMA,
            F.year("day"),
            _merge_daily_counts,
        )

    def start(self, raw_activity: DataFrame, routes: DataFrame) -> list[StreamingQuery]:
        """Start or resume the job on a stream of raw activity and the static ``product_routes``."""
        activity = conform.activity(
            raw_activity, routes, self.settings, keep=["loaded_at"]
        )
        is_late = (
            F.datediff(F.to_date("loaded_at"), "day") > self.settings.late_after_days
        )
        # Set the agent to null on late rows so they form a single group per day.
        presence = count_row_occurrences(
            activity.filter(F.col("day").isNotNull()).select(
                "period", "day", F.when(~is_late, F.col("agent")).alias("agent")
            )
        )
        late_writer = (
            activity.filter(is_late)
            .writeStream.format("parquet")
            .option("path", self._late_dir)
        )
        headcount_query = self._append_updates(
            presence, self.table, _aggregate_daily_headcount
        )
        return [headcount_query, self._run(late_writer, "late_rows")]

    def result(self) -> DataFrame:
        """Return headcount and late row count per stored period and day as of the last batch."""
        return self.table.read()

    def late_rows(self) -> DataFrame:
        """Return the conformed rows that arrived late."""
        schema = f"{conform.ACTIVITY_SCHEMA}, loaded_at timestamp_ntz"
        return self.spark.read.schema(schema).parquet(self._late_dir)

    @property
    def _late_dir(self) -> str:
        return f"{self.folder}/late_rows"


def _aggregate_daily_headcount(presence: DataFrame) -> DataFrame:
    on_time = F.col("agent").isNotNull()
    return presence.groupBy("period", "day").agg(
        F.count_if(on_time & F.col("is_new")).alias("headcount"),
        null_to_zero(F.max(F.when(~on_time, F.col("copies")))).alias("late_rows"),
    )


def _merge_daily_counts(counts: DataFrame) -> DataFrame:
    # headcount is a per-batch delta of new agents, while late_rows is a running total.
    return counts.groupBy("period", "day").agg(
        F.sum("headcount").alias("headcount"), F.max("late_rows").alias("late_rows")
    )
