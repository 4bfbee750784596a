"""Streaming index-linked billing per branch, updated as reports and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialtally.functions.dates import to_period
from dialtally.incremental.current_log import CurrentLog
from dialtally.operators import client_log, conform, indexed_billing
from dialtally.streaming.job import StreamJob


class BranchBillingStream(StreamJob):
    """Appends each batch's reports to a ``CurrentLog``, which is aggregated and priced on read.

    Nothing is subtracted: a correction reverses a fee by replacing the underlying report.
    Fees aren't stored, because the rate changes daily and the same rate must apply to all months.
    """

    @property
    def log(self) -> CurrentLog:
        """The log of reports currently in effect."""
        return CurrentLog(self.spark, f"{self.folder}/current_log")

    def start(self, raw_log: DataFrame) -> list[StreamingQuery]:
        """Start or resume the job on a stream of raw log rows."""
        reports = conform.client_log(raw_log, self.settings, keep=["loaded_at"])
        return [self._run_batches(reports, self.log.append)]

    def result(self, rate: float | None) -> DataFrame:
        """Return days and fees per branch and month as of the last batch; empty without a rate."""
        current_reports = self.log.read().withColumn("period", to_period(F.col("day")))
        billable = client_log.aggregate_by_month(current_reports, "branch_id")
        return indexed_billing.filter_priceable_rows(billable, rate).select(
            "branch_id",
            "period",
            "days",
            *indexed_billing.fee_columns(rate, self.settings),
        )
