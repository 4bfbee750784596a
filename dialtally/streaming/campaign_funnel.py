"""Streaming daily campaign funnel, updated as activity arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialtally.operators import conform, funnel
from dialtally.storage.stored_table import VersionedTable
from dialtally.streaming.job import StreamJob, make_latest_revision_resolver

SCHEMA = (
    "day date, campaign string,"
    " attempts bigint, contacts bigint, commitments bigint, amount bigint, revision bigint"
)


class CampaignFunnelStream(StreamJob):
    """Runs the batch aggregation on the stream. Its state is one row per day and campaign."""

    @property
    def table(self) -> VersionedTable:
        """The funnel table, partitioned by year."""
        resolve = make_latest_revision_resolver("day", "campaign")
        return VersionedTable(
            self.spark, f"{self.folder}/funnel", SCHEMA, F.year("day"), resolve
        )

    def start(self, raw_activity: DataFrame, routes: DataFrame) -> list[StreamingQuery]:
        """Start or resume the job on a stream of raw activity and the static ``product_routes``."""
        daily_funnel = funnel.aggregate_daily(
            conform.activity(raw_activity, routes, self.settings)
        )
        return [self._append_updates(daily_funnel, self.table)]

    def result(self) -> DataFrame:
        """Return the funnel per day and campaign as of the last batch."""
        return self.table.read().drop("revision")
