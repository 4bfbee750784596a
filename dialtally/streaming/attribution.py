"""Streaming sales attribution over independently arriving activity and sales."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialtally.operators import attribution, conform
from dialtally.operators.attribution import (
    AGENT_MONTH_KEYS,
    EFFORT_MEASURES,
    SALES_MEASURES,
    TOTALLED_MEASURES,
)
from dialtally.settings import Settings
from dialtally.storage.stored_table import VersionedTable
from dialtally.streaming.job import StreamJob, make_latest_revision_resolver

SCHEMA = (
    "agent string, period int, campaign string,"
    " attempts bigint, contacts bigint, units bigint, amount bigint, revision bigint"
)


class AttributionStream(StreamJob):
    """Aggregates the union of both streams, so neither has to wait for the other.

    The state is one row of sums per agent and month. Each update writes a new revision of all
    rows for that agent and month, which also retracts earlier sales-only rows.
    """

    @property
    def table(self) -> VersionedTable:
        """The attribution table, partitioned by month."""
        path = f"{self.folder}/attribution"
        return VersionedTable(
            self.spark,
            path,
            SCHEMA,
            resolve=make_latest_revision_resolver(*AGENT_MONTH_KEYS),
        )

    def start(
        self, raw_activity: DataFrame, raw_sales: DataFrame, routes: DataFrame
    ) -> list[StreamingQuery]:
        """Start or resume the job on two raw streams and the static ``product_routes``."""
        activity = conform.activity(raw_activity, routes, self.settings)
        sales = conform.sales(raw_sales, self.settings)
        totals = _aggregate_agent_tallies(
            attribution.union_effort_and_sales(activity, sales), self.settings
        )
        allocate_sales = partial(
            attribution.allocate_proportionally, settings=self.settings
        )
        return [self._append_updates(totals, self.table, allocate_sales)]

    def result(self) -> DataFrame:
        """Return effort and attributed sales per agent, month and campaign as of the last batch."""
        return self.table.read().drop("revision")


def _aggregate_agent_tallies(df: DataFrame, settings: Settings) -> DataFrame:
    """Compute the streaming equivalent of ``aggregate_agent_totals``.

    A stream can't use a window function to sum across an agent's campaigns. The settings list all
    campaign labels that conformed rows can have, so one state row holds them all.
    """

    def campaign_totals(campaign: str) -> Column:
        in_campaign = F.col("campaign") == campaign
        measures = (
            F.sum(F.when(in_campaign, F.col(name))).alias(name)
            for name in EFFORT_MEASURES + SALES_MEASURES
        )
        return F.struct(F.lit(campaign).alias("campaign"), *measures)

    return (
        df.groupBy(*AGENT_MONTH_KEYS)
        .agg(
            F.array(*map(campaign_totals, settings.agent_campaigns)).alias("labels"),
            *(F.sum(name).alias(f"total_{name}") for name in TOTALLED_MEASURES),
        )
        .select("*", F.inline("labels"))
        .drop("labels")
        .dropna(how="all", subset=["attempts", "units"])
    )
