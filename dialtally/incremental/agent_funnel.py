"""Funnel metrics per agent, month and campaign, updated incrementally with each load."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.functions.columns import sum_columns
from dialtally.operators import funnel
from dialtally.operators.conform import FUNNEL_MEASURES
from dialtally.storage.stored_table import BatchId, VersionedTable

logger = logging.getLogger(__name__)

KEYS = ("agent", "period", "campaign")
SCHEMA = (
    "agent string, period int, campaign string, attempts bigint, contacts bigint,"
    " commitments bigint, amount bigint, first_load bigint, last_load bigint"
)


class AgentFunnel:
    """Persisted funnel table that tracks the first and last load contributing to each row."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, SCHEMA, resolve=_aggregate_loads)

    def add(self, activity: DataFrame, load_id: int) -> None:
        """Merge a load of conformed activity, skipping it if it has already been applied.

        Late data of any age is accepted, and only the affected months are rewritten. Load ids
        should increase over time, but loads may arrive out of order.
        """
        batch_id = BatchId(f"load-{load_id}")
        if self.table.has_applied(batch_id):
            logger.warning(
                "Skipping load %s, which %s has already", load_id, self.table.path
            )
            return
        load_cols = dict.fromkeys(("first_load", "last_load"), F.lit(load_id))
        self.table.merge(
            funnel.aggregate_funnel(activity, *KEYS).withColumns(load_cols), batch_id
        )

    def since(self, load_id: int) -> DataFrame:
        """Return the stored funnel with each row's change ``status`` since the given load."""
        status = (
            F.when(F.col("last_load") <= load_id, "unchanged")
            .when(F.col("first_load") > load_id, "inserted")
            .otherwise("updated")
        )
        return self.table.read().select(*KEYS, *FUNNEL_MEASURES, status.alias("status"))


def _aggregate_loads(loads: DataFrame) -> DataFrame:
    return loads.groupBy(*KEYS).agg(
        *sum_columns(*FUNNEL_MEASURES),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )
