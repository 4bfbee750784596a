"""Account source tables, plus the conformed tables and aggregates shared across queries."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from dialtally.operators import (
    attribution,
    client_log,
    conform,
    funnel,
    quality,
    rates,
    reconciliation,
)
from dialtally.operators.skew import broadcast_if_small
from dialtally.settings import Settings, Tariff
from dialtally.small_tables import empty_table
from dialtally.sources.layouts import (
    TABLE_SCHEMAS,
    LEDGER_VALUE_COLUMNS,
    OPTIONAL_TABLES,
    UNBOUND,
    SourceError,
    summarize_error,
    require_columns,
)
from dialtally.sources.tables import Loader, make_folder_loader, load_table
from dialtally.storage.folders import checkpoint

logger = logging.getLogger(__name__)

# Errors raised when a source opens successfully but fails once a Spark job reads its rows.
JOB_ERRORS = (Py4JJavaError, PySparkException)


class AccountSources:
    """Lazily loads source tables and validates their columns.

    An invalid required source raises ``SourceError``. Call quality, the ledger and index-linked
    billing are optional and can be skipped instead. In that case their inputs are empty, a
    warning is logged, and the corresponding ``_fault`` property returns the reason.
    """

    def __init__(self, spark: SparkSession, loader: Loader, settings: Settings):
        self.spark = spark
        self.settings = settings
        self._load = loader
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings
    ) -> AccountSources:
        """Create an instance that reads its source tables from ``data_dir``."""
        return cls(spark, make_folder_loader(spark, data_dir), settings)

    def raw(self, name: str, needing: Sequence[str] = ()) -> DataFrame:
        """Return a raw source table, also requiring the optional columns listed in ``needing``."""
        if name not in self._tables:
            self._tables[name] = load_table(self._load, name)
        require_columns(name, self._tables[name].columns, needing)
        return self._tables[name]

    @cached_property
    def quality_fault(self) -> str | None:
        """The reason call reviews are unusable, or None."""
        return self._fault_in("call_reviews", affecting="call quality")

    @cached_property
    def ledger_fault(self) -> str | None:
        """The reason the ledger is unusable (e.g. no amount or service month columns), or None."""
        return self._fault_in(
            "billing_entries", LEDGER_VALUE_COLUMNS, affecting="the ledger"
        )

    @cached_property
    def rate_fault(self) -> str | None:
        """The reason index-linked billing can't be computed, or None."""
        return self._rate_and_fault[1]

    @cached_property
    def routes(self) -> DataFrame:
        """The mapping from each reported product to its work orders and campaign."""
        return conform.product_routes(
            self.raw("products"), self.raw("work_orders"), self.settings
        )

    @cached_property
    def client_products(self) -> DataFrame:
        """All the client's product IDs, with a broadcast hint if small enough."""
        return broadcast_if_small(
            conform.client_products(self.raw("products"), self.settings)
        )

    @cached_property
    def activity(self) -> DataFrame:
        """Conformed agent activity."""
        raw = self.raw("agent_activity")
        if {"ot", "campaign"} <= set(raw.columns):
            return conform.conform_classified_activity(raw, self.settings)
        return conform.activity(raw, self.routes, self.settings)

    @cached_property
    def leads(self) -> DataFrame:
        """Conformed lead loads."""
        return conform.leads(
            self.raw("lead_loads"), self.client_products, self.settings
        )

    @cached_property
    def sales(self) -> DataFrame:
        """Conformed sales."""
        return conform.sales(self.raw("agent_sales"), self.settings)

    @cached_property
    def reviews(self) -> DataFrame:
        """Conformed call reviews; empty if ``quality_fault`` is set."""
        raw = self._raw_unless(self.quality_fault, "call_reviews")
        return conform.reviews(raw, self.settings)

    @cached_property
    def log(self) -> DataFrame:
        """The full history of the conformed client log."""
        return conform.client_log(self.raw("client_log"), self.settings)

    @cached_property
    def priced_log(self) -> DataFrame:
        """The ``log``, excluding rows from files missing a measure used in index-linked billing."""
        raw = self.raw("client_log")
        if UNBOUND not in raw.columns:
            return self.log
        complete_rows = raw.filter(~conform.lacks(raw, *self.settings.indexed_measures))
        return conform.client_log(complete_rows, self.settings)

    @cached_property
    def recent_log(self) -> DataFrame:
        """The conformed client log within the rolling window."""
        return conform.conform_recent_client_log(self.raw("client_log"), self.settings)

    @cached_property
    def billing(self) -> DataFrame:
        """Conformed ledger entries; empty if ``ledger_fault`` is set."""
        raw = self._raw_unless(self.ledger_fault, "billing_entries")
        return conform.billing(raw, self.settings)

    @cached_property
    def order_map(self) -> DataFrame:
        """The mapping from each work order to its billed product."""
        return conform.order_map(self.raw("order_map"), self.settings)

    @cached_property
    def rate(self) -> float | None:
        """The index rate in effect on the run date; None if ``rate_fault`` is set."""
        return self._rate_and_fault[0]

    @cached_property
    def tariffs(self) -> list[Tariff]:
        """The tariffs whose measure column is present in the client log."""
        log_columns = self.raw("client_log").columns
        return [
            tariff for tariff in self.settings.tariffs if tariff.measure in log_columns
        ]

    @cached_property
    def campaign_months(self) -> DataFrame:
        """Funnel metrics per month and campaign."""
        return funnel.aggregate_monthly(self.activity)

    @cached_property
    def tallies(self) -> DataFrame:
        """Effort and sales totals per agent, month and label, used as input to attribution."""
        return attribution.aggregate_agent_totals(self.activity, self.sales)

    @cached_property
    def agent_months(self) -> DataFrame:
        """Effort and attributed sales per agent, month and campaign."""
        return attribution.attribute_sales(self.activity, self.sales, self.settings)

    @cached_property
    def log_totals(self) -> DataFrame:
        """Unadjusted monthly totals over the full history of the client log."""
        return client_log.aggregate_by_month(self.log)

    @cached_property
    def priced_totals(self) -> DataFrame:
        """Unadjusted monthly totals of ``priced_log``."""
        return client_log.aggregate_by_month(self.priced_log)

    @cached_property
    def review_totals(self) -> tuple[DataFrame, str | None]:
        """Eagerly computed review totals (``score_total_aggs``) and the failure reason, if any.

        The DataFrame is empty on failure.
        """
        totals = quality.review_totals(self.reviews)
        try:
            return checkpoint(totals), self.quality_fault
        except JOB_ERRORS as error:
            return totals.limit(0), _skip_unreadable_source(
                "call_reviews", error, affecting="call quality"
            )

    @cached_property
    def log_months(self) -> DataFrame:
        """Monthly client-reported counts within the rolling window."""
        return client_log.build_monthly_report(
            client_log.aggregate_by_month(self.recent_log)
        )

    @cached_property
    def ledger_lines(self) -> DataFrame:
        """Ledger totals per mapped work order, month and portfolio."""
        return reconciliation.ledger_lines(
            self.billing, broadcast_if_small(self.order_map)
        )

    @cached_property
    def billed_months(self) -> DataFrame:
        """The mapped work orders and months that have ledger entries."""
        return reconciliation.billed_months(self.billing, self.order_map)

    @cached_property
    def _rate_and_fault(self) -> tuple[float | None, str | None]:
        section = "index-linked billing"
        skip_reason = self._fault_in(
            "client_log", self.settings.indexed_measures, affecting=section
        )
        skip_reason = skip_reason or self._fault_in("rate_responses", affecting=section)
        if skip_reason:
            return None, skip_reason
        try:
            rate = rates.get_current_rate(self.raw("rate_responses"), self.settings)
        except JOB_ERRORS as error:
            return None, _skip_unreadable_source(
                "rate_responses", error, affecting=section
            )
        if rate is None:
            return None, _log_skipped(
                section, f"no rate is in force on {self.settings.run_date}"
            )
        return rate, None

    def _fault_in(
        self, name: str, needing: Sequence[str] = (), *, affecting: str
    ) -> str | None:
        """Validate a source for one report section and return the failure reason, if any.

        A required source that can't be opened still raises ``SourceError``.
        """
        if name not in OPTIONAL_TABLES:
            self.raw(name)
        try:
            self.raw(name, needing)
        except SourceError as error:
            return _log_skipped(affecting, str(error))
        return None

    def _raw_unless(self, skip_reason: str | None, name: str) -> DataFrame:
        return (
            empty_table(self.spark, TABLE_SCHEMAS[name].schema)
            if skip_reason
            else self.raw(name)
        )


def _skip_unreadable_source(name: str, error: Exception, *, affecting: str) -> str:
    return _log_skipped(affecting, f"{name} can't be read: {summarize_error(error)}")


def _log_skipped(section: str, reason: str) -> str:
    logger.warning("Leaving out %s: %s", section, reason)
    return reason
