"""Tariff-based and inflation-indexed billing queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtally.operators import client_log, indexed_billing, rates, tariffs
from dialtally.plans.account import AccountSources
from dialtally.settings import DEFAULT_SETTINGS, Settings
from dialtally.storage.folders import checkpoint


def tariff_billing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build monthly statements from tariff-priced operations plus fixed fees."""
    account = AccountSources.open(spark, data_dir, settings)
    return _build_statements(account, account.log)


def tariff_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flatten statement lines into operation counts and billed pesos per month and product."""
    account = AccountSources.open(spark, data_dir, settings)
    return tariffs.explode_statement_lines(_build_statements(account, account.log))


def tariff_vs_invoiced(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile tariff revenue with invoiced ledger amounts to find under- and over-billing."""
    account = AccountSources.open(spark, data_dir, settings)
    statements = _build_statements(account, account.recent_log)
    return tariffs.compare_with_invoiced(statements, account.billing, account.order_map)


def rate_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse the index rate from each stored response and flag whether it is usable."""
    account = AccountSources.open(spark, data_dir, settings)
    return rates.parse_responses(account.raw("rate_responses"), settings).drop(
        "requested_day"
    )


def rate_as_of(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the effective index rate and its source for each day up to the run date."""
    account = AccountSources.open(spark, data_dir, settings)
    return rates.resolve_daily_rates(account.raw("rate_responses"), settings)


def billing_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly index-linked fees at the current rate; empty if no rate is available."""
    account = AccountSources.open(spark, data_dir, settings)
    totals = checkpoint(
        account.priced_totals.select("period", "days", *settings.indexed_measures)
    )
    return indexed_billing.history(totals, account.rate, settings)


def indexed_billing_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute daily index-linked fees at the current rate, with month-to-date totals."""
    account = AccountSources.open(spark, data_dir, settings)
    return indexed_billing.compute_daily_fees(
        account.priced_log, account.rate, settings
    )


def billing_at_daily_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each branch's monthly fee at daily rates with its fee at the current rate."""
    account = AccountSources.open(spark, data_dir, settings)
    daily_rates = rates.resolve_daily_rates(account.raw("rate_responses"), settings)
    return indexed_billing.compute_fees_at_daily_rates(
        account.priced_log, daily_rates, account.rate, settings
    )


def _build_statements(account: AccountSources, log: DataFrame) -> DataFrame:
    return tariffs.build_statements(
        client_log.aggregate_by_month(log), account.tariffs, account.settings
    )
