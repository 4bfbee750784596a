"""Reconciliation of the billing ledger, call centre activity and the client log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtally.operators import client_log, reconciliation
from dialtally.plans.account import AccountSources
from dialtally.settings import DEFAULT_SETTINGS, Settings


def billing_by_order(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ledger row count, provision and invoiced total per work order, month and portfolio."""
    account = AccountSources.open(spark, data_dir, settings)
    return account.ledger_lines


def activity_by_order(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate funnel metrics and agent counts per work order and month, billed or not."""
    account = AccountSources.open(spark, data_dir, settings)
    return reconciliation.aggregate_activity_by_order(account.activity)


def billing_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join ledger totals, funnel metrics and client counts per work order, month and portfolio."""
    account = AccountSources.open(spark, data_dir, settings)
    return reconciliation.reconcile(
        account.ledger_lines, account.activity, account.log_months, settings
    )


def billing_variance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare invoiced and provisioned amounts per work order and month."""
    account = AccountSources.open(spark, data_dir, settings)
    return reconciliation.variance(account.ledger_lines)


def reconciliation_drilldown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the daily client log metrics for each reconciled work order and month."""
    account = AccountSources.open(spark, data_dir, settings)
    daily_log = client_log.build_daily_report(account.recent_log)
    return reconciliation.build_daily_drilldown(
        account.billed_months, daily_log, settings
    )


def sales_count_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare three sales counts: commitments, credited units and client-reported operations."""
    account = AccountSources.open(spark, data_dir, settings)
    return reconciliation.compare_sales_counts(
        account.campaign_months, account.sales, account.log_months, settings
    )
