"""Conformed source tables: typed, normalised and filtered to the account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtally.plans.account import AccountSources
from dialtally.settings import DEFAULT_SETTINGS, Settings


def clean_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return agent activity in the reporting window, enriched with work order and campaign."""
    account = AccountSources.open(spark, data_dir, settings)
    return account.activity


def clean_leads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return eligible lead loads for the client's products in the reporting window."""
    account = AccountSources.open(spark, data_dir, settings)
    return account.leads


def clean_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return agent sales for the reported campaigns in the reporting window."""
    account = AccountSources.open(spark, data_dir, settings)
    return account.sales


def clean_reviews(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return call reviews closed in the reporting window, attributed to the month of the call."""
    account = AccountSources.open(spark, data_dir, settings)
    return account.reviews


def clean_client_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all client log rows with a valid date, filling missing measures with 0."""
    account = AccountSources.open(spark, data_dir, settings)
    return account.log


def clean_billing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the client's ledger entries for service months in the reporting window."""
    account = AccountSources.open(spark, data_dir, settings)
    return account.billing
