"""Queries that validate and load source extracts with schema drift in their headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.operators import client_log, conform, reconciliation
from dialtally.operators.skew import broadcast_if_small
from dialtally.plans.account import AccountSources
from dialtally.settings import DEFAULT_SETTINGS, Settings
from dialtally.sources import extracts
from dialtally.storage.folders import new_work_folder


def log_header_binding(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map each measure to its source column in each client log extract."""
    account = AccountSources.open(spark, data_dir, settings)
    bindings = extracts.bindings(account.raw("source_extracts"), extracts.LOG_FIELDS)
    return bindings.withColumnRenamed("field", "measure")


def pattern_header_binding(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map each field to its source column in each ledger or lead extract."""
    account = AccountSources.open(spark, data_dir, settings)
    return extracts.bindings(account.raw("source_extracts"), extracts.PATTERN_FIELDS)


def extract_schema_check(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    findings_dir: str | None = None,
) -> DataFrame:
    """Return each extract's schema check result (ok, partial, skip or fail) and missing fields.

    The results and source headers are written to ``findings_dir``, by default a new shared
    directory. A warning points there if any extract fails or causes an output to be skipped.
    """
    account = AccountSources.open(spark, data_dir, settings)
    output_dir = findings_dir or new_work_folder(spark, "extract-findings")
    findings = extracts.record_findings(
        account.raw("source_extracts"), settings, output_dir
    )
    return findings.drop("headers")


def extract_log_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate each client log extract by month within the reporting window."""
    account = AccountSources.open(spark, data_dir, settings)
    raw_df = extracts.raw_rows(
        account.raw("source_extracts"), "client_log", settings, keep=["extract_id"]
    )
    log = conform.client_log(raw_df, settings, keep=["extract_id"])
    totals = client_log.aggregate_by_month(
        log.filter(F.col("day") >= settings.first_day), "extract_id"
    )
    return totals.select(
        "extract_id", "period", "days", *client_log.truncated_measures()
    )


def extract_billing_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate all usable ledger extracts by work order, month and portfolio."""
    account = AccountSources.open(spark, data_dir, settings)
    raw_df = extracts.raw_rows(account.raw("source_extracts"), "billing", settings)
    mapped_orders = broadcast_if_small(account.order_map.select("ot"))
    return reconciliation.ledger_lines(conform.billing(raw_df, settings), mapped_orders)
