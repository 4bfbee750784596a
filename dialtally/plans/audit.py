"""Data quality checks on the raw source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.operators import audit, working_time
from dialtally.plans.account import AccountSources
from dialtally.session import run_concurrently
from dialtally.settings import DEFAULT_SETTINGS, Settings
from dialtally.sources.layouts import LEDGER_VALUE_COLUMNS
from dialtally.storage.folders import new_work_folder, write_table


def rejected_rows(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Count the raw rows of the six source tables by outcome and quarantine the rejected rows.

    Rejected rows are written with their outcome to ``<quarantine_dir>/<table>``.
    ``quarantine_dir`` defaults to a new shared directory.
    """
    account = AccountSources.open(spark, data_dir, settings)
    load_raw, routes = account.raw, account.routes
    outcomes_by_table = {
        "agent_activity": audit.activity_outcomes(
            load_raw("agent_activity"), routes, settings
        ),
        "lead_loads": audit.lead_outcomes(
            load_raw("lead_loads"), account.client_products, settings
        ),
        "agent_sales": audit.sales_outcomes(load_raw("agent_sales"), settings),
        "call_reviews": audit.review_outcomes(load_raw("call_reviews"), settings),
        "client_log": audit.log_outcomes(load_raw("client_log"), settings),
        "billing_entries": audit.billing_outcomes(
            load_raw("billing_entries", LEDGER_VALUE_COLUMNS), settings
        ),
    }
    output_dir = quarantine_dir or new_work_folder(spark, "quarantine")

    def quarantine_and_count(name: str) -> DataFrame:
        rejected = write_table(
            outcomes_by_table[name].filter(F.col("outcome") != audit.OUTCOME_KEPT),
            f"{output_dir}/{name}",
        )
        return audit.count_outcomes(load_raw(name), rejected).select(
            F.lit(name).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, quarantine_and_count, outcomes_by_table),
    )


def activity_double_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how much duplicate rows and duplicate product keys inflate the reported funnel."""
    account = AccountSources.open(spark, data_dir, settings)
    return audit.audit_double_counting(
        account.raw("agent_activity"), account.routes, settings
    )


def campaign_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each raw campaign label in the sales data with its normalised form and volume."""
    account = AccountSources.open(spark, data_dir, settings)
    return audit.audit_campaign_labels(account.raw("agent_sales"), settings)


def shift_units(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Infer the shift length unit per month and product to detect where the dialler changed it."""
    account = AccountSources.open(spark, data_dir, settings)
    return working_time.infer_shift_units_by_product(account.raw("agent_activity"))
