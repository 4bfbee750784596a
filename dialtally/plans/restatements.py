"""Restatements of previously reported months caused by late-arriving data or a new index rate."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.operators import indexed_billing, tariffs
from dialtally.operators.restatements import restatements
from dialtally.plans.account import AccountSources
from dialtally.session import cache_tables, run_concurrently
from dialtally.settings import DEFAULT_SETTINGS, Settings
from dialtally.storage.folders import new_work_folder, write_table
from dialtally.storage.report_folder import Dataset, ReportStore

# Source tables with a per-row ingestion timestamp (loaded_at).
STAMPED_TABLES = ("agent_activity", "client_log")


def report_restatements(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    earlier_date: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the closed-month metrics that have changed since an earlier run's report.

    The earlier run only includes rows loaded before ``earlier_date``, which defaults to one month
    before the run date. Both reports and the ``restatements`` table are written to ``output_dir``,
    which defaults to a new shared directory.
    """
    base_dir = output_dir or new_work_folder(spark, "restatements")
    later = AccountSources.open(spark, data_dir, settings)
    earlier = _get_account_as_of(
        later, earlier_date or _subtract_month(settings.run_date)
    )
    runs = {"earlier": earlier, "later": later}
    old, new = run_concurrently(
        spark, lambda run: _publish_and_read(runs[run], f"{base_dir}/{run}"), runs
    )
    is_closed = F.col("period").between(
        settings.first_period, earlier.settings.period(-1)
    )
    changes = restatements(old, new, later.rate, settings).filter(is_closed)
    return write_table(changes, f"{base_dir}/restatements")


def _subtract_month(day: date) -> date:
    month_end = day.replace(day=1) - timedelta(days=1)
    return month_end.replace(day=min(day.day, month_end.day))


def _get_account_as_of(account: AccountSources, run_date: date) -> AccountSources:
    def load_table(name: str) -> DataFrame:
        if name not in STAMPED_TABLES:
            return account.raw(name)
        return account.raw(name, needing=["loaded_at"]).filter(
            F.col("loaded_at") < run_date
        )

    return AccountSources(
        account.spark, load_table, replace(account.settings, run_date=run_date)
    )


def _publish_and_read(account: AccountSources, path: str) -> dict[str, DataFrame]:
    """Publish the datasets to compare and read them back. Skipped datasets are returned empty."""
    settings = account.settings
    totals = account.log_totals
    history = indexed_billing.history(account.priced_totals, account.rate, settings)
    datasets = [
        Dataset("campaign_monthly", account.campaign_months, keep_empty=True),
        Dataset(
            "tariff_billing",
            tariffs.build_statements(totals, account.tariffs, settings),
        ),
        Dataset("billing_history", history, fault=account.rate_fault),
    ]
    store = ReportStore(account.spark, path)
    with cache_tables(totals):
        store.publish(datasets, settings.run_date)
    report = store.current()
    return {
        dataset.name: (
            report.read(dataset.name)
            if dataset.name in report
            else dataset.rows.limit(0)
        )
        for dataset in datasets
    }
