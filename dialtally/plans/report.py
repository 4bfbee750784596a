"""Build the operational report from the raw sources and publish it as a directory of datasets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.operators import (
    attribution,
    client_log,
    funnel,
    headcount,
    indexed_billing,
    nowcast,
    quality,
    reconciliation,
    standings,
    tariffs,
    working_time,
)
from dialtally.operators.filter_lists import build_filter_lists
from dialtally.operators.rollup import roll_up_activity
from dialtally.plans.account import AccountSources
from dialtally.session import cache_tables, run_in_background, run_concurrently
from dialtally.settings import DEFAULT_SETTINGS, Settings
from dialtally.storage.folders import checkpoint, new_work_folder
from dialtally.storage.report_folder import PUBLISHED, Dataset, Report, ReportStore

REQUIRED_TABLES = (
    "agent_activity",
    "agent_sales",
    "lead_loads",
    "client_log",
    "billing_entries",
    "products",
    "work_orders",
    "order_map",
)


def publish_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the report for ``data_dir`` and return each dataset's row count and period range.

    Replaces the report in ``output_dir``, which defaults to a new shared directory.
    """
    account = AccountSources.open(spark, data_dir, settings)
    report = publish(account, output_dir or new_work_folder(spark, "report"))
    published = report.contents().filter(F.col("status") == PUBLISHED)
    return published.select("dataset", "row_count", "first_period", "last_period")


def report_filter_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ordered values for the report's month, campaign, product and cycle filters."""
    account = AccountSources.open(spark, data_dir, settings)
    activity = funnel.aggregate_funnel(account.activity, "agent", "period", "campaign")
    activity = checkpoint(activity.drop("commitments", "amount"))
    agent_months = attribution.attribute_sales(activity, account.sales, settings)
    return _build_filter_values(
        account, activity, account.log_months, agent_months, account.billed_months
    )


def publish(
    account: AccountSources, output_dir: str, run_id: str | None = None
) -> Report:
    """Compute every dataset with usable sources and publish the report to ``output_dir``.

    Required tables are validated before anything is written. Pass the ``run_id`` of an
    interrupted run to resume it.
    """
    run_concurrently(account.spark, account.raw, REQUIRED_TABLES)
    store = ReportStore(account.spark, output_dir)
    with ReportPlan(account) as plan:
        store.publish(plan.datasets(), account.settings.run_date, run_id)
    return store.current()


class ReportPlan(ExitStack):
    """Build the report datasets from shared aggregates, cached until the ``with`` block exits.

    Activity is shuffled once into a rollup, which is reused everywhere except the daily funnel.
    Fact tables are never cached, and each aggregate is computed lazily, when a dataset that
    depends on it is written.
    """

    def __init__(self, account: AccountSources):
        super().__init__()
        self.account = account
        self.settings = account.settings

    def datasets(self) -> Iterator[Dataset]:
        """Yield all report datasets. Each can be written while the next is being planned."""
        # Errors in optional sources only surface on read, so load them without blocking the rest.
        with run_in_background(
            self.account.spark, lambda: (self.account.rate, self.account.review_totals)
        ):
            yield from self.core_datasets()
            yield from self._operations_datasets()
        yield from self._billing_datasets()
        yield self._quality_dataset()
        aggregates = (
            self._rollup,
            self._log_months,
            self._agent_months,
            self._ledger_lines,
        )
        filter_values = _build_filter_values(self.account, *aggregates)
        yield Dataset("report_filter_values", filter_values, keep_empty=True)
        yield Dataset(
            "order_map", self.account.order_map, keep_empty=True, is_attachment=True
        )

    def core_datasets(self) -> Iterator[Dataset]:
        """Yield the datasets that are always published, even when empty."""
        campaign_months = funnel.aggregate_monthly(self._rollup)
        yield Dataset(
            "campaign_monthly", campaign_months, ("period", "campaign"), keep_empty=True
        )
        leads = funnel.leads_vs_attempts(self.account.leads, campaign_months)
        yield Dataset("leads_vs_attempts", leads, ("period",), keep_empty=True)
        yield Dataset(
            "client_log_monthly", self._log_months, ("period",), keep_empty=True
        )
        yield Dataset(
            "agent_monthly", self._agent_months, ("period", "agent"), keep_empty=True
        )
        top_sellers = standings.get_top_sellers(self._sales, self._rollup)
        yield Dataset("top_agents", top_sellers, ("place",), keep_empty=True)

    def _operations_datasets(self) -> Iterator[Dataset]:
        account = self.account
        yield Dataset(
            "campaign_daily",
            funnel.aggregate_daily(account.activity),
            ("day", "campaign"),
        )
        # Rows with equal sort keys go to the same task. Salt with the partition ID to avoid skew
        # when a branch report is heavily duplicated.
        sort_keys = ("day", "branch_id", F.spark_partition_id())
        yield Dataset(
            "client_log_daily",
            client_log.build_daily_report(account.recent_log),
            sort_keys,
        )
        yield Dataset(
            "headcount_monthly",
            headcount.summarize_monthly_headcount(self._rollup),
            ("period",),
        )
        agent_times = working_time.agent_times(self._rollup, self.settings)
        yield Dataset("agent_times", agent_times, ("period", "agent"))

    def _quality_dataset(self) -> Dataset:
        totals, error = self.account.review_totals
        scores = quality.summary(totals)
        sort_keys = ("period", "grain", "member")
        return Dataset(
            "quality_report", scores, sort_keys, keep_empty=True, fault=error
        )

    def _billing_datasets(self) -> Iterator[Dataset]:
        account = self.account
        settings = self.settings
        ledger_lines = self._ledger_lines
        yield Dataset(
            "billing_reconciliation",
            reconciliation.reconcile(
                ledger_lines, self._rollup, self._log_months, settings
            ),
            ("period", "ot", "portfolio"),
            fault=account.ledger_fault,
        )
        statements = tariffs.build_statements(
            self._log_totals, account.tariffs, settings
        )
        yield Dataset("tariff_billing", statements, ("period",))

        rate, error = account.rate, account.rate_fault
        totals = self._share(account.priced_totals)
        history = indexed_billing.history(totals, rate, settings)
        yield Dataset("billing_history", history, ("period",), fault=error)
        series = indexed_billing.build_fee_series(totals, rate, settings)
        projection = nowcast.project_month_end(series, ["series"], settings.blend)
        yield Dataset("billing_nowcast", projection, fault=error)
        summary = nowcast.summary(series, rate, settings.blend)
        yield Dataset("nowcast_summary", summary, fault=error, is_attachment=True)
        if settings.publish_seasonal:
            seasonal = nowcast.project_month_end_seasonal(
                series, ["series"], settings.blend
            )
            yield Dataset(
                "account_seasonal_nowcast", seasonal, fault=error, is_attachment=True
            )

    @cached_property
    def _rollup(self) -> DataFrame:
        return self._share(roll_up_activity(self.account.activity))

    @cached_property
    def _sales(self) -> DataFrame:
        return self._share(attribution.credited_sales(self.account.sales))

    @cached_property
    def _ledger_lines(self) -> DataFrame:
        return self._share(self.account.ledger_lines)

    @cached_property
    def _agent_months(self) -> DataFrame:
        return self._share(
            attribution.attribute_sales(self._rollup, self._sales, self.settings)
        )

    @cached_property
    def _log_totals(self) -> DataFrame:
        return self._share(self.account.log_totals)

    @cached_property
    def _log_months(self) -> DataFrame:
        in_window = F.col("period") >= self.settings.first_period
        return client_log.build_monthly_report(self._log_totals.filter(in_window))

    def _share(self, df: DataFrame) -> DataFrame:
        self.enter_context(cache_tables(df))
        return df


def _build_filter_values(
    account: AccountSources,
    activity: DataFrame,
    log_months: DataFrame,
    agent_months: DataFrame,
    billed_months: DataFrame,
) -> DataFrame:
    def select_values(
        df: DataFrame, column: str, excluded: Sequence[str] = ()
    ) -> DataFrame:
        return df.select(column).filter(~F.col(column).isin(list(excluded)))

    settings = account.settings
    filter_values = {
        "activity_month": select_values(activity, "period"),
        "log_month": select_values(log_months, "period"),
        "agent_campaign": select_values(
            agent_months, "campaign", settings.unlisted_campaigns
        ),
    }
    if not account.ledger_fault:
        filter_values["billing_month"] = select_values(billed_months, "period")
        filter_values["billing_product"] = select_values(
            account.order_map, "product", settings.unlisted_products
        )
    reviews, reviews_error = account.review_totals
    if not reviews_error:
        filter_values["quality_campaign"] = select_values(reviews, "campaign")
        filter_values["quality_cycle"] = select_values(reviews, "cycle")
    return build_filter_lists(filter_values)
