"""Physical plan checks for performance problems that only appear at scale."""

import re
from collections import defaultdict

import pytest

from dialtally.operators.conform import FUNNEL_COUNTS
from dialtally.plans.account import AccountSources
from dialtally.plans.catalog import discover_queries
from dialtally.plans.report import publish
from dialtally.settings import DEFAULT_SETTINGS
from dialtally.sources.tables import make_folder_loader

QUERIES = discover_queries()

# Matches Cartesian and nested loop joins, Python UDFs, and single-partition windows.
UNSCALABLE_PLAN_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|EvalPython"
    r"|Window .*\n(?:.*Sort .*\n)?.*Exchange SinglePartition"
)


def get_physical_plan(spark, name, data_dir):
    return (
        QUERIES[name](spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    )


def find_table_scan(plan, table_name):
    [scan] = [line for line in plan.splitlines() if f"{table_name}.parquet" in line]
    return scan


@pytest.fixture
def all_plans(cluster_like, small_dir, monkeypatch):
    """Return a function that captures the plans of a query's checkpoints, writes and result."""
    dataframe_cls = type(cluster_like.range(0))
    plans_by_query = defaultdict(list)
    checkpoint = dataframe_cls.checkpoint
    get_writer = dataframe_cls.write.fget

    def record_plan(df):
        # Local properties are inherited by any threads the query starts.
        query_name = cluster_like.sparkContext.getLocalProperty("query")
        plans_by_query[query_name].append(
            df._jdf.queryExecution().executedPlan().toString()
        )
        return df

    def capture_plans(name):
        cluster_like.sparkContext.setLocalProperty("query", name)
        record_plan(QUERIES[name](cluster_like, small_dir))
        return plans_by_query[name]

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: checkpoint(record_plan(df))
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: get_writer(record_plan(df)))
    )
    return capture_plans


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plans_have_no_unscalable_operators(all_plans, side_by_side, name):
    plans = "\n".join(side_by_side(all_plans))
    assert ".parquet" in plans
    assert not re.search(UNSCALABLE_PLAN_PATTERN, plans)


@pytest.mark.parametrize(
    "name",
    [
        "agent_times",
        "agent_productivity",
        "agent_scorecard",
        "agent_segments",
        "report_filter_values",
    ],
)
def test_agent_activity_is_scanned_once(all_plans, side_by_side, name):
    assert find_table_scan("\n".join(side_by_side(all_plans)), "agent_activity")


def test_publish_avoids_redundant_source_scans(spark, small_dir, tmp_path):
    load_table = make_folder_loader(spark, small_dir)
    expected = {
        "agent_activity": 2,
        "agent_sales": 1,
        "call_reviews": 1,
        "billing_entries": 1,
    }
    scan_counters = {name: spark.sparkContext.accumulator(0) for name in expected}

    def load_with_scan_counter(name):
        def count_scan(batches):
            scan_counters[name].add(1)
            yield from batches

        df = load_table(name)
        return df.mapInArrow(count_scan, df.schema) if name in expected else df

    publish(
        AccountSources(spark, load_with_scan_counter, DEFAULT_SETTINGS), str(tmp_path)
    )
    assert {name: counter.value for name, counter in scan_counters.items()} == expected


def test_funnel_scan_pushes_down_filters_and_prunes_columns(cluster_like, small_dir):
    scan = find_table_scan(
        get_physical_plan(cluster_like, "campaign_monthly", small_dir), "agent_activity"
    )
    assert "GreaterThanOrEqual(period,202503)" in scan
    assert "In(product_id" in scan
    scanned_columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert scanned_columns == [
        "period",
        "product_id",
        *FUNNEL_COUNTS,
        "committed_amount",
    ]


def test_client_log_date_filter_is_pushed_down(cluster_like, small_dir):
    scan = find_table_scan(
        get_physical_plan(cluster_like, "client_log_monthly", small_dir), "client_log"
    )
    assert "GreaterThanOrEqual(log_date,2025-03-01)" in scan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_activity", 0),
        ("log_header_binding", 0),
        ("campaign_daily", 1),
        ("quality_report", 1),
        ("tariff_billing", 1),
        ("extract_log_monthly", 1),
        ("agent_monthly", 2),
        ("lossless_allocation", 2),
        ("seasonal_nowcast", 2),
    ],
)
def test_fact_tables_have_no_redundant_shuffles(
    cluster_like, small_dir, name, shuffles
):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)",
        get_physical_plan(cluster_like, name, small_dir),
    )
    # The shuffle on product_id only involves the two small lookup tables.
    assert len([key for key in shuffle_keys if key != "product_id"]) == shuffles
    assert shuffle_keys.count("product_id") <= 1
