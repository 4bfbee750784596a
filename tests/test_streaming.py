"""Test that streaming results match batch results across restarts and replayed micro-batches."""

import os
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from dialtally.operators import conform, funnel, quality
from dialtally.plans.account import AccountSources
from dialtally.plans.upkeep import start_stream
from dialtally.settings import DEFAULT_SETTINGS
from dialtally.storage import stored_table
from dialtally.streaming import workbook_intake
from dialtally.streaming.attribution import AttributionStream
from dialtally.streaming.branch_billing import BranchBillingStream
from dialtally.streaming.campaign_funnel import CampaignFunnelStream
from dialtally.streaming.headcount import HeadcountStream
from dialtally.streaming.job import await_all
from dialtally.streaming.review_scores import ReviewScoresStream
from dialtally.streaming.workbook_intake import WorkbookIngestionStream
from tests import builders as build
from tests import odd_tables
from tests.comparison import assert_same_rows
from tests.task_metrics import capture_task_metrics
from tests.workbook_builder import write_source_file, make_sheet_xml, make_workbook


class StreamJobHarness:
    """Writes input files to an inbox directory and runs a streaming job on them."""

    def __init__(self, account, base_dir):
        self.account = account
        self.inbox = base_dir / "inbox"
        self.folder = str(base_dir / "job")

    def deliver(self, **tables):
        for name, rows in tables.items():
            build.deliver(self.inbox, name, rows)

    def run(self, name):
        await_all(start_stream(name, self.account, str(self.inbox), self.folder))

    def crash(self, name):
        """Run the job and inject a failure between the table commit and the checkpoint commit."""
        add_manifest = stored_table.add_manifest

        def add_manifest_then_fail(*args):
            add_manifest(*args)
            raise OSError("made-up crash")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(stored_table, "add_manifest", add_manifest_then_fail)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                self.run(name)

    def replay(self, name, *tables):
        """Stream the edge-case tables in two batches, crashing and restarting in the second."""
        rows_by_table = odd_tables.draw()
        self.deliver(**{table: rows_by_table[table][::2] for table in tables})
        self.run(name)
        self.deliver(**{table: rows_by_table[table][1::2] for table in tables})
        self.crash(name)
        self.run(name)

    def open(self, job_class):
        return job_class(self.account.spark, self.folder, DEFAULT_SETTINGS)


@pytest.fixture
def account(spark, odd_dir):
    return AccountSources.open(spark, odd_dir, DEFAULT_SETTINGS)


@pytest.fixture
def harness(account, tmp_path):
    return StreamJobHarness(account, tmp_path)


@pytest.fixture
def plain(spark, tmp_path):
    """Return a harness whose lookup tables have unique keys, for hand-computed test cases."""
    return StreamJobHarness(build.account(spark), tmp_path)


def test_streaming_funnel_matches_batch(harness, account):
    harness.replay("funnel", "agent_activity")
    assert_same_rows(
        harness.open(CampaignFunnelStream).result(),
        funnel.aggregate_daily(account.activity),
    )


def test_files_are_processed_regardless_of_modification_time(plain):
    plain.deliver(agent_activity=[build.activity()])
    plain.run("funnel")
    plain.deliver(agent_activity=[build.activity()])
    old_mtime = datetime(2001, 1, 1).timestamp()
    os.utime(plain.inbox / "agent_activity" / "1.parquet", (old_mtime, old_mtime))
    plain.run("funnel")
    assert plain.open(CampaignFunnelStream).result().first().attempts == 20


def test_running_query_processes_new_files(plain):
    plain.deliver(call_reviews=[build.make_review()])
    inbox = str(plain.inbox)
    [query] = start_stream(
        "review-scores", plain.account, inbox, plain.folder, every="1 second"
    )
    try:
        query.processAllAvailable()
        plain.deliver(call_reviews=[build.make_review(), build.make_review(score="90")])
        query.processAllAvailable()
    finally:
        query.stop()
    scores_df = plain.open(ReviewScoresStream).result()
    assert_same_rows(scores_df.select("evaluations", "avg_score"), [(2, 85.0)])


def test_streaming_attribution_matches_batch(harness, account):
    harness.replay("attribution", "agent_activity", "agent_sales")
    assert_same_rows(harness.open(AttributionStream).result(), account.agent_months)


def test_sales_only_rows_are_retracted_when_activity_arrives(plain):
    job = plain.open(AttributionStream)
    plain.deliver(
        agent_activity=[], agent_sales=[build.make_sale(campaign="TC TITULAR")]
    )
    plain.run("attribution")
    assert_same_rows(job.result(), [("ANA", 202601, "TDC TITULAR", 0, 0, 1, 100)])
    plain.deliver(agent_activity=[build.activity()])
    plain.run("attribution")
    assert_same_rows(job.result(), [("ANA", 202601, "AVANCE", 10, 4, 1, 100)])


def test_streaming_headcount_counts_distinct_agents_and_separates_late_rows(
    harness, account
):
    harness.replay("headcount", "agent_activity")

    raw_df = account.raw("agent_activity")
    activity_df = conform.activity(
        raw_df, account.routes, DEFAULT_SETTINGS, keep=["loaded_at"]
    )
    agents = defaultdict(set)
    late_rows = defaultdict(list)
    for row in activity_df.dropna(subset="day").collect():
        if (row.loaded_at.date() - row.day).days > 7:
            late_rows[row.period, row.day].append(row)
        else:
            agents[row.period, row.day].add(row.agent)

    job = harness.open(HeadcountStream)
    expected = [
        (*key, len(agents[key]), len(late_rows[key])) for key in {*agents, *late_rows}
    ]
    assert_same_rows(job.result(), expected)
    assert_same_rows(
        job.late_rows(), [row for day_rows in late_rows.values() for row in day_rows]
    )


def test_rows_loaded_after_more_than_seven_days_are_late(plain):
    on_time_row = build.activity(loaded_at=datetime(2026, 1, 12, 23, 59))
    late_row = build.activity(agent_code="bo", loaded_at=datetime(2026, 1, 13))
    plain.deliver(agent_activity=[on_time_row, late_row, late_row])
    plain.run("headcount")
    assert_same_rows(
        plain.open(HeadcountStream).result(), [(202601, date(2026, 1, 5), 1, 2)]
    )


def test_redelivered_reviews_are_deduplicated(harness, account):
    harness.replay("review-scores", "call_reviews")
    deduplicated_df = conform.reviews(
        account.raw("call_reviews").distinct(), DEFAULT_SETTINGS
    )
    expected_df = (
        quality.normalize_agent_keys(deduplicated_df)
        .groupBy("agent", "period", "campaign")
        .agg(F.count("score"), F.avg(F.col("score").cast("double")), F.min("score"))
    )
    assert_same_rows(harness.open(ReviewScoresStream).result(), expected_df)


def test_billing_applies_corrections_and_ignores_stale_reports(harness):
    job = harness.open(BranchBillingStream)
    original = build.make_log_row(refi_amount=9000.0)
    harness.deliver(
        client_log=[original, build.make_log_row("2025-12-31", advance_ops=1.0)]
    )
    harness.run("branch-billing")
    harness.deliver(
        client_log=[
            build.make_log_row(refi_amount=500.0, loaded_at=datetime(2026, 2, 1))
        ]
    )
    harness.crash("branch-billing")
    harness.deliver(
        client_log=[original, build.make_log_row("2026-01-06", refi_amount=100.0)]
    )
    harness.run("branch-billing")

    expected = [(1, 202512, 1, 0.0, 12800.0, 12800.0), (1, 202601, 2, 6.0, 0.0, 6.0)]
    assert_same_rows(job.result(rate=40_000.0), expected)
    assert job.result(rate=None).isEmpty()


@pytest.mark.parametrize(
    ("name", "table", "row"),
    [
        ("attribution", "agent_activity", lambda n: build.activity(agent_code=f"a{n}")),
        (
            "review-scores",
            "call_reviews",
            lambda n: build.make_review(agent_code=f"a{n}"),
        ),
        ("branch-billing", "client_log", lambda n: build.make_log_row(branch_id=n)),
    ],
)
def test_micro_batch_writes_are_incremental(plain, name, table, row):
    for row_ids in (range(50), [50]):
        plain.deliver(**{table: map(row, row_ids)}, agent_sales=[])
        plain.run(name)
    output_files = Path(plain.folder).rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in output_files) == 51


def test_each_distinct_workbook_is_ingested_once(harness):
    content = make_workbook({"a": make_sheet_xml(["N"], [1], [], [2])})
    corrupt = b"made-up damage"
    write_source_file(harness.inbox, "leads", "7.xlsx", content)
    write_source_file(harness.inbox, "leads/2026", "again_8.xlsx", content)
    write_source_file(harness.inbox, "leads", "9.xlsx", corrupt)
    harness.crash("workbooks")
    harness.run("workbooks")
    write_source_file(harness.inbox, "leads", "once more 3.xlsx", content)
    write_source_file(harness.inbox, "leads", "10.xlsx", corrupt)
    write_source_file(harness.inbox, "sales", "11.xlsx", content)
    write_source_file(harness.inbox, "sales", "12.xlsx", b"")
    write_source_file(harness.inbox, "", "13.xlsx", content)
    harness.run("workbooks")
    write_source_file(harness.inbox, "sales", "14.xlsx", b"")
    harness.run("workbooks")

    job = harness.open(WorkbookIngestionStream)
    assert_same_rows(
        job.result(),
        [
            (3, "leads", "loaded", 3, 2),
            (9, "leads", "unreadable", 2, 0),
            (11, "sales", "no_sheet", 1, 0),
            (12, "sales", "unreadable", 2, 0),
            (13, "", "misplaced", 1, 0),
        ],
    )
    assert_same_rows(
        job.table("cells").read().select("row_no", "cell_text"), [(2, "1"), (4, "2")]
    )
    quarantine_df = job.table("quarantine").read().select("source", "content")
    assert_same_rows(
        quarantine_df,
        [("leads", corrupt), ("sales", content), ("sales", b""), ("", content)],
    )


def test_large_workbook_batch_bounds_task_count_and_driver_result_size(spark, tmp_path):
    num_files = 3_000
    contents = [
        make_workbook({"a": make_sheet_xml(["N"], [1], [2])}),
        b"made-up damage",
        b"",
    ]
    for file_id in range(num_files):
        write_source_file(
            tmp_path / "inbox", "leads", f"{file_id}.xlsx", contents[file_id % 3]
        )
    job = WorkbookIngestionStream(spark, str(tmp_path / "job"), DEFAULT_SETTINGS)
    with capture_task_metrics(spark) as metrics:
        await_all(job.start(str(tmp_path / "inbox"), files_per_batch=num_files))
    unreadable_rows = [(file_id, "leads", "unreadable", 1_000, 0) for file_id in (1, 2)]
    assert_same_rows(job.result(), [(0, "leads", "loaded", 1_000, 2), *unreadable_rows])
    assert metrics["tasks"] < num_files / 2
    assert (
        metrics["result_bytes"]
        < 1_000 * num_files + 50_000 * spark.sparkContext.defaultParallelism
    )


def test_each_distinct_workbook_is_ingested_once_with_shuffle_join(
    harness, monkeypatch
):
    monkeypatch.setattr(workbook_intake, "MOST_BROADCAST_KEYS", 0)
    test_each_distinct_workbook_is_ingested_once(harness)
