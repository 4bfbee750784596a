"""Tests for report publishing: contents, failure handling and the CLI."""

import json
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dialtally.cli import main
from dialtally.plans.account import AccountSources
from dialtally.plans.catalog import discover_queries
from dialtally.plans.report import publish
from dialtally.settings import DEFAULT_SETTINGS
from dialtally.sources.layouts import MissingColumnsError
from dialtally.storage.report_folder import Dataset, ReportStore
from tests import builders as build
from tests import odd_tables
from tests.comparison import assert_same_rows
from tests.workbook_builder import write_source_file, make_sheet_xml, make_workbook

RUN_DATE = date(2026, 3, 10)


@pytest.fixture(scope="module")
def report_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("report")


@pytest.fixture(scope="module")
def report(spark, odd_dir, report_dir):
    return publish(
        AccountSources.open(spark, odd_dir, DEFAULT_SETTINGS), str(report_dir)
    )


def get_dataset_statuses(report):
    return {row.dataset: row.status for row in report.contents().collect()}


def test_published_datasets_match_query_results(spark, odd_dir, report):
    assert list(get_dataset_statuses(report).values()) == ["published"] * 15
    for name in [*get_dataset_statuses(report), "nowcast_summary"]:
        assert_same_rows(report.read(name), discover_queries()[name](spark, odd_dir))
    assert (
        report.read("order_map").filter("ot = 103").first().product
        == "REFINANCIAMIENTO"
    )
    assert datetime.fromisoformat(report.manifest["generated_at"]).tzinfo


def test_datasets_are_sorted_by_time_and_match_manifest_stats(report, report_dir):
    for entry in report.manifest["datasets"]:
        files = sorted((report_dir / entry["path"]).glob("*.json"))
        rows = [
            json.loads(line)
            for file in files
            for line in file.read_bytes().splitlines()
        ]
        sort_keys = [row.get("day") or row.get("period", 0) for row in rows]
        assert sort_keys == sorted(sort_keys), entry["dataset"]
        periods = [row["period"] for row in rows if "period" in row] or [None]
        manifest_stats = [
            entry[name] for name in ("row_count", "first_period", "last_period")
        ]
        assert manifest_stats == [len(rows), min(periods), max(periods)], entry[
            "dataset"
        ]


def test_source_failures_skip_dependent_datasets_without_stale_data(
    spark, report, report_dir
):
    tables = odd_tables.draw()
    ledger_df = build.table(spark, "billing_entries", tables["billing_entries"]).drop(
        "invoiced"
    )
    faults = {
        "call_reviews": OSError("gone"),
        "rate_responses": [],
        "billing_entries": ledger_df,
    }

    partial_report = publish(build.account(spark, **(tables | faults)), str(report_dir))

    skipped = {
        "quality_report",
        "billing_history",
        "billing_nowcast",
        "billing_reconciliation",
    }
    assert {
        name
        for name, status in get_dataset_statuses(partial_report).items()
        if status == "skipped"
    } == skipped
    with pytest.raises(KeyError):
        partial_report.read("quality_report")
    list_names = {
        row.list_name for row in partial_report.read("report_filter_values").collect()
    }
    assert list_names == {"activity_month", "log_month", "agent_campaign"}
    for name in (
        get_dataset_statuses(partial_report).keys() - skipped - {"report_filter_values"}
    ):
        assert_same_rows(partial_report.read(name), report.read(name))


def test_optional_sources_are_skipped_on_read_failure(spark, tmp_path):
    data_dir = odd_tables.write(tmp_path / "tables")
    for name in ("call_reviews", "rate_responses"):
        # Deliberately corrupt the Parquet data pages, leaving the footer intact.
        file = tmp_path / "tables" / f"{name}.parquet"
        content = file.read_bytes()
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        file.write_bytes(b"PAR1".ljust(len(content) - len(footer), b"\xff") + footer)

    partial_report = publish(
        AccountSources.open(spark, data_dir, DEFAULT_SETTINGS), str(tmp_path / "report")
    )

    reasons = {
        row.dataset: row.reason
        for row in partial_report.contents().collect()
        if row.reason
    }
    assert {
        name: reason.split(" can't be read")[0] for name, reason in reasons.items()
    } == {
        "quality_report": "call_reviews",
        "billing_history": "rate_responses",
        "billing_nowcast": "rate_responses",
    }
    assert (
        partial_report.read("report_filter_values")
        .filter("list_name LIKE 'quality%'")
        .isEmpty()
    )


def test_seasonal_nowcast_is_published_when_enabled(spark, odd_dir, report, tmp_path):
    name = "account_seasonal_nowcast"
    account = AccountSources.open(
        spark, odd_dir, replace(DEFAULT_SETTINGS, publish_seasonal=True)
    )
    seasonal_report = publish(account, str(tmp_path))
    assert name not in report
    assert_same_rows(
        seasonal_report.read(name), discover_queries()[name](spark, odd_dir)
    )
    assert_same_rows(seasonal_report.contents(), report.contents())


def test_missing_required_column_fails_before_writing(spark, tmp_path):
    leads_df = build.table(spark, "lead_loads", []).drop("records")
    with pytest.raises(MissingColumnsError):
        publish(build.account(spark, lead_loads=leads_df), str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_publish_is_atomic_and_resumes_after_failure(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    failing_df = spark.range(4).select(
        F.raise_error("made-up crash").cast("bigint").alias("id")
    )
    store.publish(
        [Dataset("a", spark.range(1)), Dataset("old", spark.range(2))], RUN_DATE
    )

    with pytest.raises(Exception, match="made-up crash"):
        store.publish(
            [Dataset("a", spark.range(3)), Dataset("b", failing_df)], RUN_DATE, "next"
        )
    row_counts_df = store.current().contents().select("dataset", "row_count")
    assert_same_rows(row_counts_df, [("a", 1), ("old", 2)])
    assert store.current().read("a").count() == 1

    # Recomputing dataset "a" would now fail, so the retry must reuse its completed output.
    store.publish(
        [Dataset("a", failing_df), Dataset("b", spark.range(4))], RUN_DATE, "next"
    )
    row_counts_df = store.current().contents().select("dataset", "row_count")
    assert_same_rows(row_counts_df, [("a", 3), ("b", 4)])


def test_reused_run_id_does_not_republish_stale_datasets(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    store.publish([Dataset("a", spark.range(1))], RUN_DATE, "nightly")
    store.publish([Dataset("a", spark.range(2))], RUN_DATE, "nightly")
    assert store.current().read("a").count() == 2


def test_empty_datasets_are_skipped_unless_keep_empty_is_set(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    empty_df = spark.range(0)
    store.publish(
        [Dataset("kept", empty_df, keep_empty=True), Dataset("other", empty_df)],
        RUN_DATE,
    )
    assert get_dataset_statuses(store.current()) == {
        "kept": "published",
        "other": "skipped",
    }
    assert store.current().read("kept").isEmpty()


def test_cli_falls_back_to_workbooks_when_database_is_unavailable(spark, tmp_path):
    day = datetime(2026, 1, 5)
    sheets = {
        "activity": make_sheet_xml(
            ["OT", "PERIODO", "FECHA", "CODIGO_USUARIO", "GESTIONES_Q", "TIPO"],
            [104, 202601, day, "ana", 50, "AVANCE"],
        ),
        "sales": make_sheet_xml(
            ["CODIGO_USUARIO", "PERIODO", "Q", "TIPO"], ["ANA", 202601, 3, "TDC"]
        ),
        "quality": make_sheet_xml(
            ["FECHA_GESTION", "NOTA", "TIPO"], [day, 87.125, "avance"]
        ),
        "leads": make_sheet_xml(
            ["PERIODO", "ID_PRODUCTO", "ID_CARGA_ARCHIVO", "nREGISTROS"],
            [202601, 325, 7, 400],
        ),
        "client_log": make_sheet_xml(["FECHA", "AVANCE EXTERNO Nro. Op."], [day, 2]),
        "billing": make_sheet_xml(
            [
                "OT",
                "AÑO DEL SERVICIO",
                "MES DEL SERVICIO",
                "IMPTE PROVISION",
                "IMPTE FACT. REAL",
            ],
            [104, 2026, "1. Enero", 100.5, 90],
        ),
    }
    for source, sheet_xml in sheets.items():
        write_source_file(
            tmp_path / "copies", source, "copy.xlsx", make_workbook({"base": sheet_xml})
        )
    # Use a fake JDBC URL to simulate an unreachable database.
    (tmp_path / "database.json").write_text(json.dumps({"url": "jdbc:nowhere:sources"}))

    extract_args = [
        f"--tables={build.write_tables(tmp_path / 'lookups')}",
        f"--database={tmp_path / 'database.json'}",
        f"--workbooks={tmp_path / 'copies'}",
        f"--output={tmp_path / 'landed'}",
    ]
    publish_args = [
        f"--tables={tmp_path / 'landed'}",
        f"--output={tmp_path / 'report'}",
    ]
    assert main(["extract", *extract_args, f"--run-date={RUN_DATE}"]) == 0
    assert main(["publish", *publish_args, f"--run-date={RUN_DATE}"]) == 0

    report = ReportStore(spark, str(tmp_path / "report")).current()
    assert_same_rows(
        report.read("agent_monthly"), [("ANA", 202601, "AVANCE", 50, 0, 3, 0)]
    )
    assert_same_rows(report.read("leads_vs_attempts"), [(202601, 400, 50)])
    assert_same_rows(
        report.read("quality_report"), [("campaign", 202601, "AVANCE", "ALL", 87.13, 1)]
    )
    [row] = report.read("billing_reconciliation").collect()
    assert row.label == "AVANCE | OT 104"
    assert (row.provision, row.attempts, row.client_ops) == (100, 50, 2)


def test_cli_runs_query_with_settings_file(spark, tmp_path):
    data_dir = build.write_tables(
        tmp_path / "tables", lead_loads=[build.make_lead(load_kind=3)]
    )
    (tmp_path / "settings.json").write_text('{"load_kinds": [3]}')
    query_args = ["query", "leads_monthly", f"--run-date={RUN_DATE}"]
    query_args += [f"--settings={tmp_path / 'settings.json'}"]
    output_dir = tmp_path / "leads"
    assert main([*query_args, f"--tables={data_dir}", f"--output={output_dir}"]) == 0
    assert_same_rows(spark.read.parquet(str(output_dir)), [(202601, 50)])
    assert main([*query_args, f"--tables={tmp_path}"]) == 1


def test_cli_lists_all_queries(capsys):
    assert main(["list"]) == 0
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(discover_queries())
