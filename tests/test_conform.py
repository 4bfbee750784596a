"""Tests for the reporting window, scope filters and schema validation of source tables."""

from dataclasses import replace
from datetime import date

import pytest

from dialtally.plans.account import AccountSources
from dialtally.settings import DEFAULT_SETTINGS, Settings
from dialtally.sources.layouts import MissingColumnsError, SourceError
from tests import builders as build
from tests.comparison import assert_same_rows


def test_window_has_twelve_month_lookback_and_no_upper_bound(spark):
    rows = [
        build.activity(period=period)
        for period in (202412, 202501, 202513, 202801, None)
    ]
    settings = replace(DEFAULT_SETTINGS, run_date=date(2026, 1, 31))
    account = build.account(spark, settings, agent_activity=rows)
    assert_same_rows(account.activity.select("period"), [(202501,), (202801,)])


def test_window_start_date_is_inclusive(spark):
    rows = [
        build.make_log_row(day)
        for day in ("2025-02-28", "2025-03-01", "\t2025-03-01 00:00")
    ]
    account = build.account(spark, client_log=rows)
    assert_same_rows(account.recent_log.select("day"), [(date(2025, 3, 1),)] * 2)


def test_recent_log_uses_configured_date_formats(spark):
    settings = replace(DEFAULT_SETTINGS, date_formats=("dd/MM/yyyy",))
    account = build.account(
        spark, settings, client_log=[build.make_log_row("17/06/2025")]
    )
    assert_same_rows(account.recent_log.select("period"), [(202506,)])


def test_duplicate_lookup_keys_fan_out_activity_rows(spark):
    account = build.account(
        spark,
        agent_activity=[build.activity(), build.activity(product_id=build.REFI)],
        products=[{"product_id": build.ADVANCE}] * 2,
        work_orders=[
            {"product_id": build.ADVANCE, "ot": ot} for ot in (104, 104, 106, 199, None)
        ]
        + [{"product_id": build.REFI, "ot": 103}],
    )
    assert_same_rows(
        account.activity.groupBy("ot").count(), [(104, 4), (106, 2), (103, 1)]
    )


def test_new_account_requires_only_settings_changes(spark):
    settings = Settings.from_dict(
        {
            "run_date": "2026-02-01",
            "window_months": 1,
            "work_orders": [7],
            "campaigns": [{"name": "LOANS", "family": "CREDIT", "product_ids": [1, 2]}],
            "denied_activity_products": [2],
            "sales_labels": ["LOAN"],
            "campaign_aliases": {"LOAN": "LOANS"},
        }
    )
    account = build.account(
        spark,
        settings,
        agent_activity=[build.activity(product_id=1), build.activity(product_id=2)],
        agent_sales=[
            build.make_sale(campaign="loan"),
            build.make_sale(campaign="loan", period=202512),
        ],
        work_orders=[{"product_id": 1, "ot": 7}, {"product_id": 2, "ot": 7}],
    )
    assert_same_rows(account.agent_months, [("ANA", 202601, "LOANS", 10, 4, 1, 100)])


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("agent_activity", "contacts"),
        ("lead_loads", "records"),
        ("billing_entries", "ot"),
    ],
)
def test_missing_required_column_raises(spark, name, column):
    account = build.account(spark, **{name: build.table(spark, name, []).drop(column)})
    with pytest.raises(MissingColumnsError, match=f"{name} lacks {column}"):
        account.raw(name)


def test_missing_log_measure_defaults_to_zero_and_has_no_tariff(spark):
    log_df = build.table(spark, "client_log", [build.make_log_row(refi_ops=2.0)]).drop(
        "advance_ops"
    )
    account = build.account(spark, client_log=log_df)
    assert_same_rows(account.log_months.select("advance_ops", "refi_ops"), [(0, 2)])
    assert "AVANCE" not in [tariff.product for tariff in account.tariffs]
    assert account.rate is None
    assert "advance_ops" in account.rate_fault


def test_ledger_missing_amount_column_is_skipped_with_warning(spark, caplog):
    ledger_df = build.table(spark, "billing_entries", [build.make_ledger_entry()]).drop(
        "invoiced"
    )
    account = build.account(spark, billing_entries=ledger_df)
    assert account.ledger_lines.isEmpty()
    assert "invoiced" in account.ledger_fault
    assert "lacks invoiced; found: ot, client" in caplog.text


def test_ledger_client_and_portfolio_columns_are_optional(spark):
    ledger_df = build.table(spark, "billing_entries", [build.make_ledger_entry()]).drop(
        "client", "portfolio"
    )
    account = build.account(spark, billing_entries=ledger_df)
    assert_same_rows(account.billing, [(104, 202601, "", 100.0, 90.0)])


def test_unreadable_reviews_source_is_skipped(spark):
    account = build.account(spark, call_reviews=OSError("no route to host"))
    assert account.reviews.isEmpty()
    assert account.quality_fault == "call_reviews can't be read: no route to host"


def test_source_system_headers_map_to_canonical_columns(spark):
    headers = [
        "FECHA\xa0",
        "AVANCE EXTERNO Nro. Op.",
        "Pago Flexible Monto MM$",
        "No`tas",
    ]
    log_df = spark.createDataFrame([(date(2026, 1, 5), "3", 2.5, "x")], headers)
    account = build.account(spark, client_log=log_df)
    assert_same_rows(
        account.log.select("branch_id", "period", "advance_ops", "refi_amount"),
        [(None, 202601, 3.0, 2.5)],
    )


def test_reads_lookup_table_from_tsv(spark, tmp_path):
    (tmp_path / "order_map.tsv").write_text("Producto\tOT\nPAGO FLEXIBLE\t103\n")
    account = AccountSources.open(spark, str(tmp_path), DEFAULT_SETTINGS)
    assert_same_rows(account.order_map, [(103, "REFINANCIAMIENTO")])
    with pytest.raises(SourceError, match="no table products"):
        account.raw("products")
