"""Example-based tests for rates, tariffs, reconciliation and scenarios."""

from datetime import date

import pytest

from dialtally.operators import indexed_billing, levers, reconciliation, tariffs
from dialtally.plans import campaigns
from dialtally.plans.levers import scenario_uplift
from dialtally.settings import DEFAULT_SETTINGS
from tests import builders as build
from tests.comparison import assert_same_rows


def make_response_fields(day: int, response_id: int = 1) -> dict:
    return {"requested_day": date(2026, 3, day), "response_id": response_id}


@pytest.mark.parametrize(
    ("responses", "rate"),
    [
        (
            [
                build.make_primary_response("39000", **make_response_fields(3)),
                build.make_secondary_response(5, **make_response_fields(10)),
            ],
            39000,
        ),
        (
            [
                build.make_primary_response("39000", **make_response_fields(2)),
                build.make_secondary_response(5, **make_response_fields(10)),
            ],
            5,
        ),
        (
            [
                build.make_primary_response("40.844"),
                build.make_primary_response("40.844,5", **make_response_fields(8)),
            ],
            40844.5,
        ),
        (
            [
                build.make_primary_response("39000", **make_response_fields(9, 2)),
                build.make_primary_response(**make_response_fields(9, 1)),
            ],
            39000,
        ),
        (
            [
                build.make_primary_response(**make_response_fields(11)),
                build.make_secondary_response(5, **make_response_fields(9)),
            ],
            None,
        ),
    ],
    ids=["week-old", "too-old", "implausible", "retried", "none-in-force"],
)
def test_selects_effective_rate(spark, responses, rate):
    assert build.account(spark, rate_responses=responses).rate == rate


def test_statement_sums_lines_before_converting_to_whole_pesos(spark):
    log_rows = [build.make_log_row(advance_ops=1.0, insurance_ops=1.0, refi_ops=1.9)]
    account = build.account(spark, client_log=log_rows)
    statement = tariffs.build_statements(
        account.log_totals, account.tariffs, DEFAULT_SETTINGS
    ).first()
    assert [line.billed for line in statement.lines] == [
        15439,
        12974,
        15198,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    assert (statement.subtotal, statement.total) == (43610, 18043610)


def test_statement_without_measures_bills_only_fixed_fees(spark):
    totals_df = build.account(spark, client_log=[build.make_log_row()]).log_totals
    statements_df = tariffs.build_statements(totals_df, [], DEFAULT_SETTINGS)
    assert_same_rows(statements_df, [(202601, 1, [], 0, 18_000_000, 18_000_000)])


def test_indexed_fees(spark):
    log_rows = [
        build.make_log_row(
            refi_ops=10.0, refi_amount=1e6, advance_ops=5.0, advance_amount=2e6
        )
    ]
    totals_df = build.account(spark, client_log=log_rows).log_totals
    fees = indexed_billing.history(totals_df, 40_000.0, DEFAULT_SETTINGS).first()
    assert (fees.refi_fee, fees.advance_fee, fees.total_fee) == (
        136_000,
        89_000,
        225_000,
    )
    assert indexed_billing.history(totals_df, None, DEFAULT_SETTINGS).isEmpty()


def test_funnel_and_client_metrics_repeat_for_each_portfolio(spark):
    account = build.account(
        spark,
        billing_entries=[
            build.make_ledger_entry(portfolio=name) for name in ("North", " ", None)
        ],
        agent_activity=[build.activity(attempts=100)],
        client_log=[build.make_log_row(advance_ops=1.6)] * 2,
    )
    reconciled_df = reconciliation.reconcile(
        account.ledger_lines, account.activity, account.log_months, DEFAULT_SETTINGS
    )
    assert_same_rows(
        reconciled_df.select("label", "attempts", "client_ops"),
        [("North | OT 104", 100, 3), ("AVANCE | OT 104", 100, 3)],
    )


def test_scenario_can_target_single_work_order(spark, tmp_path):
    data_dir = build.write_tables(
        tmp_path,
        billing_entries=[
            build.make_ledger_entry(ot=103),
            build.make_ledger_entry(ot=104),
        ],
        agent_activity=[build.activity(), build.activity(product_id=build.REFI)],
        client_log=[build.make_log_row(advance_ops=10.0, refi_ops=20.0)],
    )
    scenarios_df = spark.createDataFrame(
        [
            ("everywhere", 2.0, 1.0, 1.0, 1.0, None),
            ("advances", 1.0, 1.5, 1.0, 2.0, 104),
        ],
        f"{levers.SCENARIO_SCHEMA}, ot bigint",
    )
    uplift_df = scenario_uplift(spark, data_dir, scenarios=scenarios_df)
    assert_same_rows(
        uplift_df.select("scenario", "ot", "uplift_ops"),
        [("everywhere", 103, 20.0), ("everywhere", 104, 10.0), ("advances", 104, 20.0)],
    )


def test_campaign_slice_applies_all_filters_and_sorts_by_period_descending(
    spark, tmp_path
):
    rows = [
        build.activity(agent_code=agent, period=period, product_id=product)
        for agent in ("ana", "bo")
        for period in (202512, 202601, 202602)
        for product in (build.ADVANCE, build.EXTRA_CARD)
    ]
    data_dir = build.write_tables(tmp_path, agent_activity=rows)
    filtered_df = campaigns.campaign_slice(
        spark, data_dir, periods=[202512, 202602], family="TDC", agents=["BO"]
    )
    assert [row[:3] for row in filtered_df.collect()] == [
        (202602, "TDC ADICIONAL", "BO"),
        (202512, "TDC ADICIONAL", "BO"),
    ]
