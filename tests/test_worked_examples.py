"""Tests for period-over-period comparisons and rankings, using small hand-computed examples."""

from datetime import date, datetime

import pytest

from dialtally.plans.catalog import discover_queries
from tests import builders as build
from tests.comparison import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given source rows."""
    return lambda name, **tables: discover_queries()[name](
        spark, build.write_tables(tmp_path, **tables)
    )


def funnel(counts_by_period):
    """Build source rows from monthly attempts, contacts, commitments and confirmed advance sales."""
    tables = {"agent_activity": [], "client_log": [], "billing_entries": []}
    for period, (attempts, contacts, commitments, sales) in counts_by_period.items():
        year, month = divmod(period, 100)
        counts = {
            "attempts": attempts,
            "contacts": contacts,
            "commitments": commitments,
        }
        tables["agent_activity"].append(build.activity(period=period, **counts))
        tables["client_log"].append(
            build.make_log_row(f"{year}-{month:02}-05", advance_ops=float(sales))
        )
        tables["billing_entries"].append(
            build.make_ledger_entry(service_year=year, service_month=str(month))
        )
    return tables


def make_refinancing_log(fees_by_day):
    """Build client log rows that yield the given daily refinancing fees (1% of the amount)."""
    return [
        build.make_log_row(day, refi_amount=100.0 * fee)
        for day, fee in fees_by_day.items()
    ]


# November is missing. In January the attempts rise, the contact rate falls from 1/2 to 1/8, the
# commitment rate stays at 1/2, and the close rate rises from 1/2 to 3/4.
MONTHS = {202510: (80, 20, 10, 9), 202512: (80, 40, 20, 10), 202601: (192, 24, 12, 9)}


def test_waterfall_substitutes_factors_in_funnel_order(run):
    assert_same_rows(
        run("funnel_waterfall", **funnel(MONTHS)).drop("ot"),
        [
            (202601, 1, "attempts", 80.0, 192.0, 14.0, 24.0),
            (202601, 2, "contact_rate", 0.5, 0.125, -18.0, 6.0),
            (202601, 3, "commit_rate", 0.5, 0.5, 0.0, 6.0),
            (202601, 4, "close_rate", 0.5, 0.75, 3.0, 9.0),
        ],
    )


def test_diagnosis_reports_factor_only_when_impact_is_negative(run):
    assert_same_rows(
        run("funnel_diagnosis", **funnel(MONTHS | {202602: (384, 48, 24, 18)})).drop(
            "ot"
        ),
        [
            (202601, 9, -1, "contact_rate", -18.0, 27.0),
            (202602, 18, 9, None, None, None),
        ],
    )


def test_alert_baseline_excludes_missing_months(run):
    assert_same_rows(
        run("kpi_alerts", **funnel(MONTHS)).drop("ot"),
        [
            (202512, "close_rate", 0.5, 0.9, 4 / 9),
            (202601, "contact_rate", 0.125, 0.375, 2 / 3),
        ],
    )


def test_sales_outlook_handles_gaps_excludes_open_month_and_clamps_at_zero(run):
    sales = {202510: 70, 202601: 40, 202602: 30, 202603: 999}
    outlook_df = run(
        "sales_outlook", **funnel({month: (1, 1, 1, n) for month, n in sales.items()})
    )
    projected = [20.0, 10.0, 0.0, 0.0, 0.0, 0.0]
    assert_same_rows(
        outlook_df, [(104, 202602 + n, n, 3, ops) for n, ops in enumerate(projected, 1)]
    )


def test_month_comparison_returns_null_for_missing_previous_month(run):
    comparison_df = run("kpi_month_comparison", **funnel(MONTHS))
    assert_same_rows(
        comparison_df.filter("family = 'ALL' AND kpi = 'contacts'").drop(
            "family", "kpi"
        ),
        [(202510, 20, None, None), (202512, 40, None, 20.0), (202601, 24, 40, 30.0)],
    )


def test_day_comparison_does_not_match_day_31_in_shorter_months(run):
    attempts_by_day = {
        "2025-10-31": 2,
        "2025-11-30": 99,
        "2025-12-31": 6,
        "2026-01-31": 1,
    }
    rows = [
        build.activity(work_date=day, attempts=attempts)
        for day, attempts in attempts_by_day.items()
    ]
    comparison_df = run("kpi_day_comparison", agent_activity=rows).filter(
        "day >= '2025-12-01'"
    )
    assert_same_rows(
        comparison_df.filter("family = 'AVANCE' AND kpi = 'attempts'").drop(
            "family", "kpi"
        ),
        [(date(2025, 12, 31), 6, None, 2.0), (date(2026, 1, 31), 1, 6, 4.0)],
    )


def test_top_agents_breaks_ties_by_code_point_and_excludes_agents_without_sales(run):
    tied_agents = ["Á", *"ZNMLKJIHGFEDCB"]
    sales = [build.make_sale(agent_code=agent) for agent in tied_agents] + [
        build.make_sale(campaign="TDC")
    ] * 2
    activity_rows = [
        build.activity(attempts=16, contacts=1),
        build.activity(agent_code="unsold"),
    ]
    tied_rows = [
        (rank, agent, 100, 0, 0.0) for rank, agent in enumerate("BCDEFGHIJKLMNZ", 2)
    ]
    top_agents_df = run("top_agents", agent_sales=sales, agent_activity=activity_rows)
    assert_same_rows(top_agents_df, [(1, "ANA", 200, 16, 6.2), *tied_rows])


def test_agent_ranking_uses_units_for_cards_and_amount_otherwise(run):
    sales = [
        build.make_sale(agent_code="A", campaign="TC TITULAR", units=1, amount="50"),
        build.make_sale(agent_code="B", campaign="TC ADICIONAL", units=2, amount="0"),
        build.make_sale(agent_code="B", period=202602, units=1, amount="50"),
    ]
    top_ranked_df = run("agent_ranking", agent_sales=sales).filter("place = 1")
    assert_same_rows(
        top_ranked_df.select("period", "family", "agent"),
        [
            *[(period, "TDC", "B") for period in (0, 202601)],
            *[(period, "AVANCE", "B") for period in (0, 202602)],
            *[(0, "ALL", "A"), (202601, "ALL", "A"), (202602, "ALL", "B")],
        ],
    )


def test_quartile_transitions_include_joiners_and_leavers_in_consecutive_months(run):
    units = {
        202510: {"A": 1},
        202512: dict.fromkeys("ABCDE", 5),
        202601: {"E": 3, "F": 2, "A": 1},
    }
    sales = [
        build.make_sale(agent_code=agent, period=period, units=count)
        for period, units_by_agent in units.items()
        for agent, count in units_by_agent.items()
    ]
    transitions = [(1, 3), (1, 0), (2, 0), (3, 0), (4, 1), (0, 2)]
    assert_same_rows(
        run("quartile_moves", agent_sales=sales), [(202512, *t, 1) for t in transitions]
    )


def test_turnover_counts_retained_new_returning_and_departed_agents(run):
    agents = {202511: ["a", "b"], 202512: [" A ", "c", None], 202601: ["b", "c", "d"]}
    rows = [
        build.activity(period=month, agent_code=a)
        for month in agents
        for a in agents[month]
    ]
    assert_same_rows(
        run("headcount_turnover", agent_activity=rows),
        [(202511, 2, 0, 2, 0, 0), (202512, 2, 1, 1, 0, 1), (202601, 3, 1, 1, 1, 1)],
    )


def test_log_gap_spans_friday_to_monday_despite_weekend_rows(run):
    # Thursday, Saturday and Tuesday for one branch; Friday and Monday for the other.
    rows = [build.make_log_row(f"2026-01-{day:02}") for day in (8, 10, 13)]
    rows += [build.make_log_row(f"2026-01-{day:02}", branch_id=2) for day in (9, 12)]
    assert_same_rows(
        run("log_gaps", client_log=rows), [(1, date(2026, 1, 9), date(2026, 1, 12), 2)]
    )


def test_billing_growth_uses_projection_and_exact_calendar_offsets(run):
    # The open month is complete by day count, so it blends 85% of its 200 with 15% of January's 400.
    log_rows = make_refinancing_log(
        {"2025-02-05": 100, "2026-01-05": 400, "2026-02-05": 200}
    )
    assert_same_rows(
        run("billing_growth", client_log=log_rows)
        .filter("series = 'total'")
        .drop("series"),
        [
            (202502, 100.0, False, None, None),
            (202601, 400.0, False, None, None),
            (202602, 230.0, True, -0.425, 1.3),
        ],
    )


def test_backtest_excludes_data_after_each_cutoff(run):
    # With no history, the month defaults to 20 days and the previous-month term contributes zero.
    def project_fee(days, fee):
        return (1.2 * days / 20 + 0.15 * (1 - days / 20 / 0.7)) * fee / days * 20

    log_rows = make_refinancing_log(
        {"2026-01-08": 100, "2026-01-20": 300, "2026-01-28": 50, "2026-02-02": 999}
    )
    projections = {
        10: project_fee(1, 100),
        15: project_fee(1, 100),
        20: project_fee(2, 400),
    }
    projections[25] = projections[20]
    assert_same_rows(
        run("nowcast_backtest", client_log=log_rows),
        [
            (202601, cutoff, 1, value, 450.0, abs(value - 450))
            for cutoff, value in projections.items()
        ],
    )


def test_restatement_separates_late_data_from_rate_changes(run):
    late_arrival = {"loaded_at": datetime(2026, 2, 10)}
    restatements_df = run(
        "report_restatements",
        agent_activity=[
            build.activity(),
            build.activity(period=202602, **late_arrival),
        ],
        client_log=[
            build.make_log_row(advance_ops=1.0),
            build.make_log_row(refi_amount=500.0, **late_arrival),
        ],
        rate_responses=[
            build.make_primary_response(
                "30000", response_id=0, requested_day=date(2026, 2, 10)
            ),
            build.make_primary_response("40000"),
        ],
    )
    assert_same_rows(
        restatements_df.drop("dataset", "member"),
        [
            (202601, "advance_fee", 9600, 12800, 3200, 3200),
            (202601, "refi_fee", 0, 5, 5, 0),
            (202601, "total_fee", 9600, 12805, 3205, 3200),
        ],
    )
