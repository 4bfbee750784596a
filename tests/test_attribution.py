"""Tests for proportional, largest-remainder and balanced attribution of sales to campaigns."""

import pytest

from dialtally.operators import attribution, balancing
from dialtally.settings import DEFAULT_SETTINGS
from tests import builders as build
from tests.comparison import assert_same_rows


def seller(spark, advance_attempts, refi_attempts, units, amount="0", **tables):
    activity_rows = [
        build.activity(attempts=advance_attempts),
        build.activity(attempts=refi_attempts, product_id=build.REFI),
    ]
    sales_rows = [build.make_sale(campaign="TDC", units=units, amount=amount)]
    return build.account(
        spark, agent_activity=activity_rows, agent_sales=sales_rows, **tables
    )


def parts(df, measure="units"):
    return [row[measure] for row in df.orderBy("campaign").collect()]


@pytest.mark.parametrize(
    ("attempts", "units", "expected"),
    [
        ((10, 10), 5, [2, 2]),
        ((1, 1), 3, [2, 2]),
        ((15, 7), 11, [7, 4]),
        ((3, -1), 4, [6, -2]),
        ((1, -1), 4, [0, 0]),
    ],
)
def test_proportional_allocations_need_not_sum_to_total(
    spark, attempts, units, expected
):
    assert parts(seller(spark, *attempts, units).agent_months) == expected


def test_sales_without_activity_keep_campaign_label_unless_generic(spark):
    account = build.account(
        spark, agent_sales=[build.make_sale(), build.make_sale(campaign="TDC", units=7)]
    )
    assert_same_rows(account.agent_months, [("ANA", 202601, "AVANCE", 0, 0, 1, 100)])
    leakage_df = attribution.compute_leakage(account.tallies, DEFAULT_SETTINGS).filter(
        "measure = 'units'"
    )
    assert_same_rows(leakage_df, [(202601, "units", 8, 1, 0, 7, 0)])


def test_preclassified_activity_can_supply_custom_campaigns(spark):
    raw_df = build.table(spark, "agent_activity", [build.activity()]).drop("product_id")
    classified_df = raw_df.selectExpr(
        "*", "104 AS ot", "explode(array('Avance', 'consumo')) AS campaign"
    )
    account = build.account(
        spark, agent_activity=classified_df, agent_sales=[build.make_sale(units=4)]
    )
    assert_same_rows(
        account.agent_months.select("campaign", "units"),
        [("AVANCE", 2), ("CONSUMO", 2)],
    )


@pytest.mark.parametrize(
    ("attempts", "units", "expected"),
    [
        ((10, 10), 5, [3, 2]),
        ((10, 10), -5, [-3, -2]),
        ((1, 2), 1, [0, 1]),
        ((3, -1), 4, [4]),
    ],
)
def test_largest_remainder_preserves_totals(spark, attempts, units, expected):
    assert (
        parts(
            attribution.allocate_largest_remainder(
                seller(spark, *attempts, units).tallies
            )
        )
        == expected
    )


def test_largest_remainder_is_exact_beyond_long_range(spark):
    account = seller(spark, 10**12, 2 * 10**12, units=0, amount="999999999999998")
    allocated_df = attribution.allocate_largest_remainder(account.tallies)
    assert parts(allocated_df, "amount") == [333333333333333, 666666666666665]


def test_idle_agent_sales_remain_unassigned(spark):
    allocated_df = attribution.allocate_largest_remainder(
        seller(spark, 0, -2, units=4, amount="9").tallies
    )
    assert_same_rows(allocated_df, [("ANA", 202601, "UNASSIGNED", 0, 4, 9)])


def test_single_agent_is_balanced_to_client_campaign_mix(spark):
    log_rows = [build.make_log_row(advance_ops=10.0, refi_ops=30.0)]
    account = seller(spark, 90, 10, units=8, client_log=log_rows)
    balanced_df = balancing.balance_units(
        account.activity, account.sales, account.log_months, DEFAULT_SETTINGS, sweeps=1
    )
    assert parts(balanced_df) == pytest.approx([2, 6])
