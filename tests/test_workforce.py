"""Tests for shift unit inference and the error bounds of approximate aggregations."""

from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from dialtally.operators import headcount, working_time
from dialtally.operators.rollup import roll_up_activity
from dialtally.plans import conformed, workforce
from dialtally.settings import DEFAULT_SETTINGS
from dialtally.small_tables import create_literal_table
from tests import builders as build
from tests.comparison import assert_same_rows

SHIFTS_NEAR_LIMITS = [0, 8, 9, 99, 100, 110, 3600, 10_000, 10_300, 28_800]


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@settings(max_examples=25, deadline=None, database=None)
@given(st.lists(st.sampled_from(SHIFTS_NEAR_LIMITS), max_size=25))
@example([8, 8, 9, 110])
@example([8] * 20 + [28_800])
@example([8] * 19 + [28_800] * 2)
@example([100, 100])
def test_inferred_shift_unit_agrees_with_exact_percentile(spark, shifts):
    p95 = np.quantile([shift for shift in shifts if shift > 0] or [0], 0.95)
    expected_divisor = 3_600_000 if p95 > 10_000 else 3_600 if p95 > 100 else 1
    shifts_df = create_literal_table(
        spark, [{"shift": shift} for shift in shifts], "shift double"
    )
    shift_stats_df = shifts_df.groupBy(shifts_df.shift % 3).agg(
        *working_time.shift_unit_aggs()
    )
    assert (
        working_time.infer_shift_unit(shift_stats_df).first().divisor
        == expected_divisor
    )


def compute_agent_times(spark, rows, account_settings=DEFAULT_SETTINGS):
    account = build.account(spark, account_settings, agent_activity=rows)
    return working_time.agent_times(
        roll_up_activity(account.activity), account_settings
    )


def test_configured_shift_unit_overrides_inferred_unit(spark):
    rows = [build.activity(shift=28_800.0)]
    seconds_settings = replace(DEFAULT_SETTINGS, shift_units_per_hour=3_600)
    assert compute_agent_times(spark, rows).first().shift_hours == 0.0
    assert compute_agent_times(spark, rows, seconds_settings).first().shift_hours == 8.0


def test_agent_times_counts_out_of_period_days_and_treats_missing_aht_as_zero(spark):
    days = ["2026-01-05", "2026-01-05 18:00", "2025-12-05", None]
    rows = [build.activity(work_date=day) for day in days] + [build.activity(aht=300.0)]
    assert_same_rows(
        compute_agent_times(spark, rows).select("days", "aht"), [(2, 60.0)]
    )


def test_approx_active_agents_error_is_within_five_percent(spark, data_dir):
    agents = defaultdict(list)
    for row in conformed.clean_activity(spark, data_dir).dropna(subset="day").collect():
        for campaign in (row.campaign, "ALL"):
            agents[campaign, row.day].append(row.agent)

    estimates = workforce.approx_active_agents(spark, data_dir).collect()
    assert sorted((row.campaign, row.day) for row in estimates) == sorted(agents)
    for row in estimates:
        daily_agents = [
            agents.get((row.campaign, row.day - timedelta(lag)), [])
            for lag in range(30)
        ]
        assert row.row_count == len(daily_agents[0])
        assert row.agents_day == pytest.approx(
            len(set(daily_agents[0])), rel=0.05, abs=2
        )
        assert row.agents_30d == pytest.approx(
            len(set().union(*daily_agents)), rel=0.05, abs=2
        )


def test_approx_active_agents_stays_accurate_with_dense_sketches(spark):
    activity_df = spark.range(200_000).selectExpr(
        "'AVANCE' AS campaign",
        "DATE '2026-01-01' + int(id % 2) AS day",
        "string(id) AS agent",
    )
    latest = (
        headcount.estimate_active_agents(activity_df)
        .orderBy("day", ascending=False)
        .first()
    )
    assert (latest.agents_day, latest.agents_30d) == pytest.approx(
        (100_000, 200_000), rel=0.05
    )


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    values_by_group = defaultdict(list)
    for row in conformed.clean_activity(spark, data_dir).collect():
        for measure in ("aht", "talk", "shift"):
            if row[measure] > 0:
                values_by_group[row.period, row.campaign, measure].append(row[measure])

    estimates = workforce.approx_time_percentiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(values_by_group)
    for row in estimates:
        values = np.array(values_by_group[row[:3]])
        assert row.value_count == len(values)
        for column, quantile in working_time.SKETCH_QUANTILES.items():
            assert row[column] in values
            assert (values < row[column]).mean() <= quantile + 0.005
            assert (values <= row[column]).mean() >= quantile - 0.005
