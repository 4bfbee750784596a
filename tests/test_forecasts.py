"""Tests for month-end projections and the seasonal model."""

import json
import math

import numpy as np
import pytest

from dialtally.operators import nowcast, seasonal
from dialtally.plans import forecasts
from dialtally.settings import BlendConfig
from tests import builders as build
from tests.comparison import assert_same_rows


def series(spark, **fees_by_series):
    """Build monthly fee series starting in January 2023.

    Each month has 20 days except the last, which has 7. A fee of None omits that month.
    """
    rows = [
        (
            name,
            (2023 + index // 12) * 100 + index % 12 + 1,
            20 if fees[index + 1 :] else 7,
            fee,
        )
        for name, fees in fees_by_series.items()
        for index, fee in enumerate(fees)
        if fee is not None
    ]
    return spark.createDataFrame(
        rows, "series string, period int, days bigint, fee double"
    )


def run_seasonal_forecast(monthly_df):
    projected_df = nowcast.project_month_end_seasonal(
        monthly_df, ["series"], BlendConfig()
    )
    return {row.series: row for row in projected_df.collect()}


def test_projection_blends_current_and_previous_month_run_rates(spark):
    row = nowcast.project_month_end(
        series(spark, a=[2000.0, 1400.0]), ["series"], BlendConfig()
    ).first()
    assert (row.w_run, row.w_previous, row.w_seasonal) == pytest.approx(
        (0.42, 0.505, 0.075)
    )
    assert (row.actual, row.projection, row.low, row.high) == (1400, 2990, 4000, 4000)


def test_missing_previous_month_is_not_forward_filled(spark):
    row = nowcast.project_month_end(
        series(spark, a=[2000.0, None, 1400.0]), ["series"], BlendConfig()
    ).first()
    assert (row.previous, row.projection) == (0, 1980)


def test_weights_sum_to_one_and_projection_is_at_least_actual_on_every_day(spark):
    monthly_df = spark.range(1, 32).selectExpr(
        "id AS days", "202601 AS period", "id * 100e0 AS fee"
    )
    rows = nowcast.project_month_end(
        monthly_df.selectExpr("*", "days AS key"), ["key"], BlendConfig()
    ).collect()
    assert len(rows) == 31
    for row in rows:
        assert min(row.w_run, row.w_previous, row.w_seasonal) >= 0
        assert row.w_run + row.w_previous + row.w_seasonal == pytest.approx(1)
        assert row.projection >= row.actual


def test_model_extrapolates_constant_and_linear_series(spark):
    linear_fees = [100.0 + 10 * month for month in range(30)]
    rows = run_seasonal_forecast(
        series(spark, flat=[500.0] * 30 + [1.0], line=[*linear_fees, 1.0])
    )
    assert (rows["flat"].model_low, rows["flat"].model_high) == pytest.approx(
        (500, 500)
    )
    assert rows["line"].model_point == pytest.approx(400)


def test_seasonal_forecast_is_capped_only_when_run_rate_is_positive(spark):
    rows = run_seasonal_forecast(
        series(spark, slow=[500.0, 500.0, 7.0], idle=[500.0, 500.0, 0.0])
    )
    assert rows["slow"].seasonal == pytest.approx(25)
    assert rows["slow"].projection == pytest.approx(
        0.42 * 20 + 0.505 * 500 + 0.075 * 25
    )
    assert rows["idle"].seasonal == pytest.approx(500)


def test_failed_fit_falls_back_to_run_rate_without_affecting_other_series(spark):
    rows = run_seasonal_forecast(
        series(
            spark,
            short=[5.0, 7.0],
            gap=[5.0, 5.0, None, 7.0],
            overflowing=[1e308, -1e308, 5.0, 7.0],
            sound=[5.0, 5.0, 7.0],
        )
    )
    assert rows.pop("sound").fitted
    for row in rows.values():
        assert row.fitted is False
        assert row.model_low == row.model_point == row.model_high == row.run_rate == 20


def test_forecasts_match_expanding_window_fit_on_prior_months(spark):
    fees = [
        1000 + 9 * month + 200 * math.sin(month / 1.91) + 40 * (month % 5)
        for month in range(40)
    ]
    fees[17] = None
    months = np.array([month for month, fee in enumerate(fees) if fee is not None])
    values = np.array([fee for fee in fees if fee is not None])

    expected = []
    for train_size, target in list(enumerate(months))[2:]:
        trend = np.polynomial.Polynomial.fit(
            months[:train_size], values[:train_size], 1
        )
        same_month = (months < target) & (months % 12 == target % 12)
        lift = (
            values[same_month].sum() / trend(months[same_month]).sum() - 1
            if same_month.any()
            else 0
        )
        expected.append(
            trend(target) * (1 + lift * same_month.sum() / (same_month.sum() + 0.5))
        )

    rows = (
        seasonal.with_forecast(series(spark, a=fees), ["series"])
        .orderBy("period")
        .collect()
    )
    assert [row.model_point for row in rows[2:]] == pytest.approx(expected)


def test_model_beats_naive_baseline_out_of_sample(spark, sample_dir):
    cases = forecasts.seasonal_backtest(spark, sample_dir).toPandas()
    assert len(cases) >= 100
    assert (cases.forecast - cases.actual).abs().sum() < (
        cases.naive - cases.actual
    ).abs().sum()
    assert cases.forecast.between(cases.low, cases.high).all()
    assert 0.8 <= cases.actual.between(cases.low, cases.high).mean() <= 0.97


@pytest.mark.parametrize(
    ("modelled", "plain", "keys"),
    [
        (forecasts.seasonal_nowcast, forecasts.branch_nowcast, ["branch_id", "series"]),
        (forecasts.account_seasonal_nowcast, forecasts.billing_nowcast, ["series"]),
    ],
)
def test_seasonal_nowcast_is_consistent_with_base_nowcast(
    spark, odd_dir, modelled, plain, keys
):
    shared_cols = [*keys, "period", "run_rate"]
    seasonal_df = modelled(spark, odd_dir)
    assert_same_rows(
        seasonal_df.select(shared_cols), plain(spark, odd_dir).select(shared_cols)
    )
    for row in seasonal_df.collect():
        assert row.model_low <= row.model_point <= row.model_high == row.high < math.inf
        assert row.low == max(row.actual, row.model_low)
        assert row.projection >= row.actual


def test_nowcast_writes_summary_as_single_json_document(spark, tmp_path):
    log_rows = [
        build.make_log_row(f"2026-02-{day:02}", refi_amount=10_000.0)
        for day in range(1, 22)
    ]
    log_rows += [
        build.make_log_row(f"2026-03-{day:02}", refi_amount=20_000.0)
        for day in range(1, 8)
    ]
    responses = [build.make_primary_response("39876.543")]
    data_dir = build.write_tables(
        tmp_path / "tables", client_log=log_rows, rate_responses=responses
    )

    result_df = forecasts.billing_nowcast(
        spark, data_dir, summary_dir=str(tmp_path / "summary")
    )

    [summary_file] = (tmp_path / "summary").glob("*.json")
    summary = json.loads(summary_file.read_text())
    assert summary == forecasts.nowcast_summary(spark, data_dir).first().asDict(
        recursive=True
    )
    assert_same_rows(
        summary.pop("forecasts"), result_df.select("series", *nowcast.FORECAST_COLUMNS)
    )
    assert [month["actual"] for month in summary.pop("history")] == [
        0,
        2100,
        2100,
        0,
        1400,
        1400,
    ]
    assert summary == {
        "rate": 39876.54,
        "month": "2026-03",
        "days": 7,
        "avg_days": 21.0,
        "progress": 0.3333,
        "weights": {"w_run": 0.4, "w_previous": 0.521, "w_seasonal": 0.079},
    }


def test_missing_rate_logs_warning_and_skips_summary(spark, tmp_path, caplog):
    data_dir = build.write_tables(
        tmp_path, client_log=[build.make_log_row()], rate_responses=[]
    )
    result_df = forecasts.billing_nowcast(
        spark, data_dir, summary_dir=str(tmp_path / "summary")
    )
    assert result_df.isEmpty()
    assert not (tmp_path / "summary").exists()
    assert "no rate is in force" in caplog.text


def test_fitted_weight_is_zero_when_current_and_previous_run_rates_always_match(
    spark, tmp_path
):
    days = [
        f"2025-{month:02}-{day:02}"
        for month in range(1, 6)
        for day in range(1, 21 + month)
    ]
    log_rows = [build.make_log_row(day, refi_amount=1234.567) for day in days]
    weights_df = forecasts.nowcast_weight_fit(
        spark, build.write_tables(tmp_path, client_log=log_rows)
    )
    assert [row.weight for row in weights_df.collect()] == [0] * 5
