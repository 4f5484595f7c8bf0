"""Tests for coverage forecast accuracy, consistency across levels and interval calibration."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from dosetally.plans.campaign import END_OF_JUNE
from dosetally.plans.models.coverage_forecast import (
    ForecastConfig,
    backtest_coverage_forecast,
    build_coverage_forecast,
    forecast_coverage_ranges,
)
from dosetally.sources.tables import read_tables
from tests.support import to_multiset, write_tables


def test_extrapolates_constant_vaccination_rate(spark, tmp_path):
    start = date(2021, 1, 1)
    rows = [
        {
            "dose_date": day,
            "received_at": f"{day} 20:00",
            "region_name": name,
            "first_doses": doses,
        }
        for day in (start + timedelta(days=n) for n in range(200))
        for name, doses in (("Slow", 30), ("Fast", 40))
    ]
    misdated_row = {
        "dose_date": "2031-01-01",
        "region_name": "Slow",
        "first_doses": 5000,
    }
    folder = write_tables(
        tmp_path,
        dose_summary=[*rows, misdated_row],
        region_population=[("Slow", 10_000), ("Fast", 10_000), ("Idle", 10)],
        region_zones=[("Slow", "North"), ("Fast", "North")],
    )
    forecast = {
        row[:4]: row for row in forecast_coverage_ranges(spark, folder).collect()
    }
    assert len(forecast) == (3 + 2 + 1) * 4

    fast_row = forecast["region", "North", "Fast", 70]
    assert (
        fast_row.reached
        and fast_row.earliest == fast_row.latest == start + timedelta(days=174)
    )
    for key, expected_days in (
        (("region", "North", "Slow", 70), 233),
        (("zone", "North", None, 80), 228),
    ):
        row = forecast[key]
        assert row.as_of == start + timedelta(days=199)
        assert row.earliest < row.likely < row.latest
        assert abs((row.likely - start).days - expected_days) <= 2
    idle_row = forecast["region", None, "Idle", 70]
    assert (idle_row.chance, idle_row.earliest, idle_row.final_high_pct) == (0, None, 0)


@pytest.mark.parametrize("tables", ["sf0.01", "awkward"])
def test_forecast_is_consistent_across_levels_without_data_leakage(
    spark, folders, tables
):
    table_names = ("dose_summary", "region_population", "region_zones")
    summary_df, *lookup_dfs = read_tables(spark, folders[tables], *table_names)
    config = ForecastConfig(targets=(60,), as_of=END_OF_JUNE, weeks=26)
    rows = build_coverage_forecast(summary_df, *lookup_dfs, config).collect()

    for row in rows:
        forecast_dates = [
            day or date.max for day in (row.earliest, row.likely, row.latest)
        ]
        assert forecast_dates == sorted(forecast_dates)
        assert row.reached == (forecast_dates[0] <= END_OF_JUNE)
        assert row.coverage_pct <= row.final_low_pct <= row.final_high_pct
        assert (row.likely is not None) == (row.chance >= 0.5)

    regions = [row for row in rows if row.level_name == "region"]
    for rollup in (row for row in rows if row.level_name != "region"):
        child_regions = [
            r
            for r in regions
            if rollup.level_name == "all" or r.zone_name == rollup.zone_name
        ]
        populations = [region.population for region in child_regions]
        assert rollup.population == sum(populations)
        for metric in ("coverage_pct", "final_mean_pct"):
            weighted_mean = np.average(
                [region[metric] for region in child_regions], weights=populations
            )
            assert rollup[metric] == pytest.approx(weighted_mean, abs=0.001)
        likely_dates = [region.likely or date.max for region in child_regions]
        assert min(likely_dates) <= (rollup.likely or date.max) <= max(likely_dates)

    as_of_df = summary_df.where(F.col("received_at").cast("date") <= END_OF_JUNE)
    assert to_multiset(
        build_coverage_forecast(as_of_df, *lookup_dfs, config)
    ) == to_multiset(map(tuple, rows))


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_backtest_prediction_intervals_are_calibrated(spark, folders, tables):
    backtest_pdf = backtest_coverage_forecast(spark, folders[tables]).toPandas()
    assert backtest_pdf.as_of.nunique() >= 3
    # A region with no doses yet has no rate to extrapolate, so it gets no prediction interval.
    assert backtest_pdf[backtest_pdf.coverage_pct == 0].earliest.isna().all()
    backtest_pdf = backtest_pdf[backtest_pdf.coverage_pct > 0]
    assert 0.7 <= backtest_pdf.in_range.mean() <= 0.97
    assert backtest_pdf.days_off.abs().median() <= 10
    for target in (50, 60, 70):
        target_pdf = backtest_pdf[backtest_pdf.target_pct == target]
        bounded_pdf = target_pdf[~target_pdf.open_ended]
        open_ended_pdf = target_pdf[target_pdf.open_ended]
        assert len(bounded_pdf) >= 15
        assert 0.7 <= bounded_pdf.in_range.mean() <= 0.97
        assert open_ended_pdf.in_range.mean() >= 0.7
        assert abs(target_pdf.days_off.median()) <= 15
