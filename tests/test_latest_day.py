"""Tests that outlier rows do not shift the as-of date used by plans, forecasts and checks."""

from datetime import date

import pytest

from dosetally.plans.models.coverage_forecast import forecast_coverage_ranges
from dosetally.plans.models.daily_doses import plan_next_day_doses
from dosetally.plans.quality.timeliness import get_last_reported_day, silent_areas
from dosetally.workspace import run_concurrently
from tests.support import to_multiset, make_df, read_table_rows, write_tables


@pytest.fixture(scope="module")
def with_strays(folders, tmp_path_factory):
    """Copy the tables, adding two rows a month ahead: one valid, one with no known area or region."""
    table_names = ("dose_summary", "region_population", "region_zones")
    tables = {name: read_table_rows(folders["sf0.01"], name) for name in table_names}
    future_row = {
        "dose_date": "2022-03-30",
        "received_at": "2022-03-31",
        "total": 5,
        "first_doses": 5,
    }
    tables["dose_summary"] += [
        {**future_row, "region_name": "typo"},
        {**future_row, "area_id": 5_000_000_000, "region_name": "Altavrenna"},
    ]
    return write_tables(tmp_path_factory.mktemp("strays"), **tables)


@pytest.mark.parametrize(
    "query", [plan_next_day_doses, forecast_coverage_ranges, silent_areas]
)
def test_future_dated_outliers_do_not_affect_results(
    spark, folders, with_strays, query
):
    baseline, with_outliers = run_concurrently(
        spark,
        lambda: to_multiset(query(spark, folders["sf0.01"])),
        lambda: to_multiset(query(spark, with_strays)),
    )
    assert baseline and with_outliers == baseline


@pytest.mark.parametrize(
    ("senders", "expected"),
    [([1, 1, 1], 3), ([2, 2, 1], 2), ([20, 5, 4], 2), ([20, 4, 5], 3)],
)
def test_last_reported_day_requires_quarter_of_senders_and_at_least_two(
    spark, senders, expected
):
    rows = [
        {
            "dose_date": date(2021, 1, day),
            "area_id": area_id,
            "received_at": "2021-02-01",
        }
        for day, n_senders in enumerate(senders, 1)
        for area_id in [*range(n_senders), 0, 0, None]
    ]
    assert (
        get_last_reported_day(make_df(spark, "dose_summary", rows), "area_id").day
        == expected
    )
