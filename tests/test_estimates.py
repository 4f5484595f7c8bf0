"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from dosetally.plans.analysis import estimates
from tests.support import to_multiset, read_table_rows

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


@pytest.mark.parametrize("tables", ["sf0.01", "awkward"])
def test_quantiles_are_input_values_within_rank_error_bound(spark, folders, tables):
    groups = defaultdict(list)
    for row in read_table_rows(folders[tables], "dose_summary"):
        if None not in (row["region_name"], row["dose_date"], row["total"]):
            groups[row["region_name"], row["dose_date"].replace(day=1)].append(
                row["total"]
            )

    result = estimates.approx_total_quantiles(spark, folders[tables]).collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(
        (*key, len(v)) for key, v in groups.items()
    )
    for row in result:
        values = sorted(groups[row[:2]])
        for name, p in QUANTILES.items():
            ranks = range(
                bisect_left(values, row[name]) + 1, bisect_right(values, row[name]) + 1
            )
            assert (
                min(abs(rank - p * row.n_rows) for rank in ranks)
                <= 0.005 * row.n_rows + 1
            )


def test_quantiles_stay_accurate_when_merged_across_partitions(spark):
    n = 400_000
    summary_df = spark.range(n, numPartitions=40).selectExpr(
        "'Alba' AS region_name",
        "DATE '2021-01-01' AS dose_date",
        f"id * 7919 % {n} + 1 AS total",
    )
    row = estimates.estimate_report_size_quantiles(summary_df).first()
    assert all(abs(row[name] - p * n) <= 0.005 * n for name, p in QUANTILES.items())


@pytest.mark.parametrize("tables", ["sf0.01", "awkward"])
def test_low_cardinality_area_counts_are_exact(spark, folders, tables):
    groups = defaultdict(list)
    for row in read_table_rows(folders[tables], "dose_detail"):
        if None not in (
            row["age_group"],
            row["dose_date"],
            row["area_id"],
            row["female"],
        ):
            if row["female"] > 0:
                groups[row["age_group"], row["dose_date"].replace(day=1)].append(
                    row["area_id"]
                )

    expected, cumulative_areas = [], defaultdict(set)
    for (age_group, month), areas in sorted(groups.items()):
        cumulative_areas[age_group].update(areas)
        expected.append(
            (
                age_group,
                month,
                len(areas),
                len(set(areas)),
                len(cumulative_areas[age_group]),
            )
        )
    assert to_multiset(
        estimates.approx_active_areas(spark, folders[tables])
    ) == to_multiset(expected)


def test_high_cardinality_area_estimates_are_accurate_and_ignore_duplicates(spark):
    detail_df = spark.range(300_000).selectExpr(
        "'20-29' AS age_group",
        "add_months(DATE '2021-01-01', int(id div 150000)) AS dose_date",
        "id % 200000 AS area_id",
        "1 AS female",
    )
    baseline = (
        estimates.estimate_active_area_counts(detail_df)
        .orderBy("month_start")
        .drop("n_rows")
        .collect()
    )
    assert [row.active_areas for row in baseline] == pytest.approx(
        [150_000, 150_000], rel=0.05
    )
    assert [row.areas_so_far for row in baseline] == pytest.approx(
        [150_000, 200_000], rel=0.05
    )

    with_duplicates_df = estimates.estimate_active_area_counts(
        detail_df.union(detail_df).repartition(3)
    )
    assert (
        with_duplicates_df.orderBy("month_start").drop("n_rows").collect() == baseline
    )
