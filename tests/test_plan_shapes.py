"""Test the physical plan properties that job performance depends on at scale."""

import re

import pytest

from dosetally.plans.analysis import areas, coverage, groups
from dosetally.plans.exports import excerpts, nested
from dosetally.plans.quality import files, region_names, values
from dosetally.plans.reports import from_tables
from dosetally.plans.steps.rows import filter_flagged
from dosetally.sources.deliveries import TextFiles, open_archive
from dosetally.sources.layouts import DETAIL
from dosetally.sources.tables import read_tables
from tests.support import get_physical_plan, write_text


@pytest.fixture
def tables(folders):
    return folders["sf0.001"]


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_date_filter_is_pushed_down_and_columns_are_pruned(spark, tables):
    input_dfs = read_tables(spark, tables, "dose_summary", "vaccination_sites")
    plan = get_physical_plan(from_tables.compute_exact_site_rate(*input_dfs))
    assert "GreaterThanOrEqual(dose_date,2021-01-01)" in plan
    assert "struct<dose_date:date,total:bigint,region_name:string>" in plan


def test_threshold_filter_is_pushed_down(spark, tables):
    assert "GreaterThan(female,1)" in get_physical_plan(filter_flagged(spark, tables))


def test_text_read_avoids_sort_and_shuffle(spark, tmp_path):
    text_files = TextFiles.at(spark, write_text(tmp_path / "a.csv", ["head", "row"]))
    count_plan = get_physical_plan(text_files.blocks())
    read_plan = get_physical_plan(text_files.data_lines())
    assert "HashAggregate" in count_plan
    assert "Sort" not in count_plan + read_plan
    assert count_shuffles(read_plan) == 0


def test_duplicate_entries_are_partially_aggregated_before_shuffle(spark, tables):
    before_shuffle, _, _ = get_physical_plan(
        nested.nest_and_flatten(spark, tables)
    ).partition(") Exchange")
    assert "partial_count" in before_shuffle and "collect_list" not in before_shuffle


def test_lines_are_split_once_and_not_shuffled(spark, tables):
    plan = get_physical_plan(
        files.find_bad_lines(open_archive(spark, tables, "detail"), DETAIL)
    )
    assert plan.count("split(") == 1
    assert count_shuffles(plan) == 0


def test_top_k_applies_partial_limit_before_shuffle(spark, tables):
    assert "row_number(), 3, Partial" in get_physical_plan(
        excerpts.top_k_per_group(spark, tables)
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (values.check_summary_rules, 0),
        (values.reconcile_summary_detail, 1),
        (region_names.unmatched_regions, 1),
        (areas.second_dose_lag, 2),
        (groups.dose_cube, 2),
        (groups.monthly_group_quartiles, 2),
    ],
)
def test_number_of_shuffles(spark, tables, query, expected):
    assert count_shuffles(get_physical_plan(query(spark, tables))) == expected


@pytest.mark.parametrize(
    "query",
    [
        coverage.coverage_by_day,
        coverage.coverage_milestones,
        region_names.suggest_region_aliases,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, tables, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_physical_plan(query(spark, tables))
    )
