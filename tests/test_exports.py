"""Tests for exported files and stratified sampling."""

from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dosetally.operators.sampling import sample_per_group
from dosetally.plans.exports import excerpts, nested, tables
from dosetally.sources.tables import read_table
from tests.support import (
    to_multiset,
    collect_rows,
    read_table_rows,
    tuple_text,
    write_tables,
)


def test_rows_are_globally_sorted_across_part_files(
    spark, folders, tmp_path, many_tasks
):
    n_rows = tables.sort_multi_key(
        spark, folders["awkward"], str(tmp_path / "out")
    ).count()
    files = sorted((tmp_path / "out").glob("part-*"))
    row_numbers = [
        n for file in files for n in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert len(files) > 1
    assert row_numbers == list(range(1, n_rows + 1))


def test_duplicates_in_one_input_file_do_not_skew_sorted_output(
    spark, tmp_path, many_tasks
):
    rows = [{"female": n} for n in range(2000)] + [{"female": 500}] * 1000
    folder = write_tables(tmp_path / "tables", dose_detail=rows)
    tables.sort_multi_key(spark, folder, str(tmp_path / "out"))
    row_counts = [
        pq.read_metadata(file).num_rows for file in (tmp_path / "out").glob("part-*")
    ]
    assert sum(row_counts) == 3000 and max(row_counts) < 3000 / 5


def test_output_is_partitioned_by_zone(spark, folders, tmp_path):
    tables.classify_by_lookup(spark, folders["awkward"], str(tmp_path / "out"))
    zones = [
        tuple(pq.read_table(partition_dir)["zone_name"].unique().to_pylist())
        for partition_dir in (tmp_path / "out").glob("zone=*")
    ]
    assert to_multiset(zones) == to_multiset(
        [("North",), ("01",), ("",), ("a/b=c",), ("(none)",), (None,)]
    )


@pytest.mark.parametrize("folder", ["sf0.01", "awkward"])
def test_exported_lines_are_python_literals(spark, folders, folder):
    sites = read_table_rows(folders[folder], "vaccination_sites")
    expected = to_multiset((tuple_text(site.values()),) for site in sites)
    assert to_multiset(tables.render_tuple_lines(spark, folders[folder])) == expected


def test_export_fails_if_output_directory_exists(spark, folders, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        tables.render_tuple_lines(spark, folders["awkward"], str(tmp_path))


@pytest.mark.parametrize("parts", [1, 3])
def test_nest_and_flatten_round_trip(spark, folders, parts):
    detail_df = read_table(spark, folders["awkward"], "dose_detail").repartition(5)
    nested_df = nested.nest_detail(detail_df, parts)
    flattened_df = nested.flatten_detail(nested_df)
    assert to_multiset(flattened_df) == to_multiset(
        detail_df.select(flattened_df.columns)
    )
    assert max(to_multiset(nested_df.select("area_id", "dose_date")).values()) == parts


@pytest.mark.parametrize("folder", ["sf0.01", "awkward"])
def test_sample_has_expected_size_weights_and_date_distribution(spark, folders, folder):
    sample_df = excerpts.sample_detail_by_region(spark, folders[folder])
    data_columns = sample_df.drop("draw_no", "weight").columns
    rows_by_region = defaultdict(list)
    samples_by_region = defaultdict(list)
    for row in read_table_rows(folders[folder], "dose_detail"):
        rows_by_region[row["region_name"]].append(row)
    for row in sample_df.collect():
        samples_by_region[row.region_name].append(row)

    def count_occurrences(rows):
        return Counter(tuple(row[name] for name in data_columns) for row in rows)

    def empirical_cdf(rows, day):
        return sum((row["dose_date"] or date.max) <= day for row in rows) / len(rows)

    assert samples_by_region.keys() == rows_by_region.keys()
    for region, rows in rows_by_region.items():
        sample_size, sampled_rows = min(len(rows), 200), samples_by_region[region]
        assert sorted(row.draw_no for row in sampled_rows) == list(
            range(1, sample_size + 1)
        )
        assert {row.weight for row in sampled_rows} == {len(rows) / sample_size}
        assert count_occurrences(sampled_rows) <= count_occurrences(rows)
        for day in {row["dose_date"] for row in rows} - {None}:
            assert (
                abs(empirical_cdf(sampled_rows, day) - empirical_cdf(rows, day)) <= 0.2
            )


def test_sample_ignores_partitioning_and_includes_duplicates_proportionally(
    spark, many_tasks
):
    value_col = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("value")
    df = spark.range(30_000).select(F.lit("g").alias("key"), value_col)
    sample = to_multiset(sample_per_group(df, "key", 90))

    assert sum(value == -1 for _, value, _, _ in sample) == 30
    assert (
        to_multiset(sample_per_group(df.repartition(5), "key", 90, rows_per_task=1))
        == sample
    )
    assert to_multiset(sample_per_group(df, "key", 90, seed=1)) != sample


def test_rows_are_sampled_uniformly(spark):
    df = spark.range(10_000).selectExpr("id div 5 AS key", "least(id % 5, 3) AS value")
    value_counts = dict(
        collect_rows(sample_per_group(df, "key", 2).groupBy("value").count())
    )
    assert value_counts == pytest.approx({0: 800, 1: 800, 2: 800, 3: 1600}, rel=0.1)
