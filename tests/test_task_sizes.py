"""High-cardinality aggregations scale task count with input size, keeping task size bounded."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dosetally.catalog import equivalent_sql
from dosetally.plans.loading import clean_summary, resent
from dosetally.sources.tables import table_path
from tests.support import assert_same_table, run_duckdb_query, make_df, write_tables

ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("dosetally.session.ROWS_PER_TASK", ROWS_PER_TASK)


def detail_rows(n_areas):
    """Generate one row per area, plus a duplicate of every tenth row received a day later."""
    rows = [
        {"dose_date": "2021-01-01", "area_id": area_id, "male": 1}
        for area_id in range(n_areas)
    ]
    return rows + [
        {**row, "received_at": datetime(2021, 1, 2, 20)} for row in rows[::10]
    ]


def get_max_rows_per_task(df, task_id_col):
    return df.groupBy(task_id_col).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("n_areas", [2_000, 6_000])
@pytest.mark.parametrize(
    "query", [resent.drop_resent_rows, clean_summary.build_clean_summary]
)
def test_groups_per_task_stay_bounded_as_input_grows(spark, tmp_path, query, n_areas):
    tables_dir = write_tables(tmp_path, dose_detail=detail_rows(n_areas))
    original_conf = spark.conf.getAll
    result_df = query(spark, tables_dir)
    assert (
        get_max_rows_per_task(result_df, F.col("_metadata.file_path"))
        <= 1.5 * ROWS_PER_TASK
    )
    assert_same_table(
        result_df.toArrow(), run_duckdb_query(tables_dir, equivalent_sql(query))
    )
    assert result_df.sparkSession is spark
    assert spark.conf.getAll == original_conf


def test_deduplication_input_partition_size_is_bounded(spark, tmp_path, monkeypatch):
    detail_df = make_df(spark, "dose_detail", detail_rows(4_000))
    detail_df.repartition(64).write.parquet(table_path(str(tmp_path), "dose_detail"))
    original_collapse = resent.collapse_copies
    max_partition_sizes = []

    def measure_and_collapse(df):
        max_partition_sizes.append(get_max_rows_per_task(df, F.spark_partition_id()))
        return original_collapse(df)

    monkeypatch.setattr(resent, "collapse_copies", measure_and_collapse)
    assert resent.drop_resent_rows(spark, str(tmp_path)).count() == 4_000
    assert max(max_partition_sizes) <= 1.5 * ROWS_PER_TASK
