"""Tests for interrupted, repeated and out-of-order loads and merges. Invalid input is synthetic."""

import gzip
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dosetally.catalog import equivalent_sql
from dosetally.functions.dates import Period
from dosetally.plans.loading.clean_summary import build_clean_summary
from dosetally.plans.loading.files import load_new_files, reload_sites
from dosetally.plans.loading.history import SummaryHistory, build_summary_history
from dosetally.plans.loading.month_totals import MonthTotals
from dosetally.plans.loading.restatements import SummaryStore, merge_summary_updates
from dosetally.sources.deliveries import open_archive, open_file_source
from dosetally.sources.layouts import DETAIL, SUMMARY
from dosetally.sources.loaded import LoadedTable
from dosetally.sources.stored import SnapshotTable
from dosetally.sources.tables import read_tables
from tests.support import (
    assert_same_table,
    to_multiset,
    run_duckdb_query,
    make_df,
    collect_rows,
    write_text,
)


def summary_line(day, total):
    return f"{day},1,{total},0,0,0,0,0,a,b,c,Alba"


def test_failed_load_resumes_with_unprocessed_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    table = LoadedTable(spark, str(tmp_path / "table"), SUMMARY)
    write_text(input_dir / "1.csv", ["head", summary_line("2021-01-31", 1), "broken"])
    write_text(input_dir / "2.csv", ["head"])
    (input_dir / "3.csv.gz").write_bytes(b"not yet gzip")
    with pytest.raises(Exception, match="3.csv.gz"):
        load_new_files(
            open_file_source(spark, str(input_dir)), table, files_per_commit=2
        )
    assert collect_rows(table.read().select("total")) == [(1,)]

    repaired_csv = f"head\n{summary_line('2021-02-01', 2)}\n"
    (input_dir / "3.csv.gz").write_bytes(gzip.compress(repaired_csv.encode()))
    assert load_new_files(open_file_source(spark, str(input_dir)), table) == 1
    assert load_new_files(open_file_source(spark, str(input_dir)), table) == 0

    assert to_multiset(table.read().select("total")) == to_multiset([(1,), (2,)])
    (rejected_row,) = table.rejected().collect()
    assert (
        rejected_row.file_name[-5:],
        rejected_row.line_no,
        rejected_row.line_text,
    ) == ("1.csv", 3, "broken")

    february_df = table.read_period(Period(date(2021, 2, 1)))
    assert collect_rows(february_df.select("total")) == [(2,)]
    assert all("month=2021-02-01" in path for path in february_df.inputFiles())


def test_every_data_line_is_either_stored_or_rejected(spark, folders, tmp_path):
    source = open_archive(spark, folders["awkward"], "detail")
    table = LoadedTable(spark, str(tmp_path), DETAIL)
    assert load_new_files(source, table) == 4
    assert table.rejected().count() > 0
    assert (
        table.read().count() + table.rejected().count() == source.data_lines().count()
    )


def test_reload_sites_overwrites_previous_load(spark, tmp_path):
    for name in ("Old", "New"):
        path = write_text(
            tmp_path / f"{name}.csv", ["head", f"1,{name},T,a,b,c,Alba", f'"{name}']
        )
        table = reload_sites(
            spark, open_file_source(spark, path), str(tmp_path / "table")
        )
    assert collect_rows(table.read().select("site_name")) == [("New",)]
    assert collect_rows(table.rejected().select("line_text")) == [('"New',)]


def test_merge_is_idempotent_and_order_independent(
    spark, folders, tmp_path, many_tasks
):
    summary_df, updates_df = read_tables(
        spark, folders["awkward"], "dose_summary", "summary_updates"
    )
    store = SummaryStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.merge(updates_df)
    store.create(summary_df)

    is_newer = F.col("update_id") >= 70
    store.merge(updates_df.filter(is_newer))
    failing_total = F.when(F.col("area_id") == 1, F.raise_error("stopped")).otherwise(
        F.col("total")
    )
    with pytest.raises(Exception, match="stopped"):
        store.merge(
            updates_df.filter(F.isnotnull("dose_date")).withColumn(
                "total", failing_total
            )
        )
    store.create(summary_df)
    store.merge(updates_df.filter(~is_newer))
    store.merge(updates_df.filter(is_newer))

    expected = run_duckdb_query(
        folders["awkward"], equivalent_sql(merge_summary_updates)
    )
    assert_same_table(store.rows.read().toArrow(), expected)
    null_key_df = updates_df.filter("area_id IS NULL OR dose_date IS NULL").distinct()
    assert to_multiset(store.set_aside.read()) == to_multiset(null_key_df)


def test_load_is_applied_exactly_once_across_restarts(spark, tmp_path):
    def make_batch(day, total):
        return make_df(
            spark, "dose_summary", [{"area_id": 1, "dose_date": day, "total": total}]
        )

    assert MonthTotals(spark, str(tmp_path)).apply(
        make_batch("2021-01-05", 10), "first"
    )
    restarted_totals = MonthTotals(spark, str(tmp_path))
    assert not restarted_totals.apply(make_batch("2021-01-05", 10), "first")
    assert restarted_totals.apply(make_batch("2021-01-31", -3), "late")
    assert collect_rows(restarted_totals.read().select("total", "n_rows")) == [(7, 2)]


def test_clean_summary_quarantines_null_key_rows_from_all_sources(
    spark, folders, tmp_path
):
    build_clean_summary(spark, folders["awkward"], str(tmp_path))
    source_dfs = read_tables(
        spark, folders["awkward"], "dose_detail", "dose_summary", "summary_updates"
    )
    null_key_counts = [
        df.filter("area_id IS NULL OR dose_date IS NULL").count() for df in source_dfs
    ]
    quarantine_counts_df = (
        SnapshotTable(spark, f"{tmp_path}/set_aside")
        .read()
        .groupBy("source_name")
        .count()
    )
    assert sorted(collect_rows(quarantine_counts_df)) == list(
        zip(["detail", "summary", "update"], null_key_counts)
    )


def test_history_updates_incrementally_and_supports_as_of_queries(spark, tmp_path):
    def make_record(hour, total, update_id=None):
        key = {"area_id": 1, "dose_date": "2021-03-27", "update_id": update_id}
        return {**key, "received_at": f"2021-03-28 0{hour}:30:00.5", "total": total}

    summary_df = make_df(
        spark,
        "dose_summary",
        [make_record(1, 10), make_record(2, 5), make_record(5, 99)],
    )
    # Update 7 changes no values, but must still supersede the late-arriving update 6.
    updates = [make_record(3, 15, 7), make_record(4, 1, 6), make_record(6, 10, 8)]
    source_dfs = summary_df, make_df(spark, "summary_updates", updates)
    history = SummaryHistory(spark, str(tmp_path))
    for hour in (1, 2, 2, 3, 9):
        history.extend(*(df.filter(F.hour("received_at") <= hour) for df in source_dfs))

    validity_hours = F.hour("valid_from"), F.hour("valid_to")
    versions_df = history.versions().select("version_no", *validity_hours, "total")
    assert sorted(collect_rows(versions_df)) == [
        (1, 1, 2, 10),
        (2, 2, 6, 15),
        (3, 6, None, 10),
    ]
    timestamps = [
        datetime(2021, 3, 28, *time)
        for time in ((0,), (2, 30), (2, 30, 0, 500_000), (23,))
    ]
    totals = [
        collect_rows(history.as_of(timestamp).select("total"))
        for timestamp in timestamps
    ]
    assert totals == [[], [(10,)], [(15,)], [(10,)]]


def test_build_summary_history_is_idempotent(spark, folders, tmp_path):
    first_run = to_multiset(
        build_summary_history(spark, folders["awkward"], str(tmp_path))
    )
    assert (
        to_multiset(build_summary_history(spark, folders["awkward"], str(tmp_path)))
        == first_run
    )
