"""Test streams with out-of-order batches and a failure between sink write and checkpoint commit."""

import random
import time
from datetime import date, timedelta
from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dosetally.catalog import all_queries, equivalent_sql
from dosetally.operators.windows import crowded_keys
from dosetally.sources.deliveries import stream_text_files
from dosetally.sources.paths import SharedPath
from dosetally.sources.tables import SCHEMAS, stream_table, table_path
from dosetally.streaming import loading, monitoring, reports
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_table,
    to_multiset,
    run_duckdb_query,
    collect_rows,
    write_text,
)

STREAMING_QUERIES = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}
SOURCE_TABLES = ("dose_summary", "dose_detail", "summary_updates", "detail_lines")


def append_file(data_dir, table, rows):
    """Append the rows to a table as a new Parquet file."""
    table_dir = Path(table_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def assert_stream_correct_after_restart(spark, tmp_path, monkeypatch, query_name):
    data_dir, batches = str(tmp_path / "tables"), {}
    for table, rows in generate_edge_case_tables().items():
        if table in SOURCE_TABLES:
            random.Random(8).shuffle(rows)
            batches[table] = iter([rows[0::3], rows[1::3], rows[2::3]])
        else:
            append_file(data_dir, table, rows)

    def ingest_next_batch():
        for table, batch_iter in batches.items():
            append_file(data_dir, table, next(batch_iter))
        return STREAMING_QUERIES[query_name](spark, data_dir, str(tmp_path / "out"))

    def commit_then_fail(marker, original_touch=SharedPath.touch):
        original_touch(marker)
        raise OSError("stopped")

    ingest_next_batch()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(SharedPath, "touch", commit_then_fail)
        ingest_next_batch()
    result_df = ingest_next_batch()

    assert spark.streams.active == []
    assert_same_table(
        result_df.toArrow(),
        run_duckdb_query(data_dir, equivalent_sql(STREAMING_QUERIES[query_name])),
    )


def test_feed_matching_handles_hot_keys_across_batches_and_restarts(
    spark, tmp_path, monkeypatch
):
    hot_key_dfs = []

    def spy_on_hot_keys(*args):
        hot_key_dfs.append(crowded_keys(*args))
        return hot_key_dfs[-1]

    monkeypatch.setattr(monitoring, "crowded_keys", spy_on_hot_keys)
    match_with_low_skew_threshold = partial(monitoring.live_feed_matches, crowd=4)
    monkeypatch.setattr(monitoring, "live_feed_matches", match_with_low_skew_threshold)
    assert_stream_correct_after_restart(
        spark, tmp_path, monkeypatch, "stream_match_feeds"
    )
    assert hot_key_dfs and not any(df.isEmpty() for df in hot_key_dfs)


@pytest.mark.parametrize(
    "name",
    [
        "stream_drop_resent",
        "stream_apply_updates",
        "stream_match_feeds",
        "stream_reporting_spells",
    ],
)
def test_single_row_batch_does_not_read_or_rewrite_unrelated_partitions(
    spark, tmp_path, name
):
    data_dir = str(tmp_path / "tables")
    output_dir = tmp_path / "out"
    days = [date(2021, 1, 1) + timedelta(days=10 * n) for n in range(12)]

    def ingest_batch(rows):
        for table in ("dose_summary", "dose_detail", "summary_updates"):
            append_file(data_dir, table, rows)
        return STREAMING_QUERIES[name](spark, data_dir, str(output_dir))

    def make_row(day, area, version):
        time_fields = {"dose_date": day, "received_at": f"{day} 1{version}:00"}
        return {
            **time_fields,
            "area_id": area,
            "total": version,
            "male": version,
            "update_id": version,
        }

    for table in SCHEMAS:
        append_file(data_dir, table, [])
    ingest_batch([make_row(day, area, 1) for day in days for area in range(5)])
    original_files = {
        path: path.read_bytes() for path in output_dir.rglob("day=*/*.parquet")
    }
    # Deliberately corrupt earlier date partitions so that reading any of them fails the batch.
    for path, content in original_files.items():
        if path.parent.name < f"day={days[9]}":
            path.write_bytes(bytes(len(content)))
    result_df = ingest_batch([make_row(days[9], 3, 2)])
    for path, content in original_files.items():
        path.write_bytes(content)

    new_files = set(output_dir.rglob("day=*/*.parquet")) - set(original_files)
    assert {path.parent.name for path in new_files} == {f"day={days[9]}"}
    assert_same_table(
        result_df.toArrow(),
        run_duckdb_query(data_dir, equivalent_sql(STREAMING_QUERIES[name])),
    )


def test_running_stream_ingests_new_text_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    lines_df = stream_text_files(spark, str(input_dir))
    stream = loading.start_live_load(lines_df, str(tmp_path / "out"), every="1 second")
    try:
        for n in (1, 2):
            staging_path = write_text(
                tmp_path / "new", ["head", "", f"2021-01-05,,,90+,,{n},,,,,,,Alba"]
            )
            Path(staging_path).rename(input_dir / f"{n}.csv")
            deadline = time.monotonic() + 120
            while stream.read().count() < n and time.monotonic() < deadline:
                time.sleep(0.2)
    finally:
        stream.stop()
    assert to_multiset(stream.read().select("female")) == to_multiset([(1,), (2,)])
    assert collect_rows(stream.set_aside().select("line_text")) == [
        ("head",),
        ("head",),
    ]


def test_late_rows_are_quarantined_exactly_once(spark, tmp_path):
    base_row = {"dose_date": "2021-01-01", "region_name": "Alba"}
    for total, received_at in (
        (1, "2021-01-04 23:59"),
        (2, "2021-01-05 00:00"),
        (4, "2021-03-01"),
    ):
        append_file(
            tmp_path,
            "dose_summary",
            [{**base_row, "total": total, "received_at": received_at}],
        )
    summary_df = stream_table(spark, str(tmp_path), "dose_summary", files_per_batch=2)
    for _ in range(2):
        stream = reports.start_live_week_totals(summary_df, str(tmp_path / "out"))
        assert collect_rows(stream.wait().select("total", "late_total")) == [(1, 6)] * 7
    assert to_multiset(stream.set_aside().select("total")) == to_multiset([(2,), (4,)])


def test_small_state_uses_few_partitions_without_changing_session_config(
    spark, folders, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "5000"})
    with mock.patch.object(spark.conf, "set") as mock_conf_set:
        reports.stream_top_coverage(spark, folders["awkward"], str(tmp_path))
    mock_conf_set.assert_not_called()
    assert len(list(tmp_path.glob("_checkpoint/state/0/[0-9]*"))) == 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_totals_are_retained_while_sites_table_is_empty(spark, tmp_path):
    row = {"dose_date": "2021-01-01", "region_name": "Alba", "total": 31}
    for sites, expected in (([], []), ([{"region_name": "Alba"}], [(2.0,)])):
        append_file(tmp_path, "vaccination_sites", sites)
        append_file(tmp_path, "dose_summary", [row])
        rates_df = reports.stream_rate_per_site(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert collect_rows(rates_df.select("daily_per_site")) == expected


def test_updates_with_null_keys_are_quarantined(spark, tmp_path):
    append_file(
        tmp_path,
        "summary_updates",
        [(1, "2021-01-01", 5), (2, None, 5), (3, "2021-01-01")],
    )
    updates_df = stream_table(spark, str(tmp_path), "summary_updates")
    stream = loading.start_live_updates(updates_df, str(tmp_path / "out"))
    assert collect_rows(stream.wait().select("update_id")) == [(1,)]
    assert to_multiset(stream.set_aside().select("update_id")) == to_multiset(
        [(2,), (3,)]
    )


def test_late_row_merges_two_session_windows(spark, tmp_path):
    def ingest_and_get_session_sizes(*timestamps):
        append_file(
            tmp_path,
            "dose_summary",
            [{"area_id": 1, "received_at": ts} for ts in timestamps],
        )
        sessions_df = monitoring.stream_reporting_spells(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return [
            row.n_rows for row in sessions_df.orderBy("first_received_at").collect()
        ]

    # A 72-hour wall-clock gap starts a new session, even across a daylight saving time change.
    assert ingest_and_get_session_sizes(
        "2021-03-26", "2021-03-29", "2021-03-31 23:59:59.999999"
    ) == [1, 2]
    assert ingest_and_get_session_sizes("2021-03-27") == [4]
