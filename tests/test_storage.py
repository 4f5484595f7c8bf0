"""Test stored tables, report folders and the shared folder, including partial write failures."""

import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from dosetally.sources.paths import SharedPath
from dosetally.sources.report_files import ReportFolder
from dosetally.sources.stored import AppendTable, DatePartitionedTable, SnapshotTable
from dosetally.workspace import checkpoint, scratch_path, shared_folder
from tests.support import to_multiset, make_df, collect_rows

DATE_SCHEMA = "day date, n bigint"


def inject_task_failure(df):
    """Return a DataFrame that raises an error in the task that processes id 7."""
    failing_id = F.when(F.col("id") == 7, F.raise_error("stopped")).otherwise(
        F.col("id")
    )
    return df.withColumn("id", failing_id)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert collect_rows(table.read()) == []
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(inject_task_failure(spark.range(10)))
    assert to_multiset(table.read()) == to_multiset([(0,), (1,)])

    table.replace(spark.range(5, 6))
    assert collect_rows(table.read()) == [(5,)]
    assert {*table.superseded(), *table.folders()} == set(
        map(str, tmp_path.glob("commit=*"))
    )
    assert not set(table.superseded()) & set(table.folders())


def test_uncommitted_rows_are_not_visible(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(SharedPath, "touch", Mock(side_effect=OSError("stopped")))
        table.append(spark.range(3), "load")
    assert table.read().count() == 0

    table.append(spark.range(3), "load")
    assert table.read().count() == 3
    assert len(table.superseded()) == 1


def test_conflicting_concurrent_write_is_rejected(spark, tmp_path):
    class ConflictingTable(SnapshotTable):
        def _write(self, rows, folder):
            super()._write(rows, folder)
            SnapshotTable(spark, str(tmp_path), "id bigint").replace(spark.range(7, 8))

    with pytest.raises(RuntimeError, match="another job"):
        ConflictingTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    assert collect_rows(SnapshotTable(spark, str(tmp_path)).read()) == [(7,)]


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for label in ("batch-1", "batch-11", "batch-1"):
        table.append(spark.range(1), label)
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_merge_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), DATE_SCHEMA, "day")
    initial_df = make_df(
        spark, DATE_SCHEMA, [("2021-01-05", 1), ("2021-02-05", 2), (None, 3)]
    )
    table.replace_periods(initial_df, "a")
    initial_partitions = set(table.folders())

    def combine(existing_df, updates_df):
        assert to_multiset(existing_df.select("n")) == to_multiset([(2,), (3,)])
        return existing_df.unionByName(updates_df)

    updates_df = make_df(
        spark, DATE_SCHEMA, [("2021-02-28", 4), (None, 5), ("2022-01-01", 6)]
    )
    table.merge(updates_df, combine, "b")
    assert to_multiset(table.read().select("n")) == to_multiset(
        (n,) for n in range(1, 7)
    )
    assert [Path(path).name for path in initial_partitions & set(table.folders())] == [
        "month=2021-01-01"
    ]


def test_report_is_written_as_single_ordered_file(
    spark, tmp_path, many_tasks, configure
):
    configure({"spark.sql.files.maxRecordsPerFile": "100"})
    report_df = (
        spark.range(500).repartition(5).select("id", F.lit("x")).orderBy(F.desc("id"))
    )
    ReportFolder.new(spark, str(tmp_path / "out")).write(report_df)
    lines = (tmp_path / "out" / "part-00000").read_text().splitlines()
    assert lines == [f"({n}, 'x')" for n in reversed(range(500))]
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert [path.name for path in (tmp_path / "out").glob("part*")] == ["part-00000"]


def test_new_report_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ReportFolder.new(spark, str(tmp_path))


def test_failed_report_write_leaves_no_folder(spark, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        ReportFolder.new(spark, str(tmp_path / "out")).write(
            inject_task_failure(spark.range(10))
        )
    assert not (tmp_path / "out").exists()


def test_report_is_overwritten_only_by_successful_replace(spark, tmp_path):
    output_dir = tmp_path / "report"
    report_folder = ReportFolder(spark, str(output_dir))

    def read_lines():
        return collect_rows(spark.read.text(str(output_dir), recursiveFileLookup=True))

    report_folder.write(spark.range(3))
    original_lines = read_lines()
    with pytest.raises(FileExistsError):
        report_folder.write(spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        report_folder.write(inject_task_failure(spark.range(10)), replace=True)
    assert read_lines() == original_lines and len(original_lines) == 3

    assert collect_rows(report_folder.write(spark.range(9, 10), replace=True)) == [(9,)]
    assert len(read_lines()) == 1
    assert [path.name for path in tmp_path.iterdir()] == ["report"]


def test_failed_initial_report_write_can_be_retried(spark, tmp_path):
    report_folder = ReportFolder(spark, str(tmp_path / "report"))
    with pytest.raises(Exception, match="stopped"):
        report_folder.write(inject_task_failure(spark.range(10)))
    (tmp_path / "report").mkdir()
    assert collect_rows(report_folder.write(spark.range(1))) == [(0,)]


def test_checkpoint_can_clean_up_shuffles(spark):
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()

    def get_shuffle_ids():
        return set(tracker.shuffleStatuses().keys().mkString(" ").split())

    initial_ids = get_shuffle_ids()
    counts_df = spark.range(99).repartition(3).groupBy(F.col("id") % 9).count()
    checkpointed_df = checkpoint(counts_df, free_shuffles=True)
    assert get_shuffle_ids() <= initial_ids
    assert [n for _, n in checkpointed_df.collect()] == [11] * 9


def test_local_session_temp_folder_is_deleted_at_exit():
    script = """
from unittest.mock import Mock
from dosetally.workspace import shared_folder
unset = {"conf.get.return_value": None, "sparkContext.getCheckpointDir.return_value": None}
folder = shared_folder(Mock(**unset))
open(folder + "/left-behind", "w").close()
print(folder)
"""
    temp_dir = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
    )
    assert b"dosetally-" in temp_dir and not Path(temp_dir.decode().strip()).exists()


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first = scratch_path(spark, "x")
    second = scratch_path(spark, "x")
    assert first != second
    assert first.startswith(shared_folder(spark))


def test_shared_folder_uses_configured_checkpoint_dir():
    session = Mock()
    session.conf.get = {"spark.checkpoint.dir": "hdfs:///shared"}.get
    assert shared_folder(session) == "hdfs:///shared"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
