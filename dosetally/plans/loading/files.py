"""Load source files into typed tables. Every line is ignored, rejected or stored."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.sources.deliveries import FileSource, open_archive
from dosetally.sources.layouts import DETAIL, SITES, SUMMARY
from dosetally.sources.loaded import LoadedTable, ReloadedTable
from dosetally.sources.tables import FILES_PER_BATCH
from dosetally.workspace import cached, scratch_path


def load_in_batches(
    files: FileSource, table: LoadedTable, files_per_commit: int
) -> Iterator[int]:
    """Load new files in batches, yielding the batch's file count after each commit.

    Files are listed once and tracked by name, so a corrected file needs a new name.
    """
    if files_per_commit < 1:
        raise ValueError("a commit takes at least one file")
    with cached(
        files.file_names().join(table.stored_files(), "file_name", "left_anti")
    ) as missing:
        pending = missing
        while batch := [
            name for (name,) in pending.orderBy("file_name").take(files_per_commit)
        ]:
            table.load(files.only(batch).data_lines(), "files", batch)
            yield len(batch)
            if len(batch) < files_per_commit:
                break
            pending = missing.filter(F.col("file_name") > batch[-1])


def load_new_files(
    files: FileSource, table: LoadedTable, files_per_commit: int = FILES_PER_BATCH
) -> int:
    """Load all files not yet in the table and return the number loaded.

    The load is idempotent, and an interruption loses at most one commit's work.
    """
    return sum(load_in_batches(files, table, files_per_commit))


def reload_sites(spark: SparkSession, files: FileSource, output: str) -> LoadedTable:
    """Overwrite the site table. Commas in quoted names do not shift the region column."""
    table = ReloadedTable(spark, output, SITES)
    table.load(files.data_lines(), "sites")
    return table


def load_summary_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the daily summary files into a typed table partitioned by month."""
    table = LoadedTable(spark, output or scratch_path(spark, "summary"), SUMMARY)
    load_new_files(open_archive(spark, data_dir, "summary"), table)
    return table.read().select(SUMMARY.names)


def load_detail_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the detail files into a typed table, stopping after one file and then resuming."""
    files = open_archive(spark, data_dir, "detail")
    table = LoadedTable(spark, output or scratch_path(spark, "detail"), DETAIL)
    with closing(load_in_batches(files, table, files_per_commit=1)) as first_run:
        next(first_run, 0)
    load_new_files(files, table)
    return table.read()


def load_site_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the site files into the site table, handling quoted names."""
    files = open_archive(spark, data_dir, "site")
    table = reload_sites(spark, files, output or scratch_path(spark, "sites"))
    return table.read().select(SITES.names)
