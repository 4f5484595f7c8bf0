"""Data quality checks on input files, to run before loading or reporting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetally.functions.columns import sum_or_zero
from dosetally.functions.parsing import count_fields
from dosetally.operators.joins import union_by_name
from dosetally.sources.deliveries import FileSource, open_archive
from dosetally.sources.layouts import DETAIL, LAYOUTS, SUMMARY, Layout, find_rejects
from dosetally.sources.stored import write_snapshot
from dosetally.workspace import scratch_path


def find_bad_lines(files: FileSource, layout: Layout) -> DataFrame:
    """Return each line that a load would reject, with its file, line number and first error."""
    return find_rejects(files.data_lines(), layout)


def audit_files(files: FileSource) -> DataFrame:
    """Count each file's blank, header and duplicate lines, and lines with the wrong field count.

    Identical lines are grouped first. That single shuffle finds duplicates and repeated headers,
    and distributes a large file across all tasks. Later stages process only a few rows per file.
    """
    distinct_lines = (
        files.lines()
        .groupBy("file_name", "line_text")
        .agg(F.count("*").alias("copies"), F.min("line_no").alias("line_no"))
    )
    width_counts = distinct_lines.groupBy(
        "file_name",
        count_fields("line_text").alias("width"),
        (F.col("line_text") == "").alias("blank"),
    ).agg(
        F.sum("copies").alias("n"),
        F.count("*").alias("n_different"),
        F.min("line_no").alias("line_no"),
        F.min_by("copies", "line_no").alias("copies_of_first"),
    )

    file_window = Window.partitionBy("file_name").orderBy("line_no")
    has_header = (F.row_number().over(file_window) == 1).cast("int")
    width_counts = width_counts.withColumns(
        {
            "header_width": F.first("width").over(file_window),
            "n_headers": has_header * F.col("copies_of_first"),
            "n_different": F.col("n_different") - has_header,
        }
    )

    def sum_non_blank(count: Column, condition: Column | bool = True) -> Column:
        return sum_or_zero(F.when(~F.col("blank") & condition, count))

    n_data = F.col("n") - F.col("n_headers")
    return width_counts.groupBy("file_name", "header_width").agg(
        F.sum("n").alias("n_lines"),
        sum_or_zero(F.when(F.col("blank"), F.col("n"))).alias("blank_lines"),
        sum_non_blank(F.col("n_headers")).alias("header_lines"),
        sum_non_blank(n_data).alias("data_lines"),
        sum_non_blank(n_data, F.col("width") < F.col("header_width")).alias(
            "narrow_lines"
        ),
        sum_non_blank(n_data, F.col("width") > F.col("header_width")).alias(
            "wide_lines"
        ),
        sum_non_blank(n_data - F.col("n_different")).alias("repeated_lines"),
    )


def _union_feeds(results_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.select(F.lit(feed).alias("feed"), "*")
        for feed, df in results_by_feed.items()
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rejected dose lines to a quarantine table for their senders to fix, and return it."""
    rejects_by_feed = {
        layout.feed: find_bad_lines(open_archive(spark, data_dir, layout.feed), layout)
        for layout in (SUMMARY, DETAIL)
    }
    return write_snapshot(
        _union_feeds(rejects_by_feed), output or scratch_path(spark, "quarantine")
    )


def audit_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count header, blank, duplicate and malformed lines in each file of the four feeds."""
    audits_by_feed = {
        feed: audit_files(open_archive(spark, data_dir, feed)) for feed in LAYOUTS
    }
    return _union_feeds(audits_by_feed)
