"""Steps that parse input lines into typed fields and write rows back out as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.functions import parsing
from dosetally.operators.aggregates import sum_by_month
from dosetally.sources.deliveries import TextFiles, open_archive, drop_empty_lines
from dosetally.sources.layouts import SUMMARY
from dosetally.sources.report_files import ReportFolder
from dosetally.sources.tables import read_table, read_tables
from dosetally.workspace import scratch_path


def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop header lines, including repeated headers, from each summary file."""
    return open_archive(spark, data_dir, "summary").without_headers()


def drop_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop empty lines from the coverage report's summary and population inputs."""
    summary, population = read_tables(
        spark, data_dir, "summary_lines", "population_lines"
    )
    return drop_empty_lines(summary.unionByName(population))


def split_and_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw date, total and region from each summary line; missing fields are null."""
    fields = parsing.split_plain("line_text", limit=SUMMARY.width + 1)
    selected_fields = SUMMARY.only("dose_date", "total", "region_name").fields
    text_cols = (
        F.get(fields, field.position).alias(f"{field.name}_text")
        for field in selected_fields
    )
    return read_table(spark, data_dir, "summary_lines").select(
        "file_name", "line_no", *text_cols
    )


def string_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the time component from each summary line's date field."""
    day_text = parsing.date_prefix("dose_date_text").alias("day_text")
    return split_and_index(spark, data_dir).select("file_name", "line_no", day_text)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each summary line's raw and parsed date; invalid dates parse to null."""
    dose_date = parsing.parse_date("dose_date_text").alias("dose_date")
    return split_and_index(spark, data_dir).select(
        "file_name", "line_no", "dose_date_text", dose_date
    )


def cast_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each summary line's total to integer, double and string; invalid totals become null."""
    return (
        split_and_index(spark, data_dir)
        .select(
            "file_name", "line_no", parsing.parse_integer("total_text").alias("total")
        )
        .withColumn("total_double", F.col("total").cast("double"))
        .withColumn("total_text", F.col("total").cast("string"))
    )


def write_single_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write sorted totals by region and month to one text file and return its numbered lines."""
    summary = read_table(spark, data_dir, "dose_summary")
    totals = sum_by_month(summary, ["region_name"], "dose_date", "total")
    folder = ReportFolder.new(spark, output or scratch_path(spark, "totals"))
    folder.write(totals.orderBy("region_name", "month_start"))
    return TextFiles.at(spark, str(folder.file)).lines().drop("file_name")
