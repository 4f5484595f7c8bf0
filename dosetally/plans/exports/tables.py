"""Full-table exports for downstream consumers. Each export requires a new output directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.functions.columns import nulls_last
from dosetally.operators.joins import join_lookup
from dosetally.operators.ordering import number_rows
from dosetally.sources.paths import require_new_path
from dosetally.sources.report_files import read_tuples, write_tuples
from dosetally.sources.tables import read_table, read_tables
from dosetally.workspace import scratch_path

_DETAIL_SORT_COLUMNS = (
    "region_name",
    "dose_date",
    "age_group",
    "area_id",
    "vaccine",
    "male",
    "female",
)


def export_sorted(
    df: DataFrame, sort_cols: Sequence[str], output: str, spread: Column | None = None
) -> DataFrame:
    """Write sorted rows with a sequential ``row_no`` to Parquet files named in sort order.

    ``spread`` salts the sort key so that a large run of identical rows does not land in one file.
    """
    require_new_path(df.sparkSession, output)
    numbered = number_rows(df, nulls_last(*sort_cols), spread)
    numbered.write.parquet(output)
    return df.sparkSession.read.schema(numbered.schema).parquet(output)


def export_by_zone(df: DataFrame, zones: DataFrame, output: str) -> DataFrame:
    """Enrich rows with their region's zone and write them partitioned by zone, without a shuffle.

    Rows without a zone go to ``zone=(none)``. The data files also contain ``zone_name``, so each
    partition directory is self-contained and can be shared on its own.
    """
    zone = F.col("zone_name")
    partition_value = (
        F.when(zone.isNull(), "(none)")
        .when(zone == "", "(empty)")
        .otherwise(F.url_encode(zone))
    )
    enriched = join_lookup(df, zones, "region_name")
    enriched.withColumn("zone", partition_value).write.partitionBy("zone").parquet(
        output
    )
    return df.sparkSession.read.schema(enriched.schema).parquet(
        output, recursiveFileLookup=True
    )


def sort_multi_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the full detail table in report order (region first), with row numbers."""
    detail = read_table(spark, data_dir, "dose_detail").select(*_DETAIL_SORT_COLUMNS)
    output = output or scratch_path(spark, "sorted")
    return export_sorted(
        detail, _DETAIL_SORT_COLUMNS, output, spread=F.col("_metadata.row_index")
    )


def classify_by_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every summary row with its region's zone, partitioned by zone."""
    summary, zones = read_tables(spark, data_dir, "dose_summary", "region_zones")
    df = summary.select("dose_date", "area_id", "region_name", "total", "first_doses")
    return export_by_zone(df, zones, output or scratch_path(spark, "zones"))


def render_tuple_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the site table as text in the reports' tuple format."""
    output = output or scratch_path(spark, "sites")
    write_tuples(read_table(spark, data_dir, "vaccination_sites"), output)
    return spark.read.text(output).toDF("line_text")


def restore_tuple_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the site table as tuple lines and parse them losslessly back into typed rows."""
    sites = read_table(spark, data_dir, "vaccination_sites")
    output = output or scratch_path(spark, "sites")
    write_tuples(sites, output)
    return read_tuples(spark, output, sites.schema)
