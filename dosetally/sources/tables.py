"""Schemas and readers for the campaign's Parquet tables, stored in a single data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Loads and streams process a backlog in batches of this size to limit work lost on interruption.
FILES_PER_BATCH = 10_000

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

_DOSE_COLUMNS_DDL = (
    "male bigint, female bigint, first_doses bigint, second_doses bigint, single_doses bigint, "
    "region_name string, received_at timestamp_ntz"
)

SCHEMAS = {
    "summary_lines": LINES_SCHEMA,
    "detail_lines": LINES_SCHEMA,
    "site_lines": LINES_SCHEMA,
    "population_lines": LINES_SCHEMA,
    "dose_summary": f"dose_date date, area_id bigint, total bigint, {_DOSE_COLUMNS_DDL}",
    "dose_detail": f"dose_date date, area_id bigint, vaccine string, age_group string, {_DOSE_COLUMNS_DDL}",
    "summary_updates": f"update_id bigint, dose_date date, area_id bigint, total bigint, {_DOSE_COLUMNS_DDL}",
    "vaccination_sites": "area_id bigint, site_name string, site_type string, region_name string",
    "region_population": "region_name string, population bigint",
    "region_zones": "region_name string, zone_name string",
    "region_aliases": "alias_name string, region_name string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream that processes each new file once."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # File streams require a directory or glob. The braces make a glob, so single files work too.
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(null_cols).limit(0)
