"""Small extracts of the detail table: latest records, top-k records and random samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosetally.functions.columns import nulls_last
from dosetally.operators.ordering import top_per_group_by_score, top_n_by_score
from dosetally.operators.sampling import sample_per_group
from dosetally.sources.tables import read_table


def get_latest_records(df: DataFrame, n: int = 20) -> DataFrame:
    """Return the last ``n`` rows received, breaking ties deterministically on the other columns."""
    return top_n_by_score(
        df, "received_at", nulls_last(*df.drop("received_at").columns), n
    )


def get_top_female_counts(detail: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` rows by doses given to women for each region and age group."""
    keys = ("region_name", "age_group")
    tiebreakers = ("dose_date", "area_id", "vaccine")
    top_k = top_per_group_by_score(detail, keys, "female", nulls_last(*tiebreakers), k)
    return top_k.select(*keys, "place", "female", *tiebreakers)


def sample_by_region(detail: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` random rows per region, weighted to represent all of its rows."""
    output_cols = ("dose_date", "area_id", "vaccine", "age_group", "male", "female")
    sample = sample_per_group(
        detail.select("region_name", *output_cols), "region_name", size, seed
    )
    return sample.select("region_name", "draw_no", *output_cols, "weight")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently received detail rows for spot-checking a load."""
    return get_latest_records(read_table(spark, data_dir, "dose_detail"))


def top_k_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three detail rows by doses given to women, per region and age group."""
    return get_top_female_counts(read_table(spark, data_dir, "dose_detail"))


def sample_detail_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible weighted sample of 200 detail rows per region for use in a notebook."""
    return sample_by_region(read_table(spark, data_dir, "dose_detail"))
