"""Merge the summary, update and detail feeds into one table of doses per area and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.functions.columns import all_not_null, sum_or_zero
from dosetally.operators.joins import broadcast_if_small, union_by_name
from dosetally.plans.loading.restatements import AREA_DAY_KEYS
from dosetally.session import get_sized_session
from dosetally.sources.stored import write_snapshot
from dosetally.sources.tables import read_tables
from dosetally.workspace import checkpoint, scratch_path, run_concurrently

# Sources of daily counts, from lowest to highest precedence.
SOURCES = ["detail", "summary", "update"]

_COUNT_COLUMNS = [
    "total",
    "male",
    "female",
    "first_doses",
    "second_doses",
    "single_doses",
]


def build_clean_daily_summary(
    detail: DataFrame, summary: DataFrame, updates: DataFrame
) -> DataFrame:
    """Select daily counts from the highest-precedence source, with one region name per area.

    The update with the highest ID takes precedence, then summary rows, then detail rows. Resent
    rows are deduplicated, null counts are treated as 0, and rows with a null area or date are
    dropped. Each feed is read once and aggregated by area, day and region name before the union.
    """
    sums = [sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS]
    detail = detail.withColumn("total", F.zeroifnull("male") + F.zeroifnull("female"))

    def aggregate_feed(df: DataFrame, source_no: int) -> DataFrame:
        version_cols = ["update_id"] if "update_id" in df.columns else []
        deduplicated = (
            df.filter(all_not_null(*AREA_DAY_KEYS)).drop("received_at").distinct()
        )
        daily = deduplicated.groupBy(*AREA_DAY_KEYS, *version_cols, "region_name").agg(
            *sums
        )
        return daily.withColumn("source_no", F.lit(source_no))

    combined = checkpoint(
        union_by_name(
            map(aggregate_feed, (detail, summary, updates), range(len(SOURCES)))
        )
    )
    resolved = (
        combined.groupBy(*AREA_DAY_KEYS, "source_no", "update_id")
        .agg(*sums)
        .groupBy(AREA_DAY_KEYS)
        .agg(F.max(F.struct("source_no", "update_id", *_COUNT_COLUMNS)).alias("best"))
        .select(*AREA_DAY_KEYS, "best.*")
    )
    source_name = F.get(F.lit(SOURCES), "source_no").alias("source_name")
    enriched = resolved.join(
        broadcast_if_small(get_most_frequent_regions(combined)), "area_id", "left"
    )
    return enriched.select(*AREA_DAY_KEYS, "region_name", source_name, *_COUNT_COLUMNS)


def get_most_frequent_regions(df: DataFrame) -> DataFrame:
    """Return the non-empty region name each area used on the most days, or the lowest on a tie."""
    grouped = df.filter(F.col("region_name") != "").groupBy("area_id", "region_name")
    day_counts = grouped.agg(F.count_distinct("dose_date").alias("n_days"))
    most_frequent = F.min(F.struct(-F.col("n_days"), "region_name"))["region_name"]
    return day_counts.groupBy("area_id").agg(most_frequent.alias("region_name"))


def build_clean_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build daily doses per area from all three feeds, handling duplicates, updates and gaps.

    The table is written to ``<output>/rows``. Rows with a null area or date are quarantined in
    ``<output>/set_aside``.
    """
    table_names = "dose_detail", "dose_summary", "summary_updates"
    feeds = read_tables(spark, data_dir, *table_names)
    sized_session = get_sized_session(spark, sum(df.count() for df in feeds))
    sized_feeds = read_tables(sized_session, data_dir, *table_names)
    output = output or scratch_path(spark, "clean_summary")
    quarantined = union_by_name(
        df.filter(~all_not_null(*AREA_DAY_KEYS)).withColumn("source_name", F.lit(name))
        for name, df in zip(SOURCES, feeds)
    )
    snapshot, _ = run_concurrently(
        spark,
        lambda: write_snapshot(
            build_clean_daily_summary(*sized_feeds), f"{output}/rows", reader=spark
        ),
        lambda: write_snapshot(quarantined, f"{output}/set_aside"),
    )
    return snapshot
