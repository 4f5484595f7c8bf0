"""Streaming reports. Each reuses the aggregations and calculations of its batch version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.functions.columns import all_not_null, sum_or_zero
from dosetally.functions.dates import Period, delay_days
from dosetally.plans.campaign import SINCE_2021, SINCE_CAMPAIGN_START
from dosetally.plans.reports import site_rate, top_coverage, women_stats
from dosetally.sources.stored import AppendTable
from dosetally.sources.tables import read_table, read_tables, stream_table
from dosetally.streaming.live import LiveTable, start_foreach_batch, publish_totals
from dosetally.workspace import checkpoint, scratch_path


def start_live_site_rate(
    summary_df: DataFrame,
    sites_df: DataFrame,
    folder: str,
    every: str | None = None,
    period: Period = SINCE_2021,
) -> LiveTable:
    """Maintain floored daily doses per site by region and month. Sites are counted at startup only."""
    site_counts_df = checkpoint(site_rate.site_counts().of(sites_df))

    def compute_rates(totals_df: DataFrame) -> DataFrame:
        return totals_df.join(site_counts_df, "region_name").select(
            "month_start",
            "region_name",
            F.col("total").cast("long"),
            "n_sites",
            site_rate.floored_rate(),
        )

    return publish_totals(
        site_rate.month_totals(period).of(summary_df), compute_rates, folder, every
    )


def start_live_women_stats(
    detail_df: DataFrame,
    folder: str,
    every: str | None = None,
    period: Period = SINCE_2021,
) -> LiveTable:
    """Maintain monthly statistics of women's daily doses.

    The streaming state holds daily sums rather than the statistics, so a day's partial sum does not
    persist as a stale minimum after late rows increase it.
    """
    daily_totals_df = women_stats.daily_totals(period).of(detail_df)
    return publish_totals(daily_totals_df, women_stats.day_stats, folder, every)


def start_live_top_coverage(
    summary_df: DataFrame,
    population_df: DataFrame,
    zones_df: DataFrame,
    folder: str,
    every: str | None = None,
    period: Period = SINCE_CAMPAIGN_START,
    k: int = 3,
) -> LiveTable:
    """Maintain the top ``k`` regions by coverage in each zone.

    The streaming state holds totals for all regions, so any region can later enter the top ``k``.
    """

    def rank_regions(totals_df: DataFrame) -> DataFrame:
        ranked_df = top_coverage.leaders(
            totals_df, top_coverage.get_region_populations(population_df), zones_df, k
        )
        coverage = F.col("coverage_pct").cast("double")
        return ranked_df.select("zone_name", "place", "region_name", coverage)

    totals_df = top_coverage.region_totals(period.holds("dose_date")).of(summary_df)
    return publish_totals(totals_df, rank_regions, folder, every)


def start_live_week_totals(
    summary_df: DataFrame,
    folder: str,
    every: str | None = None,
    max_delay_days: int = 3,
) -> LiveTable:
    """Maintain sliding seven-day dose totals per region, counting late rows separately.

    Lateness depends on a row's own delay, not its position in the stream. The state holds daily
    sums, and only those are exploded into their seven windows. Late rows are also written in full
    to a separate table.
    """
    valid_df = summary_df.filter(all_not_null("dose_date", "region_name", "total"))
    is_late = delay_days("dose_date", "received_at") > max_delay_days
    measures = {
        "n_rows": F.count_if(~is_late),
        "total": F.sum(F.when(~is_late, F.col("total"))),
        "late_rows": F.count_if(is_late),
        "late_total": F.sum(F.when(is_late, F.col("total"))),
    }
    daily_totals_df = valid_df.groupBy("region_name", "dose_date").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )

    def compute_week_totals(totals_df: DataFrame) -> DataFrame:
        return (
            totals_df.withColumn(
                "day_of_week", F.explode(F.sequence(F.lit(0), F.lit(6)))
            )
            .groupBy(
                "region_name",
                F.date_sub("dose_date", "day_of_week").alias("week_start"),
            )
            .agg(*(sum_or_zero(name).alias(name) for name in measures))
        )

    weekly_table = publish_totals(
        daily_totals_df, compute_week_totals, f"{folder}/weeks", every
    )
    late_table = AppendTable(
        summary_df.sparkSession, f"{folder}/late", summary_df.schema
    )
    late_query = start_foreach_batch(
        valid_df.filter(is_late), f"{folder}/late", late_table.append, every
    )
    return LiveTable(
        [*weekly_table.queries, late_query], weekly_table.read, late_table.read
    )


def stream_rate_per_site(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the per-site dose rate report as summary rows arrive."""
    summary_df = stream_table(spark, data_dir, "dose_summary")
    sites_df = read_table(spark, data_dir, "vaccination_sites")
    return start_live_site_rate(
        summary_df, sites_df, output or scratch_path(spark, "rates"), every
    ).wait()


def stream_group_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain monthly statistics of women's daily doses, accounting for late-arriving rows."""
    detail_df = stream_table(spark, data_dir, "dose_detail")
    return start_live_women_stats(
        detail_df, output or scratch_path(spark, "stats"), every
    ).wait()


def stream_top_coverage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the top three regions by coverage in each zone."""
    summary_df = stream_table(spark, data_dir, "dose_summary")
    population_df, zones_df = read_tables(
        spark, data_dir, "region_population", "region_zones"
    )
    folder = output or scratch_path(spark, "leaders")
    return start_live_top_coverage(
        summary_df, population_df, zones_df, folder, every
    ).wait()


def stream_week_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain sliding seven-day region totals, counting rows over three days late separately."""
    summary_df = stream_table(spark, data_dir, "dose_summary")
    return start_live_week_totals(
        summary_df, output or scratch_path(spark, "weeks"), every
    ).wait()
