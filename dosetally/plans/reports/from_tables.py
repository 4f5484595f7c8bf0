"""Build the three reports from typed tables, with custom periods, unfloored means and reruns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosetally.functions.dates import Period
from dosetally.operators.aggregates import sum_by
from dosetally.operators.joins import replace_values
from dosetally.plans.campaign import (
    FIRST_HALF_2021,
    SECOND_QUARTER,
    SINCE_2021,
    UNTIL_MIDYEAR,
)
from dosetally.plans.quality.duplicate_sites import count_deduplicated_sites
from dosetally.plans.reports import site_rate, top_coverage, women_stats
from dosetally.sources.report_files import ReportFolder
from dosetally.sources.tables import read_table, read_tables
from dosetally.workspace import scratch_path


def compute_exact_site_rate(
    summary: DataFrame, sites: DataFrame, period: Period = SINCE_2021
) -> DataFrame:
    """Compute mean daily doses per site to two decimals, grouped and sorted by region and month."""
    totals = site_rate.month_totals(period).of(summary)
    return site_rate.build_exact_report(totals, site_rate.site_counts().of(sites))


def get_top_coverage_regions(
    summary: DataFrame,
    population: DataFrame,
    zones: DataFrame,
    aliases: DataFrame,
    period: Period = UNTIL_MIDYEAR,
    k: int = 3,
) -> DataFrame:
    """Return each zone's top ``k`` regions by coverage, in report order.

    Aliases are applied once, not transitively. Doses are pre-aggregated by spelling, so the alias
    lookup runs on a few totals instead of every row.
    """
    totals_by_spelling = top_coverage.region_totals(period.holds("dose_date")).of(
        summary
    )
    mapped_totals = replace_values(totals_by_spelling, "region_name", aliases)
    totals = sum_by(mapped_totals, ["region_name"], "first_doses")
    mapped_population = replace_values(population, "region_name", aliases)
    return top_coverage.build_numeric_report(
        top_coverage.leaders(totals, mapped_population, zones, k)
    )


def publish_site_rate(
    summary: DataFrame,
    sites: DataFrame,
    output: str,
    replace: bool = False,
    period: Period = FIRST_HALF_2021,
) -> DataFrame:
    """Publish the floored per-site report and return it as stored.

    An existing report is overwritten, in full, only if ``replace`` is true.
    """
    totals = site_rate.month_totals(period).of(summary)
    report = site_rate.build_floored_report(totals, site_rate.site_counts().of(sites))
    return ReportFolder(summary.sparkSession, output).write(report, replace)


def _write(report: DataFrame, output: str | None) -> DataFrame:
    spark = report.sparkSession
    return ReportFolder.new(spark, output or scratch_path(spark, "report")).write(
        report
    )


def daily_rate_per_site_exact(
    spark: SparkSession,
    data_dir: str,
    period: Period = SINCE_2021,
    output: str | None = None,
) -> DataFrame:
    """Report mean daily doses per site to two decimals, for each region and month in ``period``."""
    summary, sites = read_tables(spark, data_dir, "dose_summary", "vaccination_sites")
    return _write(compute_exact_site_rate(summary, sites, period), output)


def daily_rate_per_distinct_site(
    spark: SparkSession,
    data_dir: str,
    period: Period = SINCE_2021,
    output: str | None = None,
) -> DataFrame:
    """Write the per-site report for ``period``, deduplicating sites across spelling variants."""
    folder = ReportFolder.new(spark, output or scratch_path(spark, "report"))
    summary, sites = read_tables(spark, data_dir, "dose_summary", "vaccination_sites")
    totals = site_rate.month_totals(period).of(summary)
    return folder.write(
        site_rate.build_itemised_report(totals, count_deduplicated_sites(sites))
    )


def monthly_stats_of_daily_totals(
    spark: SparkSession,
    data_dir: str,
    period: Period = SINCE_2021,
    output: str | None = None,
) -> DataFrame:
    """Report women's min, max and mean daily doses for groups with at least two days in a month."""
    daily_totals = women_stats.daily_totals(period).of(
        read_table(spark, data_dir, "dose_detail")
    )
    return _write(women_stats.build_daily_totals_report(daily_totals), output)


def top_coverage_in_period(
    spark: SparkSession,
    data_dir: str,
    period: Period = UNTIL_MIDYEAR,
    output: str | None = None,
) -> DataFrame:
    """Report each zone's top three regions by coverage in ``period``, with aliases applied."""
    tables = read_tables(
        spark,
        data_dir,
        "dose_summary",
        "region_population",
        "region_zones",
        "region_aliases",
    )
    return _write(get_top_coverage_regions(*tables, period), output)


def refresh_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the per-site report as of the end of March, then overwrite it with a full rerun."""
    summary, sites = read_tables(spark, data_dir, "dose_summary", "vaccination_sites")
    output = scratch_path(spark, "published")
    received_through_march = summary.filter(
        Period(end=SECOND_QUARTER.start).holds("received_at")
    )
    publish_site_rate(received_through_march, sites, output)
    return publish_site_rate(summary, sites, output, replace=True)
