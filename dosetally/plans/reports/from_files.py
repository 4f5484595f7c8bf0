"""End-to-end jobs that build the three reports from input files and write one text file each.

These preserve the legacy rules of the published series so that its figures stay comparable: lines
are split at every comma, means are floored, the women's report excludes counts of one or less, and
coverage sums January to June of every year. See ``from_tables`` for variants without these rules.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.functions.dates import Period, is_before_month
from dosetally.plans.campaign import FIRST_HALF_2021, MIDYEAR
from dosetally.plans.reports import site_rate, top_coverage, women_stats
from dosetally.plans.reports.intake import RejectedLineHandler
from dosetally.sources.deliveries import FileSource, TextFiles, open_file_source
from dosetally.sources.layouts import DETAIL, POPULATION, SITES, SUMMARY
from dosetally.sources.lookups import build_italian_zones
from dosetally.sources.report_files import REPORT_FILE, ReportFolder
from dosetally.sources.tables import SCHEMAS, table_path
from dosetally.workspace import scratch_path, run_concurrently


@dataclass(frozen=True)
class ReportJob:
    """Input paths and settings for a run. Each report requires only the inputs it reads.

    Each feed is a text file, a directory or glob of text files, or a line archive. ``zones`` is a
    Parquet table of ``region_name`` and ``zone_name``, and defaults to Italy's zones.
    """

    summary: str | None = None
    detail: str | None = None
    sites: str | None = None
    population: str | None = None
    zones: str | None = None
    period: Period = FIRST_HALF_2021
    women_above: int = 1
    coverage_before_month: int = MIDYEAR.month
    regions_per_zone: int = 3
    quoted_sites: bool = False
    strict: bool = False

    @classmethod
    def from_archives(cls, data_dir: str) -> ReportJob:
        """Create a job that reads the line archives and zones table in ``data_dir``."""
        table_names = (
            "summary_lines",
            "detail_lines",
            "site_lines",
            "population_lines",
            "region_zones",
        )
        return cls(*(table_path(data_dir, name) for name in table_names))

    def open(self, spark: SparkSession, feed: str) -> FileSource:
        """Open the file source for the given feed."""
        if (path := getattr(self, feed)) is None:
            raise ValueError(f"this report needs the path of the {feed} files")
        return open_file_source(spark, path)


def _build_site_rate_report(
    spark: SparkSession, job: ReportJob, intake: RejectedLineHandler
) -> DataFrame:
    summary = job.open(spark, "summary")
    sites = job.open(spark, "sites")
    dose_layout = SUMMARY.only("dose_date", "total", "region_name")
    site_layout = replace(SITES.only("region_name"), quoted=job.quoted_sites)
    totals, site_counts = run_concurrently(
        spark,
        lambda: intake.tally(summary, dose_layout, site_rate.month_totals(job.period)),
        lambda: intake.tally(sites, site_layout, site_rate.site_counts()),
    )
    return site_rate.build_floored_report(totals, site_counts)


def _build_women_stats_report(
    spark: SparkSession, job: ReportJob, intake: RejectedLineHandler
) -> DataFrame:
    layout = DETAIL.only("dose_date", "age_group", "female", "region_name")
    aggregation = women_stats.row_stats(job.period, job.women_above)
    return women_stats.build_row_report(
        intake.tally(job.open(spark, "detail"), layout, aggregation)
    )


def _build_top_coverage_report(
    spark: SparkSession, job: ReportJob, intake: RejectedLineHandler
) -> DataFrame:
    summary = job.open(spark, "summary")
    population = job.open(spark, "population")
    if job.zones:
        zones = spark.read.schema(SCHEMAS["region_zones"]).parquet(job.zones)
    else:
        zones = build_italian_zones(spark)

    layout = SUMMARY.only("dose_date", "first_doses", "region_name")
    date_filter = is_before_month("dose_date", job.coverage_before_month)
    totals, population_df = run_concurrently(
        spark,
        lambda: intake.tally(summary, layout, top_coverage.region_totals(date_filter)),
        lambda: intake.rows(population, POPULATION),
    )
    return top_coverage.build_labelled_report(
        top_coverage.leaders(totals, population_df, zones, job.regions_per_zone)
    )


REPORTS: dict[
    str, Callable[[SparkSession, ReportJob, RejectedLineHandler], DataFrame]
] = {
    "daily_rate_per_site": _build_site_rate_report,
    "monthly_group_stats": _build_women_stats_report,
    "top_coverage_per_zone": _build_top_coverage_report,
}


def write_report(
    spark: SparkSession, name: str, job: ReportJob, output: str
) -> DataFrame:
    """Write one report to ``output``, which must be a new directory, and return its rows.

    Rejected lines are written to ``<output>.rejected``. In strict mode they fail the job instead.
    """
    return _write(spark, name, job, ReportFolder.new(spark, output))


def write_reports(
    spark: SparkSession,
    job: ReportJob,
    output: str,
    report_names: Sequence[str] = tuple(REPORTS),
) -> list[str]:
    """Write each requested report to ``<output>/<name>`` and return the names written.

    A failed report does not block the others. Completed reports are skipped, so repeating the call
    resumes an interrupted run.
    """
    if unknown_names := set(report_names) - set(REPORTS):
        raise ValueError(
            f"there is no report {sorted(unknown_names)}; choose from {list(REPORTS)}"
        )
    folders = {
        name: ReportFolder(spark, f"{output.rstrip('/')}/{name}")
        for name in report_names
    }
    pending = [name for name, folder in folders.items() if not folder.finished()]
    run_concurrently(
        spark, *(partial(_write, spark, name, job, folders[name]) for name in pending)
    )
    return pending


def read_report_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read all completed reports under ``output`` as ``report``, ``line_no`` and ``line_text``."""
    lines = TextFiles.at(spark, f"{output.rstrip('/')}/*/{REPORT_FILE}").lines()
    report_name = F.split_part("file_name", F.lit("/"), F.lit(-2)).alias("report")
    return lines.select(report_name, "line_no", "line_text")


def _write(
    spark: SparkSession, name: str, job: ReportJob, folder: ReportFolder
) -> DataFrame:
    return folder.write(
        REPORTS[name](
            spark, job, RejectedLineHandler(f"{folder.path}.rejected", job.strict)
        )
    )


def _write_from_archives(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return write_report(
        spark, name, ReportJob.from_archives(data_dir), scratch_path(spark, name)
    )


def daily_rate_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the floored mean daily doses per site by region and month for H1 2021."""
    return _write_from_archives(spark, data_dir, "daily_rate_per_site")


def monthly_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the min, max and floored mean of women's dose counts above one for H1 2021."""
    return _write_from_archives(spark, data_dir, "monthly_group_stats")


def top_coverage_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's top three regions by first doses per resident, January to June."""
    return _write_from_archives(spark, data_dir, "top_coverage_per_zone")


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first report, resume the run for the other two, and return all report lines."""
    job = ReportJob.from_archives(data_dir)
    output = scratch_path(spark, "reports")
    write_reports(spark, job, output, ["daily_rate_per_site"])
    write_reports(spark, job, output)
    return read_report_lines(spark, output)
