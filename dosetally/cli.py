"""The command line: reports and loads from delivered files, and any query on a data folder."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dosetally.catalog import all_queries
from dosetally.functions.dates import Period
from dosetally.plans.campaign import FIRST_HALF_2021
from dosetally.plans.loading.files import load_new_files, reload_sites
from dosetally.plans.loading.month_totals import MonthTotals
from dosetally.plans.quality.files import audit_files
from dosetally.plans.reports.from_files import (
    REPORTS,
    ReportJob,
    write_report,
    write_reports,
)
from dosetally.plans.reports.from_tables import publish_site_rate
from dosetally.session import build_session
from dosetally.sources.deliveries import open_file_source, stream_text_files
from dosetally.sources.layouts import LAYOUTS, SITES
from dosetally.sources.loaded import LoadedTable
from dosetally.sources.paths import require_new_path
from dosetally.sources.report_files import ReportFolder
from dosetally.sources.tables import SCHEMAS, read_tables
from dosetally.streaming.loading import start_live_load
from dosetally.workspace import scratch_path

Action = Callable[[Namespace], None]

_FILES_HELP = (
    "a text file, a folder or pattern of them, or a line archive ending in .parquet"
)
_DATA_DIR_HELP = "the folder of Parquet tables"
_EVERY_HELP = "keep running, with a batch this often, such as '10 minutes'"
_QUERY_SETTINGS = ("every", "model", "save_model", "day", "active_days")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="dosetally: %(message)s")
    logging.getLogger("dosetally").setLevel(logging.INFO)
    try:
        options.command(options)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"dosetally: {error}", file=sys.stderr)
        return 1
    return 0


def _report(options: Namespace) -> None:
    """Write one report from delivered files into a new folder."""
    job = _build_report_job(options, [options.name])
    write_report(build_session(), options.name, job, options.output)


def _reports(options: Namespace) -> None:
    """Write any or all reports from delivered files, keeping those already finished."""
    job = _build_report_job(options, options.only)
    written = write_reports(build_session(), job, options.output, options.only)
    for name in options.only:
        print(f"{name}: {'written' if name in written else 'already finished'}")


def _publish(options: Namespace) -> None:
    """Publish the per-site report from a data folder, or replace it after an update."""
    spark = build_session()
    period = _period(options, FIRST_HALF_2021)
    summary, sites = read_tables(
        spark, options.data_dir, "dose_summary", "vaccination_sites"
    )
    publish_site_rate(summary, sites, options.output, options.replace, period)
    print(ReportFolder(spark, options.output).file)


def _totals(options: Namespace) -> None:
    """Add a load of summary rows to the stored monthly totals, unless it is already in them."""
    spark = build_session()
    rows = spark.read.schema(SCHEMAS["dose_summary"]).parquet(options.rows)
    added = MonthTotals(spark, options.table).apply(rows, options.load_id)
    print(f"{options.load_id}: {'added' if added else 'already added'}")


def _load(options: Namespace) -> None:
    """Load the delivered files that a table lacks; site lists replace the table."""
    spark = build_session()
    layout = LAYOUTS[options.feed]
    files = open_file_source(spark, options.files)
    if layout is SITES:
        table = reload_sites(spark, files, options.table)
    else:
        table = LoadedTable(spark, options.table, layout)
        print(f"files loaded: {load_new_files(files, table)}")
    print(f"lines set aside so far: {table.rejected().count()}")


def _watch(options: Namespace) -> None:
    """Load text files into a table as they appear. Use this or load on a table, not both."""
    lines = stream_text_files(build_session(), options.folder)
    start_live_load(lines, options.table, options.every, LAYOUTS[options.feed]).wait()


def _audit(options: Namespace) -> None:
    """Count each delivered file's blank, repeated and ill-fitting lines, and show the worst."""
    spark = build_session()
    table = require_new_path(spark, options.output or scratch_path(spark, "audit"))
    audit_files(open_file_source(spark, options.files)).write.parquet(table)
    audit = spark.read.parquet(table)
    misfits = F.col("narrow_lines") + F.col("wide_lines")
    worst_first = audit.orderBy(misfits.desc(), F.desc("repeated_lines"), "file_name")
    worst_first.show(options.rows, truncate=False)
    faulty = audit.filter(misfits > 0).count()
    finding = f"{faulty} of {audit.count()} files have ill-fitting lines"
    if faulty and options.strict:
        raise ValueError(finding)
    print(finding)


def _list(options: Namespace) -> None:
    """List the queries that run on a data folder."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _run(options: Namespace) -> None:
    """Run a query on a data folder and show its first rows."""
    query = all_queries().get(options.name)
    if query is None:
        raise ValueError(f"there is no query {options.name}; see the list command")
    takes = inspect.signature(query).parameters
    given = {name: getattr(options, name) for name in _QUERY_SETTINGS}
    given["period"] = options.start or options.end
    settings = {name: value for name, value in given.items() if value is not None}
    if unknown := settings.keys() - takes.keys():
        raise ValueError(
            f"{options.name} has no setting for {' or '.join(sorted(unknown))}"
        )
    if "period" in settings:
        settings["period"] = _period(options, takes["period"].default)
    if "output" in takes:
        settings["output"] = options.output

    spark = build_session()
    table = (
        options.output
        and "output" not in takes
        and require_new_path(spark, options.output)
    )
    result = query(spark, options.data_dir, **settings)
    if table:
        result.write.parquet(table)
        result = spark.read.parquet(table)
    result.show(options.rows, truncate=60)


def _period(options: Namespace, default: Period) -> Period:
    return Period(options.start or default.start, options.end or default.end)


def _build_report_job(options: Namespace, names: Sequence[str]) -> ReportJob:
    if (options.start or options.end) and "top_coverage_per_zone" in names:
        raise ValueError(
            "top_coverage_per_zone takes no period; leave it out, or run top_coverage_in_period"
        )
    given = {
        field.name: getattr(options, field.name, None) for field in fields(ReportJob)
    }
    given["period"] = _period(options, ReportJob.period)
    return ReportJob(
        **{name: value for name, value in given.items() if value is not None}
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="dosetally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Action) -> ArgumentParser:
        name = action.__name__.lstrip("_")
        text = action.__doc__
        subparser = commands.add_parser(name, help=text, description=text)
        subparser.set_defaults(command=action)
        return subparser

    _add_report_commands(command)
    _add_loading_commands(command)
    _add_query_commands(command)
    return parser


def _add_report_commands(command: Callable[[Action], ArgumentParser]) -> None:
    report = command(_report)
    reports = command(_reports)
    report.add_argument("name", choices=list(REPORTS))
    reports.add_argument(
        "--only", nargs="+", choices=list(REPORTS), default=list(REPORTS)
    )
    for job in (report, reports):
        job.add_argument("--output", required=True, help="the folder to write")
        for feed in ("summary", "detail", "sites", "population"):
            job.add_argument(f"--{feed}", help=_FILES_HELP)
        job.add_argument("--zones", help="a Parquet table of zones (default: Italy's)")
        _add_period_arguments(job)
        job.add_argument(
            "--coverage-before-month",
            type=int,
            help="coverage takes no period, but every year's months before this (default: 7)",
        )
        job.add_argument(
            "--regions-per-zone", type=int, help="places per zone (default: 3)"
        )
        job.add_argument(
            "--women-above", type=int, help="leave out counts up to this (default: 1)"
        )
        job.add_argument(
            "--quoted-sites", action="store_true", help="honour quotes in site lists"
        )
        job.add_argument(
            "--strict", action="store_true", help="fail if any line is unusable"
        )

    publish = command(_publish)
    publish.add_argument("data_dir", help=_DATA_DIR_HELP)
    publish.add_argument("output")
    publish.add_argument(
        "--replace", action="store_true", help="supersede what is published there"
    )
    _add_period_arguments(publish)


def _add_loading_commands(command: Callable[[Action], ArgumentParser]) -> None:
    audit = command(_audit)
    audit.add_argument("files", help=_FILES_HELP)
    audit.add_argument(
        "--output", help="a new folder for the audit of all files, as Parquet"
    )
    audit.add_argument(
        "--strict", action="store_true", help="fail if any line is ill-fitting"
    )
    audit.add_argument("--rows", type=int, default=20, help="how many files to show")

    load = command(_load)
    load.add_argument("feed", choices=["summary", "detail", "site"])
    load.add_argument("files", help=_FILES_HELP)
    load.add_argument("table")

    watch = command(_watch)
    watch.add_argument("feed", choices=["summary", "detail"])
    watch.add_argument("folder")
    watch.add_argument("table")
    watch.add_argument("--every", help=_EVERY_HELP)

    totals = command(_totals)
    totals.add_argument("load_id", help="the name by which the load is known again")
    totals.add_argument("rows", help="Parquet files of summary rows")
    totals.add_argument("table")


def _add_query_commands(command: Callable[[Action], ArgumentParser]) -> None:
    command(_list)
    run = command(_run)
    run.add_argument("name")
    run.add_argument("data_dir", help=_DATA_DIR_HELP)
    run.add_argument("--output", help="where the job keeps its whole result")
    run.add_argument(
        "--save-model", help="a new folder for the model that the job trains"
    )
    run.add_argument("--model", help="a saved model to use instead of training one")
    run.add_argument("--day", type=date.fromisoformat, help="the day to plan for")
    run.add_argument(
        "--active-days", type=int, help="plan for areas heard from in so many days"
    )
    run.add_argument("--every", help=_EVERY_HELP)
    run.add_argument("--rows", type=int, default=20, help="how many rows to show")
    _add_period_arguments(run)


def _add_period_arguments(job: ArgumentParser) -> None:
    job.add_argument("--start", type=date.fromisoformat, help="the period's first day")
    job.add_argument(
        "--end", type=date.fromisoformat, help="the first day after the period"
    )
