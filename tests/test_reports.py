"""End-to-end report tests on synthetic data small enough to verify by hand."""

from calendar import monthrange
from collections import Counter, defaultdict
from dataclasses import replace
from functools import partial

import pytest

from dosetally.catalog import all_queries, equivalent_sql
from dosetally.cli import main
from dosetally.plans.campaign import FIRST_HALF_2021
from dosetally.plans.reports import from_files, from_tables
from dosetally.plans.reports.from_files import ReportJob, write_report, write_reports
from dosetally.plans.reports.intake import RejectedLineError
from dosetally.sources.lookups import ITALIAN_ZONES
from dosetally.sources.stored import SnapshotTable
from tests.brute_force import find_component_roots, find_one_edit_pairs
from tests.support import (
    to_multiset,
    run_duckdb_query,
    collect_rows,
    read_table_rows,
    tuple_text,
    write_tables,
    write_text,
)

AOSTA = "Valle d'Aosta / Vallée d'Aoste"
ASCII_AOSTA = "Valle d'Aosta / Vallee d'Aoste"

# Columns: date, region, total doses, first doses.
DAILY = [
    ("2020-12-31", "Lazio", 900, 900),
    ("2021-01-01", "Lazio", 100, 60),
    ("2021-01-31", "Lazio", 85, 40),
    ("2021-02-15", "Lazio", 56, 25),
    ("2021-06-30", "Lazio", 59, 0),
    ("2021-07-01", "Lazio", 999, 999),
    ("2022-01-10", "Lazio", 1900, 1875),
    ("2021-03-01", "Marche", 620, 587),
    ("2021-03-01", "Toscana", 650, 587),
    ("2021-03-01", "Umbria", 600, 600),
    ("2021-03-01", AOSTA, 62, 50),
    ("2021-03-01", "Atlantis", 10, 10),
]
# Columns: date, region, age group, doses given to women.
DETAIL = [
    ("2021-01-01", "Lazio", "20-29", 10),
    ("2021-01-01", "Lazio", "20-29", 5),
    ("2021-01-02", "Lazio", "20-29", 2),
    ("2021-01-03", "Lazio", "20-29", 1),
    ("2021-01-04", "Lazio", "20-29", 0),
    ("2021-01-05", "Lazio", "30-39", 40),
    ("2021-02-01", "Marche", "20-29", 1),
    ("2021-02-02", "Marche", "20-29", 1),
    ("2021-07-01", "Lazio", "20-29", 99),
]
SITES = ["Lazio", "Lazio", "Marche", "Toscana", "Molise", AOSTA]
POPULATION = {
    "Lazio": 3000,
    "Marche": 1000,
    "Toscana": 1000,
    "Umbria": 1000,
    "Molise": 500,
    "Atlantis": 80,
    ASCII_AOSTA: 200,
}

EXPECTED_LINES = {
    "daily_rate_per_site": [
        "('January', 'Lazio', 2.0)",
        "('February', 'Lazio', 1.0)",
        "('June', 'Lazio', 0.0)",
        "('March', 'Marche', 20.0)",
        "('March', 'Toscana', 20.0)",
        r"""('March', "Valle d'Aosta / Vall\xc3\xa9e d'Aoste", 2.0)""",
    ],
    "monthly_group_stats": [
        "('January', '20-29', 'Lazio', 2, 10, 5.0)",
        "('January', '30-39', 'Lazio', 40, 40, 40.0)",
    ],
    "top_coverage_per_zone": [
        "('Centro', 'Lazio', '66.67%')",
        "('Centro', 'Umbria', '60.0%')",
        "('Centro', 'Marche', '58.7%')",
        "(None, 'Atlantis', '12.5%')",
    ],
}


@pytest.fixture
def job(tmp_path):
    def write_input(name, lines, line_ending="\n"):
        return write_text(
            tmp_path / "in" / name, ["header", *lines, "header", ""], line_ending
        )

    return ReportJob(
        summary=write_input(
            "s.csv", (f"{d},,{n},,,{first},,,,,,{r}" for d, r, n, first in DAILY)
        ),
        detail=write_input(
            "d.csv", (f"{d}T08:00,,,{age},,{n},,,,,,,{r}" for d, r, age, n in DETAIL)
        ),
        sites=write_input("p.csv", (f",,,,,,{region}" for region in SITES)),
        population=write_input(
            "r.csv", (f"{r},{n}" for r, n in POPULATION.items()), "\r\r\n"
        ),
    )


@pytest.fixture
def tables(tmp_path):
    return write_tables(
        tmp_path / "tables",
        dose_summary=[
            dict(zip(("dose_date", "region_name", "total", "first_doses"), row))
            for row in DAILY
        ],
        dose_detail=[
            dict(zip(("dose_date", "region_name", "age_group", "female"), row))
            for row in DETAIL
        ],
        vaccination_sites=[{"region_name": region} for region in SITES],
        region_population=POPULATION.items(),
        region_zones=[
            (name, zone) for zone, names in ITALIAN_ZONES.items() for name in names
        ],
        region_aliases=[(ASCII_AOSTA, AOSTA)],
    )


def read_output_lines(output_dir):
    return (output_dir / "part-00000").read_text().splitlines()


def append_line(path, line):
    with open(path, "a", encoding="utf-8") as file:
        print(line, file=file)


def test_rerun_after_failure_writes_only_incomplete_reports(spark, job, tmp_path):
    output_dir = tmp_path / "out"
    append_line(job.detail, "cut off")
    with pytest.raises(RejectedLineError, match="line 13: too_few_fields"):
        write_reports(spark, replace(job, strict=True), str(output_dir))
    completed = sorted(path.name for path in output_dir.iterdir())
    assert completed == ["daily_rate_per_site", "top_coverage_per_zone"]

    (output_dir / "monthly_group_stats").mkdir()
    assert write_reports(spark, job, str(output_dir)) == ["monthly_group_stats"]
    assert {
        name: read_output_lines(output_dir / name) for name in EXPECTED_LINES
    } == EXPECTED_LINES
    assert write_reports(spark, job, str(output_dir)) == []

    rejects = SnapshotTable(spark, f"{output_dir}/monthly_group_stats.rejected/detail")
    assert collect_rows(rejects.read().drop("file_name")) == [
        (13, "too_few_fields", None, "cut off")
    ]


def test_cli_logs_rejected_line_count(spark, job, tmp_path, caplog):
    append_line(job.detail, "cut off")
    command = ["reports", "--only", "monthly_group_stats", "--detail", job.detail]
    assert main([*command, "--output", str(tmp_path / "out")]) == 0
    assert "detail lines set aside: 1" in caplog.text


def test_zero_population_fails_in_strict_mode(spark, job, tmp_path):
    append_line(job.population, "Lazio,0")
    strict_job = replace(job, strict=True)
    output_dir = tmp_path / "out"
    with pytest.raises(RejectedLineError, match="bad_number in 'Lazio,0'"):
        write_report(spark, "top_coverage_per_zone", strict_job, str(output_dir))
    assert not output_dir.exists()


def test_quoted_site_fields_are_parsed_only_when_enabled(spark, job, tmp_path):
    append_line(job.sites, ',"Hall, east",,,,,Marche')

    def compute_marche_rate(job, subdir):
        report_df = write_report(
            spark, "daily_rate_per_site", job, str(tmp_path / subdir)
        )
        return report_df.filter("region_name = 'Marche'").first().daily_per_site

    assert compute_marche_rate(job, "plain") == 20.0
    assert compute_marche_rate(replace(job, quoted_sites=True), "quoted") == 10.0


def test_cli_writes_report_and_refuses_to_overwrite(spark, job, tmp_path, capsys):
    command = ["report", "monthly_group_stats", "--output", str(tmp_path / "out")]
    options = [
        "--detail",
        job.detail,
        "--women-above",
        "0",
        "--start",
        "2021-02-01",
        "--strict",
    ]
    assert main(command) == 1
    assert "needs the path of the detail files" in capsys.readouterr().err
    assert main(command + options) == 0
    assert read_output_lines(tmp_path / "out") == [
        "('February', '20-29', 'Marche', 1, 1, 1.0)"
    ]
    assert main(command + options) == 1
    assert "already exists" in capsys.readouterr().err


def test_exact_site_rate_groups_by_year_and_month(spark, tables, tmp_path):
    from_tables.daily_rate_per_site_exact(spark, tables, output=str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out")[:7] == [
        "('2021-01-01', 'Lazio', 2.98)",
        "('2021-02-01', 'Lazio', 1.0)",
        "('2021-06-01', 'Lazio', 0.98)",
        "('2021-07-01', 'Lazio', 16.11)",
        "('2022-01-01', 'Lazio', 30.65)",
        "('2021-03-01', 'Marche', 20.0)",
        "('2021-03-01', 'Toscana', 20.97)",
    ]
    with pytest.raises(FileExistsError):
        from_tables.daily_rate_per_site_exact(
            spark, tables, output=str(tmp_path / "out")
        )


def test_daily_total_stats_include_zeros_and_require_two_days(spark, tables, tmp_path):
    from_tables.monthly_stats_of_daily_totals(
        spark, tables, FIRST_HALF_2021, str(tmp_path / "out")
    )
    assert read_output_lines(tmp_path / "out") == [
        "('2021-01-01', '20-29', 'Lazio', 0, 15, 4.5)",
        "('2021-02-01', '20-29', 'Marche', 1, 1, 1.0)",
    ]


def test_coverage_in_period_includes_december_and_resolves_aliases(spark, tables):
    assert collect_rows(from_tables.top_coverage_in_period(spark, tables)) == [
        ("Centro", "Umbria", 60.0),
        ("Centro", "Marche", 58.7),
        ("Centro", "Toscana", 58.7),
        ("Nord", AOSTA, 25.0),
        (None, "Atlantis", 12.5),
    ]


def numbered_lines(data_dir, query_name):
    rows = run_duckdb_query(
        data_dir, equivalent_sql(all_queries()[query_name])
    ).to_pylist()
    return [(n, tuple_text(row.values())) for n, row in enumerate(rows, start=1)]


def test_all_report_files_preserve_row_order(spark, folders, many_tasks):
    data_dir = folders["awkward"]
    expected = [
        (name, *line)
        for name in EXPECTED_LINES
        for line in numbered_lines(data_dir, name)
    ]
    assert to_multiset(from_files.run_all_reports(spark, data_dir)) == to_multiset(
        expected
    )


def test_write_single_file_preserves_row_order(spark, folders):
    written_df = all_queries()["write_single_file"](spark, folders["awkward"])
    assert to_multiset(written_df) == to_multiset(
        numbered_lines(folders["awkward"], "sort_by_key")
    )


def count_distinct_sites(rows):
    """Count sites per region, deduplicating by pairwise name comparison within each area."""
    names_by_area = defaultdict(set)
    region_counts_by_site = defaultdict(Counter)
    keys = [
        (row["area_id"], (row["site_name"] or "").strip(" ").lower()) for row in rows
    ]
    for area, name in keys:
        if area is not None and name:
            names_by_area[area].add(name)
    roots = {
        area: find_component_roots(find_one_edit_pairs(names))
        for area, names in names_by_area.items()
    }
    for row_index, ((area, name), row) in enumerate(zip(keys, rows)):
        site_key = (
            (area, roots[area].get(name, name))
            if area is not None and name
            else row_index
        )
        if row["region_name"] is not None:
            region_counts_by_site[site_key][row["region_name"]] += 1
    region_totals = Counter(row["region_name"] for row in rows)
    return Counter(
        min((-n, -region_totals[r], r) for r, n in counts.items())[2]
        for counts in region_counts_by_site.values()
    )


@pytest.mark.parametrize("name", ["sf0.01", "awkward"])
def test_rate_per_distinct_site_matches_brute_force(spark, folders, tmp_path, name):
    site_counts = count_distinct_sites(
        read_table_rows(folders[name], "vaccination_sites")
    )
    totals = Counter()
    for row in read_table_rows(folders[name], "dose_summary"):
        day, region = row["dose_date"], row["region_name"]
        if (
            day
            and day.year >= 2021
            and region in site_counts
            and row["total"] is not None
        ):
            totals[region, day.replace(day=1)] += row["total"]
    expected = [
        (
            month,
            region,
            total,
            site_counts[region],
            float(total // (site_counts[region] * days)),
        )
        for (region, month), total in sorted(totals.items())
        for _, days in [monthrange(month.year, month.month)]
    ]
    write_rates = partial(
        from_tables.daily_rate_per_distinct_site, output=f"{tmp_path}/out"
    )
    assert to_multiset(write_rates(spark, folders[name])) == to_multiset(expected)
    assert read_output_lines(tmp_path / "out") == list(map(tuple_text, expected))
    with pytest.raises(FileExistsError):
        write_rates(spark, folders[name])
