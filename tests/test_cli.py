"""Tests for the CLI, run in the shared test Spark session."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dosetally.catalog import all_queries
from dosetally.cli import main
from dosetally.sources.layouts import SUMMARY
from dosetally.sources.loaded import LoadedTable
from tests.support import write_text

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == sorted(all_queries())


def test_run_writes_query_result_as_parquet(folders, tmp_path):
    assert (
        main(
            ["run", "count_by_key", folders["awkward"], "--output", str(tmp_path / "o")]
        )
        == 0
    )
    assert sum(pq.read_table(tmp_path / "o")["n_sites"].to_pylist()) == 150


def test_run_passes_period_and_output_to_report(folders, tmp_path):
    command = ["run", "daily_rate_per_site_exact", folders["awkward"]]
    assert (
        main([*command, "--start", "2024-03-01", "--output", str(tmp_path / "o")]) == 0
    )
    lines = (tmp_path / "o" / "part-00000").read_text().splitlines()
    assert {line.split(",")[0] for line in lines} == {"('2024-03-01'", "('9021-03-01'"}


@pytest.mark.parametrize(
    "arguments",
    [
        ["nothing", "x"],
        ["dose_cube", "nowhere"],
        ["dose_cube", "x", "--end", "2021-02-01"],
    ],
)
def test_run_rejects_invalid_arguments(arguments):
    assert main(["run", *arguments]) == 1


@pytest.mark.parametrize(
    "name",
    [
        "sort_multi_key",
        "classify_by_lookup",
        "predict_daily_doses",
        "predict_late_reports",
    ],
)
def test_run_does_not_overwrite_existing_output_directory(
    folders, tmp_path, capsys, name
):
    assert main(["run", name, folders["awkward"], "--output", str(tmp_path)]) == 1
    assert "already exists" in capsys.readouterr().err
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("command", ["load", "watch"])
def test_loading_is_idempotent(spark, tmp_path, command):
    write_text(
        tmp_path / "in" / "a.csv", ["head", "2021-01-05,1,2,3,4,5,6,7,a,b,c,Alba"]
    )
    for _ in range(2):
        assert (
            main([command, "summary", str(tmp_path / "in"), str(tmp_path / "table")])
            == 0
        )
    assert LoadedTable(spark, str(tmp_path / "table"), SUMMARY).read().count() == 1


def test_audit_records_every_file_and_lists_invalid_file_first(tmp_path, capsys):
    for n in range(25):
        write_text(
            tmp_path / "in" / f"{n:02d}.csv", ["h,h", "1,2", "3" if n == 24 else "3,4"]
        )
    assert (
        main(["audit", str(tmp_path / "in"), "--output", str(tmp_path / "audit")]) == 0
    )
    stdout = capsys.readouterr().out
    assert stdout.index("24.csv") < stdout.index("00.csv") and "1 of 25 files" in stdout
    assert pq.read_table(tmp_path / "audit").num_rows == 25
    assert main(["audit", str(tmp_path / "in"), "--strict"]) == 1


@pytest.mark.parametrize("name", ["predict_daily_doses", "predict_late_reports"])
def test_run_saves_model_and_all_predictions(spark, folders, tmp_path, name):
    output_args = [
        "--output",
        str(tmp_path / "rows"),
        "--save-model",
        str(tmp_path / "model"),
    ]
    assert main(["run", name, folders["sf0.001"], *output_args]) == 0
    expected_count = all_queries()[name](spark, folders["sf0.001"]).count()
    assert pq.read_table(tmp_path / "rows").num_rows == expected_count > 20
    assert list((tmp_path / "model").rglob("metadata"))


def test_run_plans_doses_for_specified_day(folders, tmp_path):
    options = [
        "--day",
        "2021-05-03",
        "--active-days",
        "5",
        "--output",
        str(tmp_path / "o"),
    ]
    assert main(["run", "plan_next_day_doses", folders["sf0.001"], *options]) == 0
    assert set(map(str, pq.read_table(tmp_path / "o")["dose_date"])) == {"2021-05-03"}


@pytest.mark.parametrize("command", [["report", "top_coverage_per_zone"], ["reports"]])
def test_coverage_report_rejects_period_option(tmp_path, capsys, command):
    assert (
        main([*command, "--start", "2021-03-01", "--output", str(tmp_path / "o")]) == 1
    )
    assert "takes no period" in capsys.readouterr().err


def test_publish_overwrites_only_with_replace_flag(folders, tmp_path, capsys):
    command = ["publish", folders["awkward"], str(tmp_path / "report")]
    assert [main(command), main(command)] == [0, 1]
    assert main([*command, "--replace", "--start", "2021-06-01"]) == 0
    lines = Path(capsys.readouterr().out.splitlines()[-1]).read_text().splitlines()
    assert lines and all(line.startswith("('June'") for line in lines)


def test_totals_skips_already_applied_load(folders, tmp_path, capsys):
    command = [
        "totals",
        "june",
        f"{folders['awkward']}/dose_summary.parquet",
        str(tmp_path),
    ]
    assert [main(command), main(command)] == [0, 0]
    assert capsys.readouterr().out.splitlines() == [
        "june: added",
        "june: already added",
    ]
