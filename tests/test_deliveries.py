"""Tests for reading and parsing delivered text files. The malformed lines are synthetic."""

import gzip
from itertools import product

import pytest
from pyspark.sql import functions as F

from dosetally.sources.deliveries import LineArchive, TextFiles, open_file_source
from dosetally.sources.layouts import (
    POPULATION,
    SITES,
    SUMMARY,
    accepted,
    find_rejects,
    parse_lines,
    rejected,
)
from dosetally.sources.lookups import build_italian_zones, build_lookup_table
from tests.support import to_multiset, make_df, collect_rows, write_text


def with_base_file_name(lines_df):
    return lines_df.withColumn("file_name", F.substring_index("file_name", "/", -1))


def parse_texts(spark, layout, lines):
    lines_df = make_df(
        spark, "summary_lines", [("f", n, line) for n, line in enumerate(lines)]
    )
    return parse_lines(lines_df, layout)


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "big.csv": [
            f"line {n}" + "x" * (n % 7) * (500 if n == 50 else 1) for n in range(900)
        ],
        "small.csv": ["head", "", "tail"],
        "tiny.csv": ["only"],
    }
    for name, lines in files.items():
        write_text(tmp_path / "sub" / name, lines)

    source = TextFiles.at(spark, str(tmp_path))
    expected = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    assert source.lines().select(F.spark_partition_id()).distinct().count() > 10
    assert to_multiset(with_base_file_name(source.lines())) == to_multiset(expected)
    assert to_multiset(with_base_file_name(source.data_lines())) == to_multiset(
        r for r in expected if r[1] > 1 and r[2]
    )


def test_line_numbers_are_stable_when_parallelism_changes(spark, tmp_path, configure):
    configure({"spark.sql.files.openCostInBytes": "1"})
    source = TextFiles.at(
        spark, write_text(tmp_path / "a.csv", map(str, range(1, 2001)))
    )
    lines_df = source.lines()
    configure({"spark.sql.leafNodeDefaultParallelism": "3"})
    assert lines_df.sparkSession is spark
    assert to_multiset(lines_df.drop("file_name")) == to_multiset(
        (n, str(n)) for n in range(1, 2001)
    )


def test_handles_cr_cr_lf_line_endings(spark, tmp_path):
    path = write_text(
        tmp_path / "p.csv", ["area,popolazione", "Molise,500", "Città,7"], "\r\r\n"
    )
    accepted_df = accepted(
        parse_lines(open_file_source(spark, path).data_lines(), POPULATION)
    )
    assert to_multiset(accepted_df.drop("file_name")) == to_multiset(
        [("Molise", 500), ("Città", 7)]
    )


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"head\none\nhead\ntwo"))
    lines_df = open_file_source(spark, str(tmp_path)).data_lines().drop("file_name")
    assert to_multiset(lines_df) == to_multiset([(2, "one"), (4, "two")])


@pytest.mark.parametrize("other", ["B", "2021-01-01"])
def test_headers_are_dropped_per_file(spark, tmp_path, other):
    files = {"a": ["A", "x", "A", other, " "], "b": [other, "A", other]}
    for name, lines in files.items():
        write_text(tmp_path / name, lines)
    rows = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    expected = to_multiset(
        [("a", 2, "x"), ("a", 4, other), ("a", 5, " "), ("b", 2, "A")]
    )

    assert (
        to_multiset(
            with_base_file_name(TextFiles.at(spark, str(tmp_path)).data_lines())
        )
        == expected
    )
    assert (
        to_multiset(LineArchive(make_df(spark, "summary_lines", rows)).data_lines())
        == expected
    )


def test_opens_only_selected_files(spark, tmp_path):
    write_text(tmp_path / "good [1] é.csv", ["head", "row"])
    # This is not gzip data, so opening it would fail the job.
    (tmp_path / "broken.csv.gz").write_bytes(b"plain text")
    source = TextFiles.at(spark, str(tmp_path))
    selected_files = [
        name for (name,) in collect_rows(source.file_names()) if "good" in name
    ]
    assert collect_rows(source.only(selected_files).data_lines()) == [
        (selected_files[0], 2, "row")
    ]


def test_rejected_line_reports_first_parse_error(spark):
    lines = [
        "2021-01-05,1,2,3,4,5,6,7,a,b,c,,extra",
        "2021-02-30,x,2,3,4,5,6,7,a,b,c",
        "2021-02-30,x,2,3,4,5,6,7,a,b,c,R",
        "2021-01-05,1,2,,4,x,6,7,a,b,c,R",
    ]
    assert collect_rows(rejected(parse_texts(spark, SUMMARY, lines))) == [
        ("f", 1, "too_few_fields", None, lines[1]),
        ("f", 2, "bad_date", 0, lines[2]),
        ("f", 3, "bad_number", 3, lines[3]),
    ]
    pruned_layout = SUMMARY.only("dose_date", "total", "region_name")
    accepted_df = accepted(parse_texts(spark, pruned_layout, lines)).select(
        "total", "region_name"
    )
    assert collect_rows(accepted_df) == [(2, ""), (2, "R")]


def test_fast_path_rejects_same_lines_as_full_parser(spark):
    date_parts = product(("0000", "1999", "2021", "2024", "2100"), range(14), range(33))
    lines = [f"{y}-{m:02d}-{d:02d},1,2,3,4,5,6,7,a,b,c,R" for y, m, d in date_parts]
    lines += [
        f"2021-01-01,1,{'9' * n_digits},3,4,5,6,7,a,b,c,R" for n_digits in range(22)
    ]
    lines += [lines[-20][:length] for length in range(len(lines[-20]))]
    lines_df = make_df(
        spark, "summary_lines", [("f", n, line) for n, line in enumerate(lines)]
    )
    assert to_multiset(find_rejects(lines_df, SUMMARY)) == to_multiset(
        rejected(parse_lines(lines_df, SUMMARY))
    )


def test_quoted_comma_does_not_shift_site_columns(spark):
    parsed_df = parse_texts(
        spark, SITES, ['1,"Hall, east",T,a,b,c,Alba', '1,"Hall,T,a,b,c,Alba']
    )
    assert collect_rows(accepted(parsed_df)) == [("f", "1", "Hall, east", "T", "Alba")]
    assert collect_rows(rejected(parsed_df).select("line_no", "reason")) == [
        (1, "bad_quoting")
    ]


def test_italy_has_21_regions_in_three_zones(spark):
    region_counts_df = build_italian_zones(spark).groupBy("zone_name").count()
    assert dict(collect_rows(region_counts_df)) == {"Nord": 9, "Centro": 4, "Sud": 8}


def test_lookup_table_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="listed twice"):
        build_lookup_table(
            spark, {"North": ["Alba"], "South": ["Alba"]}, "region_name", "zone_name"
        )
