"""Tests that compare column expressions with plain Python reference results."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dosetally.functions import arithmetic, dates, parsing, tuples
from tests.support import make_df, collect_rows, tuple_text

LONG_MAX = 2**63 - 1


def evaluate(spark, expression, data_type, values):
    result_df = make_df(spark, f"x {data_type}", [(value,) for value in values]).select(
        expression
    )
    return [row[0] for row in result_df.collect()]


def assert_maps(spark, expression, data_type, cases):
    assert dict(zip(cases, evaluate(spark, expression, data_type, cases))) == cases


@pytest.fixture(scope="module")
def ratios():
    rng = random.Random(1)
    edge_cases = [
        (201, 200),
        (-201, 200),
        (1, 200),
        (-1, 300),
        (0, 5),
        (-7, 2),
        (5, 2),
        (107, 40),
    ]
    extreme_cases = [
        (LONG_MAX, 1),
        (-LONG_MAX - 1, 3),
        (LONG_MAX - 1, LONG_MAX),
        (-1, LONG_MAX),
    ]
    random_cases = [(rng.randint(-999, 999), rng.randint(1, 80)) for _ in range(500)]
    return edge_cases + extreme_cases + random_cases


def test_floor_divide_rounds_toward_negative_infinity(spark, ratios):
    result_df = make_df(spark, "a bigint, b bigint", ratios).select(
        arithmetic.floor_divide("a", "b")
    )
    assert collect_rows(result_df) == [(a // b,) for a, b in ratios]


@pytest.mark.parametrize("places", [0, 1, 2, 6])
def test_rounded_ratio_rounds_half_away_from_zero(spark, ratios, places):
    def expected_ratio(a, b):
        unscaled = math.floor(abs(Fraction(a, b)) * 10**places + Fraction(1, 2))
        return Decimal(unscaled if a > 0 else -unscaled).scaleb(-places)

    pairs_df = make_df(spark, "a bigint, b bigint", ratios)
    result_df = pairs_df.select(arithmetic.rounded_ratio("a", "b", places))
    assert collect_rows(result_df) == [(expected_ratio(a, b),) for a, b in ratios]


def test_overflow_safe_sum_handles_totals_beyond_long_range(spark):
    values = [LONG_MAX, LONG_MAX, LONG_MAX, -LONG_MAX - 1, -5, None, 2**32]
    (total,) = evaluate(spark, arithmetic.overflow_safe_sum("x"), "bigint", values)
    assert total == sum(filter(None, values))


def test_share_is_null_for_non_positive_denominator(spark):
    assert_maps(
        spark,
        arithmetic.share_of(F.lit(1), "x"),
        "bigint",
        {4: 0.25, 0: None, -2: None},
    )


def test_parse_integer_accepts_only_ascii_digits_with_optional_sign_and_spaces(spark):
    valid = {
        " 12 ": 12,
        "+12": 12,
        "0012": 12,
        "-12": -12,
        "-0": 0,
        str(LONG_MAX): LONG_MAX,
    }
    invalid = [
        "",
        " ",
        "+",
        "1.5",
        "1.",
        "1e2",
        "1 2",
        "+ 1",
        "１２",
        "0x1f",
        "12L",
        str(LONG_MAX + 1),
    ]
    invalid_padding = ["\t1", "1\t", "1\n", " \t1", "1\r ", "\x001", "1\x7f", "\xa01"]
    cases = valid | dict.fromkeys([*invalid, *invalid_padding, None])
    assert_maps(spark, parsing.parse_integer("x"), "string", cases)


def test_parse_date_accepts_only_valid_zero_padded_dates(spark):
    valid = {"2024-02-29": date(2024, 2, 29), "2021-06-30T10:00": date(2021, 6, 30)}
    invalid = [
        "2021-02-29",
        "2021-13-01",
        "2021-3-5",
        "2021-03-5 ",
        "2021-03-5T",
        " 2021-03-05",
    ]
    malformed = [
        "2021",
        "",
        "0000-01-01",
        "05/03/2021",
        "+021-03-05",
        "12021-03-5",
        None,
    ]
    assert_maps(
        spark,
        parsing.parse_date("x"),
        "string",
        valid | dict.fromkeys(invalid + malformed),
    )


def test_split_quoted_preserves_quoted_fields_and_rejects_malformed_quoting(spark):
    cases = {
        'a,"b,c",d': ["a", "b,c", "d"],
        '"say ""hi""",,""': ['say "hi"', "", ""],
        'a\\,"b\\",': ["a\\", "b\\", ""],
        '"' + 'x""' * 20_000 + '"': ['x"' * 20_000],
        "," * 20_000: [""] * 20_001,
        **dict.fromkeys(['a,"open', 'a"b,c', '"a"b,c', 'a, "b"', 'a,b,"""']),
    }
    assert_maps(
        spark, F.transform(parsing.split_quoted("x"), parsing.unquote), "string", cases
    )


def test_separator_is_not_treated_as_regex(spark):
    assert_maps(
        spark, parsing.split_plain("x", "|"), "string", {"a|b,c|": ["a", "b,c", ""]}
    )
    assert_maps(
        spark, parsing.split_quoted("x", "|"), "string", {'"a|b"|c': ['"a|b"', "c"]}
    )


def test_months_have_full_names_and_calendar_lengths(spark):
    assert_maps(spark, dates.month_name("x"), "date", {"2021-09-30": "September"})
    assert_maps(
        spark, dates.days_in_month("x"), "date", {"2021-02-01": 28, "2024-02-10": 29}
    )


def test_period_includes_start_and_excludes_end(spark):
    in_period = dates.Period(date(2021, 1, 1), date(2021, 7, 1)).holds("x")
    date_cases = {
        "2020-12-31": False,
        "2021-01-01": True,
        "2021-07-01": False,
        None: False,
    }
    timestamp_cases = {"2021-06-30 23:59:59.999999": True, "2021-07-01 00:00": False}
    assert_maps(spark, in_period, "date", date_cases)
    assert_maps(spark, in_period, "timestamp_ntz", timestamp_cases)
    with pytest.raises(ValueError, match="holds no day"):
        dates.Period(date(2021, 1, 1), date(2021, 1, 1))


def test_ntz_to_epoch_micros_ignores_dst_gap(spark):
    timestamps = ["2021-03-28 01:30", "2021-03-28 02:30", "2021-03-28 03:30:00.000001"]
    first, second, third = evaluate(
        spark, dates.ntz_to_epoch_micros("x"), "timestamp_ntz", timestamps
    )
    assert (second - first, third - second) == (3_600_000_000, 3_600_000_001)


def test_format_percent_uses_one_or_two_decimal_places(spark):
    cases = {
        60.0: "60.0%",
        58.7: "58.7%",
        -41.25: "-41.25%",
        0.01: "0.01%",
        2e7: "20000000.0%",
    }
    assert_maps(spark, tuples.format_percent("x"), "double", cases)


def test_tuple_line_matches_the_published_format(spark):
    rows = [
        ("January", "Abruzzo", 16.0),
        ("January", "Valle d'Aosta / Vallée d'Aoste", 26.0),
    ]
    report_df = make_df(spark, "month string, region string, rate double", rows)
    assert collect_rows(
        report_df.select(tuples.format_tuple_line(report_df.schema))
    ) == [
        ("('January', 'Abruzzo', 16.0)",),
        (r"""('January', "Valle d'Aosta / Vall\xc3\xa9e d'Aoste", 26.0)""",),
    ]


_TRICKY_TEXT = st.lists(
    st.sampled_from([*"'\"\\\t\n\r%+,() xnté\x00", "None", "41"])
).map("".join)
_ROWS = st.tuples(
    st.none() | st.integers(-LONG_MAX - 1, LONG_MAX),
    st.none() | _TRICKY_TEXT,
    st.none() | st.text(),
    st.none() | st.integers(-(10**12), 10**12).map(lambda cents: cents / 100),
    st.none() | st.dates(date(1900, 1, 1)),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(_ROWS, min_size=40, max_size=60))
def test_tuple_lines_are_python_literals_and_round_trip(spark, rows):
    df = make_df(spark, "n bigint, a string, b string, x double, day date", rows)
    lines_df = df.select(tuples.format_tuple_line(df.schema).alias("line"))
    assert collect_rows(lines_df) == [(tuple_text(row),) for row in rows]
    parsed_df = lines_df.select(
        tuples.parse_tuple_values(tuples.split_tuple("line"), df.schema)
    )
    assert collect_rows(parsed_df) == rows
