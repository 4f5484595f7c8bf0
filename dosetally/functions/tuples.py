r"""Format and parse report lines: one tuple literal per row, in printable ASCII.

    ('March', "Vall\xc3\xa9e d'Aoste", 42.0, None)

Strings are single-quoted, or double-quoted if they contain an apostrophe but no double quote. Bytes
outside printable ASCII are escaped, so a value can never introduce a line break.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StructType,
)

from dosetally.functions.columns import ColumnOrName, as_column

_NULL = "None"

# Enough decimal places to represent the smallest double.
_MAX_DECIMALS = 330

# Short escape sequences. The backslash must come first to avoid double escaping.
_SHORT_ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}

# Map escape sequences to URL encoding. "%" and "+" come first because they are special in URLs.
_URL_ESCAPES = {
    "%": "%25",
    "+": "%2b",
    r"\\": "%5c",
    r"\'": "'",
    r"\t": "%09",
    r"\n": "%0a",
    r"\r": "%0d",
    r"\x": "%",
}

_LITERAL_PATTERN = r"""'(?:[^'\\]++|\\.)*+'|"[^"]*+"|[^(), ]++"""


def format_decimal(number: ColumnOrName) -> Column:
    """Format a number in fixed-point notation with the fewest decimals needed (at least one)."""
    number = as_column(number)
    as_long = number.try_cast("long")
    text = F.call_function("format_number", number, F.lit("0.0" + "#" * _MAX_DECIMALS))
    # Java versions differ in the digits they print for very large doubles, but not for longs.
    return F.when(
        number == as_long, F.concat(as_long.cast("string"), F.lit(".0"))
    ).otherwise(text)


def format_percent(percent: ColumnOrName) -> Column:
    """Format a percentage for reports, e.g. ``60.0%``, ``58.7%`` or ``41.25%``."""
    return F.concat(format_decimal(percent), F.lit("%"))


def format_tuple_line(schema: StructType) -> Column:
    """Format a flat schema's columns as a tuple literal. Dates and timestamps are quoted."""
    values = [_format_literal(F.col(field.name), field.dataType) for field in schema]
    suffix = ",)" if len(values) == 1 else ")"
    return F.concat(F.lit("("), F.concat_ws(", ", *values), F.lit(suffix))


def split_tuple(line: ColumnOrName) -> Column:
    """Split a tuple line into an array of literals for ``parse_tuple_values``."""
    return F.regexp_extract_all(line, F.lit(_LITERAL_PATTERN), 0)


def parse_tuple_values(literals: ColumnOrName, schema: StructType) -> list[Column]:
    """Parse an array of literals into typed columns, reversing ``format_tuple_line``."""
    return [
        _parse_literal(as_column(literals)[index], field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]


def _format_literal(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        text = value.cast("string")
    elif isinstance(data_type, FractionalType):
        text = format_decimal(value)
    else:
        text = _quote_string(value.cast("string"))
    return F.when(value.isNull(), _NULL).otherwise(text)


def _quote_string(text: Column) -> Column:
    single_quote = F.lit("'")
    double_quote = F.lit('"')
    body = F.when(text.rlike(r"[^ -\[\]-~]"), _escape_string(text)).otherwise(text)
    return F.when(
        text.contains("'") & ~text.contains('"'),
        F.concat(double_quote, body, double_quote),
    ).otherwise(
        F.concat(
            single_quote, F.replace(body, single_quote, F.lit(r"\'")), single_quote
        )
    )


def _escape_string(text: Column) -> Column:
    def escape_bytes(segment: Column) -> Column:
        as_hex = F.regexp_replace(
            F.translate(F.hex(segment), "ABCDEF", "abcdef"), "..", r"\\x$0"
        )
        return F.when(F.ascii(segment).between(32, 126), segment).otherwise(as_hex)

    segments = F.regexp_extract_all(
        _replace_all(text, _SHORT_ESCAPES), F.lit("[ -~]++|[^ -~]++"), 0
    )
    return F.array_join(F.transform(segments, escape_bytes), "")


def _parse_literal(literal: Column, data_type: DataType) -> Column:
    text = literal
    if not isinstance(data_type, NumericType):
        body = F.substring(literal, 2, F.length(literal) - 2)
        text = F.url_decode(_replace_all(body, _URL_ESCAPES))
    return F.when(literal != _NULL, text.cast(data_type))


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
