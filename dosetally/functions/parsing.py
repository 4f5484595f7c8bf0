"""Strict field parsers for raw input lines. Invalid text returns null instead of raising.

Spark's casts are more lenient than the source format (they accept ``2021-3-5``, or a tab before a
number), so the text is validated against a regex before casting.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosetally.functions.columns import ColumnOrName, as_column

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_LENGTH = len("yyyy-MM-dd")


def split_plain(line: ColumnOrName, separator: str = ",", limit: int = -1) -> Column:
    """Split on every separator, ignoring quotes. With a limit, the last field is the remainder."""
    return F.split(line, re.escape(separator), limit)


def split_quoted(line: ColumnOrName, separator: str = ",") -> Column:
    """Split on separators outside double quotes, leaving the quotes for ``unquote`` to remove.

    A field must either contain no quotes or be fully quoted, with inner quotes doubled. Malformed
    quoting returns null, whereas a lenient parser would silently shift the following fields.
    """
    sep_regex = re.escape(separator)
    field_regex = rf'("(?:[^"]++|"")*+"|[^"{sep_regex}]*+){sep_regex}'
    terminated = F.concat(line, F.lit(separator))
    return F.when(
        terminated.rlike(rf"\A(?:{field_regex})++\z"),
        F.regexp_extract_all(terminated, F.lit(field_regex)),
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled inner quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def count_fields(line: ColumnOrName, separator: str = ",") -> Column:
    """Count fields as the number of separators plus one, without splitting the line."""
    return F.length(line) - F.length(F.replace(line, F.lit(separator))) + 1


def date_prefix(text: ColumnOrName) -> Column:
    """Return the first ten characters, dropping any time component."""
    return F.substring(text, 1, _DATE_LENGTH)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, returning null if it is not a valid calendar date."""
    return F.when(as_column(text).rlike(_DATE), date_prefix(text).try_cast("date"))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer from ASCII digits, allowing a sign and surrounding spaces."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_positive(text: ColumnOrName) -> Column:
    """Parse a strictly positive integer, returning null otherwise."""
    number = parse_integer(text)
    return F.when(number > 0, number)


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and lowercase a name for matching."""
    return F.lower(F.trim(name))
