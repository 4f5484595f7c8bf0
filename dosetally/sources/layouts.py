"""Record layouts for the input feeds, and parsing of raw lines into typed rows."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.functions import parsing

REJECTED_LINES_SCHEMA = (
    "file_name string, line_no bigint, reason string, field_no int, line_text string"
)


@dataclass(frozen=True)
class FieldType:
    """A field's SQL type, parser and rejection reason. Text fields never fail to parse.

    ``usual`` is a fast-path regex for the field's common format. It matches only valid values.
    """

    sql_type: str
    parse: Callable[[Column], Column]
    fault: str | None = None
    usual: str | None = None


_MONTH_DAY_PATTERN = (
    "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)"
)

TEXT = FieldType("string", lambda text: text)
DATE = FieldType(
    "date", parsing.parse_date, "bad_date", f"2[0-9]{{3}}-(?:{_MONTH_DAY_PATTERN})"
)
INTEGER = FieldType("bigint", parsing.parse_integer, "bad_number", "[0-9]{1,18}+")
POSITIVE_INTEGER = FieldType(
    "bigint", parsing.parse_positive, "bad_number", "[1-9][0-9]{0,17}+"
)


@dataclass(frozen=True)
class Field:
    """A column and its zero-based field position in the line."""

    position: int
    name: str
    kind: FieldType


@dataclass(frozen=True)
class Layout:
    """The fields to parse from a feed, in output column order. Other fields are ignored."""

    feed: str
    fields: tuple[Field, ...]
    quoted: bool = False
    separator: str = ","

    @property
    def names(self) -> list[str]:
        """The column names."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{field.name} {field.kind.sql_type}" for field in self.fields)

    @property
    def width(self) -> int:
        """The minimum number of fields required in a line."""
        return max(field.position for field in self.fields) + 1

    def only(self, *names: str) -> Layout:
        """Return a layout with only the given fields, so parse errors in others are ignored."""
        if unknown := set(names) - set(self.names):
            raise ValueError(f"the {self.feed} feed has no field {sorted(unknown)}")
        return replace(
            self, fields=tuple(field for field in self.fields if field.name in names)
        )


SUMMARY = Layout(
    "summary",
    (
        Field(0, "dose_date", DATE),
        Field(1, "area_id", INTEGER),
        Field(2, "total", INTEGER),
        Field(3, "male", INTEGER),
        Field(4, "female", INTEGER),
        Field(5, "first_doses", INTEGER),
        Field(6, "second_doses", INTEGER),
        Field(7, "single_doses", INTEGER),
        Field(11, "region_name", TEXT),
    ),
)

DETAIL = Layout(
    "detail",
    (
        Field(0, "dose_date", DATE),
        Field(2, "area_id", INTEGER),
        Field(1, "vaccine", TEXT),
        Field(3, "age_group", TEXT),
        Field(4, "male", INTEGER),
        Field(5, "female", INTEGER),
        Field(6, "first_doses", INTEGER),
        Field(7, "second_doses", INTEGER),
        Field(8, "single_doses", INTEGER),
        Field(12, "region_name", TEXT),
    ),
)

SITES = Layout(
    "site",
    (
        Field(0, "area_code", TEXT),
        Field(1, "site_name", TEXT),
        Field(2, "site_type", TEXT),
        Field(6, "region_name", TEXT),
    ),
    quoted=True,
)

POPULATION = Layout(
    "population",
    (Field(0, "region_name", TEXT), Field(1, "population", POSITIVE_INTEGER)),
)

LAYOUTS = {layout.feed: layout for layout in (SUMMARY, DETAIL, SITES, POPULATION)}


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse each line into ``file_name``, the layout's columns and ``rejection``.

    ``rejection`` is null for valid lines. Otherwise it is a ``REJECTED_LINES_SCHEMA`` struct
    describing the first parse error, and the typed columns should be ignored. Returning both in one
    DataFrame lets a job process valid rows and quarantine the rest in a single pass.
    """
    if layout.quoted:
        fields = parsing.split_quoted("line_text", layout.separator)
    else:
        fields = parsing.split_plain("line_text", layout.separator, layout.width + 1)

    columns = [F.array_size("fields").alias("n_fields")]
    for field in layout.fields:
        raw_value = F.get("fields", field.position)
        raw_value = parsing.unquote(raw_value) if layout.quoted else raw_value
        columns.append(field.kind.parse(raw_value).alias(field.name))

    # Inlining a single-element array blocks predicate pushdown through this projection. Otherwise,
    # each column reference in a downstream filter would split and parse the line again.
    typed_df = lines.withColumn("fields", fields).select(
        "file_name", "line_no", "line_text", F.inline(F.array(F.struct(*columns)))
    )
    return typed_df.select(
        "file_name", *layout.names, _first_parse_error(layout).alias("rejection")
    )


def find_rejects(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the lines that ``parse_lines`` rejects. Fast-path regex matches skip parsing."""
    if not layout.quoted:
        sep = re.escape(layout.separator)
        field_patterns = {field.position: field.kind.usual for field in layout.fields}
        pattern = sep.join(
            field_patterns.get(i) or f"[^{sep}]*+" for i in range(layout.width)
        )
        lines = lines.filter(~F.col("line_text").rlike(rf"\A{pattern}(?:{sep}|\z)"))
    return rejected(parse_lines(lines, layout))


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed rows."""
    return parsed_df.filter(F.isnull("rejection")).drop("rejection")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with schema ``REJECTED_LINES_SCHEMA``."""
    return parsed_df.filter(F.isnotnull("rejection")).select("rejection.*")


def _first_parse_error(layout: Layout) -> Column:
    def build_rejection(reason: str, field_no: int | None = None) -> Column:
        field_no_col = F.lit(field_no).cast("int").alias("field_no")
        return F.struct(
            "file_name",
            "line_no",
            F.lit(reason).alias("reason"),
            field_no_col,
            "line_text",
        )

    error = F.when(F.col("n_fields") < layout.width, build_rejection("too_few_fields"))
    if layout.quoted:
        error = error.when(F.isnull("n_fields"), build_rejection("bad_quoting"))
    for field in sorted(layout.fields, key=lambda field: field.position):
        if field.kind.fault:
            error = error.when(
                F.isnull(field.name), build_rejection(field.kind.fault, field.position)
            )
    return error
