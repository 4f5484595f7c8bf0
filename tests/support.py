"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dosetally.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}
_TEXT_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def data_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Dates and timestamps may be ISO strings.

    ``schema`` is a DDL string or a table name in ``SCHEMAS``. Dicts may omit null columns.
    """
    column_types = dict(
        column.split() for column in SCHEMAS.get(schema, schema).split(", ")
    )
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]

    def get_typed_value(record: dict, name: str) -> object:
        value = record.get(name, "2021-01-01 20:00" if name == "received_at" else None)
        parser = _TEXT_PARSERS.get(column_types[name])
        return parser(value) if parser and isinstance(value, str) else value

    return pa.table(
        {
            name: pa.array(
                [get_typed_value(record, name) for record in records],
                _ARROW_TYPES[data_type],
            )
            for name, data_type in column_types.items()
        }
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Build a DataFrame from rows in the format accepted by ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write all source tables to ``folder`` as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    """Read a table as a list of dicts for assertions in plain Python."""
    return pq.read_table(table_path(folder, table_name)).to_pylist()


def write_text(path: Path, lines: Iterable[str], line_ending: str = "\n") -> str:
    """Write lines to an input text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(path)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def to_multiset(result: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(collect_rows(result) if isinstance(result, DataFrame) else result)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def tuple_text(row: Sequence) -> str:
    """Format a row as a report line: a tuple literal with byte escapes and no exponents."""

    def format_literal(value: object) -> str:
        if isinstance(value, float) and value.is_integer():
            return f"{value:.1f}"
        return (
            repr(str(value).encode())[1:]
            if isinstance(value, (str, date))
            else repr(value)
        )

    return f"({', '.join(map(format_literal, row))})"


def run_duckdb_query(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(folder, name)
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, comparing doubles within a tolerance."""
    assert actual.column_names == expected.column_names
    assert _type_names(actual) == _type_names(expected)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    row_lists = [table.to_pylist() for table in (actual, expected)]
    if not ordered:
        row_lists = [sorted(rows, key=_sort_key) for rows in row_lists]
    for actual_row, expected_row in zip(*row_lists):
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in expected_row
        ), (actual_row, expected_row)


def _type_names(table: pa.Table) -> list[str]:
    return [str(field.type).partition("<")[0] for field in table.schema]


def _sort_key(row: dict) -> tuple:
    non_float_values = [value for value in row.values() if not isinstance(value, float)]
    return repr(non_float_values), [
        value for value in row.values() if isinstance(value, float)
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-8)
    return actual == expected
