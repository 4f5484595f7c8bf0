"""Common column helpers: predicates, sort orders and literals."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning existing Columns unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*values: ColumnOrName) -> Column:
    """Return true where no value is null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(operator.and_, (F.isnotnull(value) for value in values))


def flag_above(value: ColumnOrName, threshold: int) -> Column:
    """Return 1 where the value is strictly above the threshold, otherwise 0."""
    return F.when(as_column(value) > threshold, 1).otherwise(0)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def one_hot(category: Column, num_categories: int) -> list[Column]:
    """One-hot encode a zero-based category index as ``num_categories`` double columns."""
    return [(category == index).cast("double") for index in range(num_categories)]


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def nulls_last(*names: str) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column."""
    return [F.asc_nulls_last(name) for name in names]


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal, serialized as JSON to avoid one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
