"""Date helpers for calendar months, reporting periods and arrival times."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosetally.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Period:
    """A half-open date range ``[start, end)``. Either side may be unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start >= self.end:
            raise ValueError(
                f"the period from {self.start} to before {self.end} holds no day"
            )

    @classmethod
    def year(cls, year: int) -> Period:
        """Return the period covering one calendar year."""
        return cls(date(year, 1, 1), date(year + 1, 1, 1))

    def holds(self, date_col: ColumnOrName) -> Column:
        """Return true for dates or timestamps in the period. Supports predicate pushdown."""
        date_col = as_column(date_col)
        in_period = date_col.isNotNull()
        if self.start:
            in_period &= date_col >= date_literal(self.start)
        if self.end:
            in_period &= date_col < date_literal(self.end)
        return in_period

    def touches_month(self, first_day: date) -> bool:
        """Return whether the period overlaps the month starting on ``first_day``."""
        has_started = self.start is None or first_day >= self.start.replace(day=1)
        return has_started and (self.end is None or first_day < self.end)


def date_literal(day: date) -> Column:
    """Build a date literal that is independent of the Python and JVM time zones."""
    return F.lit(day.isoformat()).cast("date")


def is_before_month(date_col: ColumnOrName, month: int) -> Column:
    """Return true where the date's month is before ``month`` (1 to 12), regardless of year."""
    return F.month(date_col) < month


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to its month, aliased ``month_start``. Grouping by it separates years."""
    return F.trunc(date_col, "month").alias("month_start")


def month_name(date_col: ColumnOrName) -> Column:
    """Return the full English month name, aliased ``month_name``."""
    return F.date_format(date_col, "MMMM").alias("month_name")


def days_in_month(date_col: ColumnOrName) -> Column:
    """Return the number of days in the month, accounting for leap years."""
    return F.dayofmonth(F.last_day(date_col))


def delay_days(event_date: ColumnOrName, received_at: ColumnOrName) -> Column:
    """Return the reporting delay in calendar days, negative if received before the event date."""
    return F.datediff(as_column(received_at).cast("date"), event_date)


def ntz_to_epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch microseconds, unaffected by daylight saving time."""
    since_epoch = as_column(timestamp) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (since_epoch.cast("decimal(18,6)") * 1_000_000).cast("long")
