"""Parse and aggregate input files in a single scan, quarantining invalid lines."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.operators.aggregates import FilteredAggregation
from dosetally.sources.deliveries import FileSource
from dosetally.sources.layouts import (
    REJECTED_LINES_SCHEMA,
    Layout,
    accepted,
    parse_lines,
    rejected,
)
from dosetally.sources.stored import SnapshotTable
from dosetally.workspace import checkpoint

log = logging.getLogger(__name__)


class RejectedLineError(ValueError):
    """Raised when an invalid line is found in strict mode."""


@dataclass(frozen=True)
class RejectedLineHandler:
    """Quarantines rejected lines in one table per feed, or fails the run in strict mode."""

    rejects_path: str
    strict: bool = False

    def tally(
        self, files: FileSource, layout: Layout, aggregation: FilteredAggregation
    ) -> DataFrame:
        """Aggregate the valid lines of the files.

        Each rejected line passes through the aggregation as its own group, so the text is parsed
        once and only the totals and rejected lines need to be checkpointed.
        """
        aggregation_with_rejects = FilteredAggregation(
            keep=F.isnotnull("rejection") | aggregation.keep,
            keys=[*aggregation.keys, "rejection"],
            measures=aggregation.measures,
        )
        return self._sift(
            aggregation_with_rejects.of(self._parse(files, layout)), layout.feed
        )

    def rows(self, files: FileSource, layout: Layout) -> DataFrame:
        """Return the valid lines as typed rows, for lookup tables that a report needs in full."""
        return self._sift(self._parse(files, layout), layout.feed).select(layout.names)

    def _parse(self, files: FileSource, layout: Layout) -> DataFrame:
        """Parse the data lines. In strict mode, the scan fails fast on the first invalid line."""
        parsed = parse_lines(files.data_lines(), layout)
        if not self.strict:
            return parsed
        rejection = F.col("rejection")
        message = F.format_string(
            "%s, line %d: %s in '%s'",
            rejection.file_name,
            rejection.line_no,
            rejection.reason,
            rejection.line_text,
        )
        return parsed.filter(
            F.when(rejection.isNull(), True).otherwise(F.raise_error(message))
        )

    def _sift(self, df: DataFrame, feed: str) -> DataFrame:
        try:
            df = checkpoint(df)
        except SparkRuntimeException as error:
            if error.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            raise RejectedLineError(
                error.getMessageParameters()["errorMessage"]
            ) from None
        if not self.strict:
            self._set_aside(rejected(df), feed)
        # A single task writes the report anyway, so join and sort the totals in one partition too.
        return accepted(df).repartition(1)

    def _set_aside(self, rejected_lines: DataFrame, feed: str) -> None:
        table = SnapshotTable(
            rejected_lines.sparkSession,
            f"{self.rejects_path}/{feed}",
            REJECTED_LINES_SCHEMA,
        )
        table.replace(rejected_lines)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s lines set aside: %d, in %s", feed, table.read().count(), table.path
            )
