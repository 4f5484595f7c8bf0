"""Ingestion tables that store parsed rows alongside rejected lines.

Both are written in one scan of the input and committed atomically with the list of loaded files::

    table/commit=.../lines/outcome=accepted/month=2021-01-01/
    table/commit=.../lines/outcome=rejected/
    table/commit=.../files/
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dosetally.functions.columns import array_literal
from dosetally.functions.dates import Period, month_start
from dosetally.sources.layouts import DATE, REJECTED_LINES_SCHEMA, Layout, parse_lines
from dosetally.sources.paths import SharedPath
from dosetally.sources.stored import StoredTable


class LoadedTable(StoredTable):
    """A table of ``file_name`` and a layout's columns, partitioned by month if one is a date."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout) -> None:
        super().__init__(spark, path, f"file_name string, {layout.schema}")
        self._layout = layout
        self._day = next(
            (field.name for field in layout.fields if field.kind is DATE), None
        )

    def folders(self) -> list[str]:
        return self._parts("lines/outcome=accepted")

    def read_period(self, period: Period) -> DataFrame:
        """Read the rows in a period, pruning other month partitions before file listing."""
        partition_dirs = [
            f"{path}/{name}"
            for path in self.folders()
            for name in SharedPath(self.spark, path).names("month=")
            if period.touches_month(date.fromisoformat(name.removeprefix("month=")))
        ]
        return self._read(partition_dirs, self.schema).filter(period.holds(self._day))

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their file, position and rejection reason."""
        schema = StructType().add(
            "rejection", StructType.fromDDL(REJECTED_LINES_SCHEMA)
        )
        return self._read(self._parts("lines/outcome=rejected"), schema).select(
            "rejection.*"
        )

    def stored_files(self) -> DataFrame:
        """Return the ``file_name`` of every loaded file, including those that produced no rows."""
        return self._read(self._parts("files"), StructType.fromDDL("file_name string"))

    def load(
        self, lines: DataFrame, label: str, file_names: Sequence[str] = ()
    ) -> None:
        """Parse lines and commit them along with the names of the fully loaded files.

        Rows are rebalanced by month first, splitting large months across tasks. Otherwise, every
        task would write a small file to each month for which it has a few late-arriving rows.
        """
        is_valid = F.isnull("rejection")
        partition_cols = {"outcome": F.when(is_valid, "accepted").otherwise("rejected")}
        if self._day:
            partition_cols["month"] = F.when(is_valid, month_start(self._day))
        parsed_df = parse_lines(lines, self._layout).withColumns(partition_cols)
        parsed_df = parsed_df.hint("rebalance", *partition_cols)

        with self._commit(label) as commit_dir:
            parsed_df.write.partitionBy(*partition_cols).parquet(f"{commit_dir}/lines")
            if file_names:
                name_col = F.explode(array_literal(file_names, "string")).alias(
                    "file_name"
                )
                self.spark.range(1, numPartitions=1).select(name_col).write.parquet(
                    f"{commit_dir}/files"
                )

    def _in_use(self) -> list[str]:
        return self._commits()

    def _parts(self, subdir: str) -> list[str]:
        paths = (f"{commit_dir}/{subdir}" for commit_dir in self._commits())
        return [path for path in paths if SharedPath(self.spark, path).exists()]


class ReloadedTable(LoadedTable):
    """A table that each load fully refreshes, for feeds delivered as complete snapshots."""

    def _commits(self) -> list[str]:
        return super()._commits()[-1:]
