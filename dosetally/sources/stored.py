"""Parquet tables with atomic commits, so writes can be interrupted safely.

Spark's ``overwrite`` deletes before it writes, and ``append`` duplicates rows when a job is rerun.
Here, each commit is a regular Spark write to a new directory, followed by an empty marker file::

    table/commit=00000001-3f9a1c2e-first-load/month=2021-01-01/part-...parquet
    table/_commits/00000001-3f9a1c2e-first-load

Readers see only committed directories, so an interrupted write has no effect. The label suffix
lets a restarted job skip completed writes. Nothing is ever deleted: ``superseded`` lists the
directories that are no longer read. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import cache
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dosetally.sources.paths import SharedPath
from dosetally.sources.tables import empty_table

Schema = StructType | str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StoredTable(ABC):
    """A table stored as a directory of commits. Subclasses define which commits are active.

    A schema is required for writing. It is optional for reading once the table has rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema = None) -> None:
        self.spark = spark
        self.path = SharedPath(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._markers = self.path / "_commits"

    @abstractmethod
    def folders(self) -> list[str]:
        """Return the directories containing the table's current data."""

    def read(self) -> DataFrame:
        """Read the table's current data."""
        return self._read(self.folders(), self.schema)

    def labels(self) -> list[str]:
        """Return the commit labels, oldest first."""
        return [name.split("-", 2)[2] for name in self._markers.names()]

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return label in self.labels()

    def superseded(self) -> list[str]:
        """List directories of superseded and aborted writes. Call only when no writer is active."""
        commit_dirs = {f"{self.path}/{name}" for name in self.path.names("commit=")}
        return sorted(commit_dirs.difference(self._in_use()))

    def _in_use(self) -> list[str]:
        """Return the commit directories that readers still need."""
        return self.folders()

    def _commits(self) -> list[str]:
        """Return all committed directories, oldest first."""
        return [f"{self.path}/commit={name}" for name in self._markers.names()]

    @contextmanager
    def _commit(self, label: str) -> Iterator[str]:
        """Yield a new directory path and commit it if the block exits without an exception."""
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(
                f"a label takes letters, digits, '_', '.' and '-', not {label!r}"
            )
        prior_commits = self._markers.names()
        commit_name = f"{len(prior_commits) + 1:08d}-{uuid.uuid4().hex[:8]}-{label}"
        yield f"{self.path}/commit={commit_name}"
        if self._markers.names() != prior_commits:
            raise RuntimeError(
                f"another job changed {self.path} meanwhile; run this one again"
            )
        (self._markers / commit_name).touch()

    def _store(self, df: DataFrame, label: str) -> None:
        with self._commit(label) as commit_dir:
            self._write(df.select(self.schema.names), commit_dir)

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _read(self, paths: list[str], schema: StructType | None) -> DataFrame:
        if paths:
            return self.spark.read.load(
                paths, "parquet", schema, recursiveFileLookup=True
            )
        if schema is None:
            raise FileNotFoundError(f"nothing is stored at {self.path}")
        return empty_table(self.spark, schema)


class SnapshotTable(StoredTable):
    """A table that is fully replaced by each write."""

    def folders(self) -> list[str]:
        return self._commits()[-1:]

    def replace(self, df: DataFrame, label: str = "snapshot") -> None:
        """Replace the table's contents with ``df``."""
        self._store(df, label)


class AppendTable(StoredTable):
    """An append-only table."""

    def folders(self) -> list[str]:
        return self._commits()

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows idempotently, skipping the write if this label is already committed."""
        if not self.has(label):
            self._store(df, label)


class _DatePartitionedBase(StoredTable):
    """Base class for tables partitioned by the month or day of a date column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema = None,
        day: str = "dose_date",
        by: Literal["month", "day"] = "month",
    ) -> None:
        super().__init__(spark, path, schema)
        self._day, self._by = day, by
        # Committed directories are immutable, so a long-running stream lists each only once.
        self._periods_in = cache(
            lambda commit_dir: SharedPath(spark, commit_dir).names(f"{by}=")
        )

    def read_periods_of(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions matching the dates in ``df``. Null dates share a partition.

        Only partition values are collected to the driver, and other partitions are not opened.
        """
        periods_df = df.select(self._period().cast("string")).distinct()
        values = (
            {value or _NULL_PARTITION for (value,) in periods_df.collect()}
            if self.folders()
            else set()
        )
        return self._read_periods(values.__contains__)

    def read_since(self, start: date) -> DataFrame:
        """Read the partitions beginning on or after ``start``, plus the null-date partition."""
        return self._read_periods(lambda value: value >= start.isoformat())

    def _read_periods(self, predicate: Callable[[str], bool]) -> DataFrame:
        partition_dirs = [
            path for path in self.folders() if predicate(path.rpartition("=")[2])
        ]
        return self._read(partition_dirs, self.schema)

    def _period(self) -> Column:
        return (
            F.trunc(self._day, "month")
            if self._by == "month"
            else F.col(self._day).cast("date")
        )

    def _write(self, df: DataFrame, path: str) -> None:
        df.withColumn(self._by, self._period()).write.partitionBy(self._by).parquet(
            path
        )

    def _in_use(self) -> list[str]:
        return [path.rpartition("/")[0] for path in self.folders()]

    def _period_folders(self) -> list[tuple[str, str]]:
        """Return the name and path of every committed partition, oldest commit first."""
        return [
            (name, f"{commit_dir}/{name}")
            for commit_dir in self._commits()
            for name in self._periods_in(commit_dir)
        ]


class DatePartitionedTable(_DatePartitionedBase):
    """A date-partitioned table with dynamic partition overwrite semantics."""

    def folders(self) -> list[str]:
        return list(dict(self._period_folders()).values())

    def replace_periods(self, df: DataFrame, label: str) -> None:
        """Overwrite the partitions for which ``df`` has rows."""
        self._store(df, label)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        label: str,
    ) -> None:
        """Overwrite the affected partitions with ``combine(existing rows, changes)``.

        ``combine`` must return at least one row for each affected partition.
        """
        self._store(combine(self.read_periods_of(changes), changes), label)


class DatePartitionedAppendTable(_DatePartitionedBase, AppendTable):
    """An append-only table partitioned by date."""

    def folders(self) -> list[str]:
        return [path for _, path in self._period_folders()]


def write_snapshot(
    df: DataFrame, path: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` as the latest snapshot of the table at ``path`` and read it back.

    The result is bound to the ``reader`` session, which defaults to the session of ``df``.
    """
    table = SnapshotTable(reader or df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
