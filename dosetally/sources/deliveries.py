"""Read raw text files as DataFrames of numbered lines.

Files are read either directly from their landing location or from a Parquet archive with one row
per line. Every job that reads raw files supports both.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetally.operators.joins import broadcast_if_small
from dosetally.session import clone_session
from dosetally.sources.tables import (
    FILES_PER_BATCH,
    LINES_SCHEMA,
    empty_table,
    table_path,
)


class FileSource(ABC):
    """Base class for a set of text files that each start with a header line."""

    def __init__(self, scan: DataFrame) -> None:
        self._scan = scan

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return all lines as ``file_name``, ``line_no`` and ``line_text``."""

    @abstractmethod
    def without_headers(self) -> DataFrame:
        """Return all lines except each file's header and any repeats of it within the file."""

    @abstractmethod
    def file_names(self) -> DataFrame:
        """Return the ``file_name`` of each file without reading its contents."""

    @abstractmethod
    def only(self, file_names: Sequence[str]) -> FileSource:
        """Return a source filtered to the given files. Other files are pruned from the scan."""

    def data_lines(self) -> DataFrame:
        """Return the lines expected to contain records, excluding headers and empty lines."""
        return drop_empty_lines(self.without_headers())


class LineArchive(FileSource):
    """Files archived as a table of ``file_name``, ``line_no`` and ``line_text``."""

    def lines(self) -> DataFrame:
        return self._scan

    def without_headers(self) -> DataFrame:
        # Above the broadcast threshold, shuffling on both file and text avoids skew from large files.
        headers = broadcast_if_small(self.headers())
        lines = self._scan.join(headers, ["file_name", "line_text"], "left_anti")
        return lines.select("file_name", "line_no", "line_text")

    def headers(self) -> DataFrame:
        """Return each file's first line as ``file_name`` and ``line_text``."""
        # The line_no predicate is pushed down, so the scan can skip all but the start of each file.
        starts = self._scan.groupBy("file_name").agg(F.min("line_no").alias("start"))
        max_start = starts.select("start").orderBy(F.desc("start")).limit(1).scalar()
        return (
            self._scan.filter(F.col("line_no") <= max_start)
            .groupBy("file_name")
            .agg(F.min_by("line_text", "line_no").alias("line_text"))
        )

    def file_names(self) -> DataFrame:
        return self._scan.select("file_name").distinct()

    def only(self, file_names: Sequence[str]) -> LineArchive:
        return LineArchive(self._scan.filter(F.col("file_name").isin(list(file_names))))


class TextFiles(FileSource):
    """UTF-8 files, optionally compressed, with LF, CR or CRLF line endings.

    ``file_name`` is the file's full URI. Large files are read in parallel blocks. A first pass
    counts the lines in each block and hashes each file's header. It keeps only numeric values, so
    no text is sorted or shuffled. Repeated headers are then detected by a combined 96-bit hash.
    """

    def __init__(self, scan: DataFrame, listing: DataFrame) -> None:
        super().__init__(scan)
        self._listing = listing

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> TextFiles:
        """Open a file, a glob pattern or a directory (recursively)."""
        file_name = F.col("_metadata.file_path").alias("file_name")
        block = F.col("_metadata.file_block_start").alias("block")
        text_df = _with_fixed_splits(spark).read.text(path, recursiveFileLookup=True)
        scan = text_df.select(file_name, block, F.col("value").alias("line_text"))
        listing = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
        # Union with an empty DataFrame to rebind the scan to the caller's session.
        return cls(
            empty_table(spark, scan.schema).union(scan), listing.select(file_name)
        )

    def lines(self) -> DataFrame:
        return self._numbered.select("file_name", "line_no", "line_text")

    def without_headers(self) -> DataFrame:
        hash_differs, check_differs = (
            expr != F.col(name) for name, expr in _line_hashes().items()
        )
        return self._numbered.filter(hash_differs | check_differs).select(
            "file_name", "line_no", "line_text"
        )

    def blocks(self) -> DataFrame:
        """Return each block's line count and start position, plus header hashes for block 0."""
        header_hashes = (
            F.min_by(F.when(F.col("block") == 0, expr), "position").alias(name)
            for name, expr in _line_hashes().items()
        )
        block_stats = F.count("*").alias("n_lines"), F.min("position").alias("start")
        return (
            self._positioned()
            .groupBy("file_name", "block")
            .agg(*block_stats, *header_hashes)
        )

    def file_names(self) -> DataFrame:
        return self._listing

    def only(self, file_names: Sequence[str]) -> TextFiles:
        file_filter = F.col("file_name").isin(list(file_names))
        return TextFiles(
            self._scan.filter(file_filter), self._listing.filter(file_filter)
        )

    def _positioned(self) -> DataFrame:
        # Positions are deterministic across scans of the same files, including task retries.
        return self._scan.withColumn("position", F.monotonically_increasing_id())

    @cached_property
    def _numbered(self) -> DataFrame:
        """All lines with their line numbers and their file's header hashes."""
        file_window = Window.partitionBy("file_name").orderBy("block")
        lines_before = F.sum("n_lines").over(file_window) - F.col("n_lines")
        offsets = self.blocks().select(
            "file_name",
            "block",
            (lines_before + 1 - F.col("start")).alias("shift"),
            *(F.first(name).over(file_window).alias(name) for name in _line_hashes()),
        )
        lines = self._positioned().join(
            broadcast_if_small(offsets), ["file_name", "block"], "left"
        )
        return lines.withColumn("line_no", F.col("position") + F.col("shift"))


def _line_hashes() -> dict[str, Column]:
    return {"header_hash": F.xxhash64("line_text"), "header_check": F.hash("line_text")}


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session so that scans always split the same files into the same blocks.

    By default, splits depend on the core count, which changes as executors are added or removed.
    """
    min_partitions_key = "spark.sql.files.minPartitionNum"
    min_partitions = (
        spark.conf.get(min_partitions_key, None)
        or spark.sparkContext.defaultParallelism
    )
    return clone_session(spark, {min_partitions_key: min_partitions})


def open_file_source(spark: SparkSession, path: str) -> FileSource:
    """Open a line archive if the path ends in ``.parquet``, and text files otherwise."""
    if path.rstrip("/").endswith(".parquet"):
        return LineArchive(spark.read.schema(LINES_SCHEMA).parquet(path))
    return TextFiles.at(spark, path)


def open_archive(spark: SparkSession, data_dir: str, feed: str) -> FileSource:
    """Open the archive for a feed (summary, detail, site or population) in ``data_dir``."""
    return open_file_source(spark, table_path(data_dir, f"{feed}_lines"))


def stream_text_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of text files as a stream of lines. ``line_no`` is always null."""
    reader = spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH)
    return reader.text(input_dir, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line_text"),
    )


def drop_empty_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines, such as those from CR CR LF endings. Whitespace-only lines are kept."""
    return lines.filter(F.col("line_text") != "")
