"""Read and write text reports: one file per report, one tuple per line, preserving row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dosetally.functions.tuples import (
    split_tuple,
    format_tuple_line,
    parse_tuple_values,
)
from dosetally.sources.paths import SharedPath, require_new_path

REPORT_FILE = "part-00000"


def write_tuples(df: DataFrame, output_dir: str) -> None:
    """Write rows as tuple lines, failing if the output directory already exists.

    Writes one uncompressed file per partition, overriding cluster file size and codec settings.
    """
    writer = df.select(format_tuple_line(df.schema)).write.option(
        "maxRecordsPerFile", 0
    )
    writer.mode("errorifexists").text(output_dir, compression="none")


def read_tuples(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read tuple lines back into typed rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    literals = spark.read.text(path).select(split_tuple("value").alias("literals"))
    return literals.select(parse_tuple_values("literals", schema))


class ReportFolder:
    """A report's output directory. The report is complete if and only if its file exists."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = SharedPath(spark, path)
        self.file = self.path / REPORT_FILE

    @classmethod
    def new(cls, spark: SparkSession, path: str) -> ReportFolder:
        """Return a ``ReportFolder`` for the path, raising if it already exists."""
        return cls(spark, require_new_path(spark, path))

    def finished(self) -> bool:
        """Return whether the report has been fully written."""
        return self.file.exists()

    def write(self, report: DataFrame, replace: bool = False) -> DataFrame:
        """Write an ordered report and return its rows as read back from the file.

        A single task writes the file, so use this for aggregates and ``write_tuples`` for full
        tables. The file is staged, then moved into place. An existing report is overwritten only if
        ``replace`` is set. It stays readable until the move and is preserved if the rerun fails.
        """
        if self.finished() and not replace:
            raise FileExistsError(
                f"{self.path} is already published; ask to replace it"
            )
        with self.path.staging() as staging_dir:
            write_tuples(report.coalesce(1), str(staging_dir))
            (part_file,) = staging_dir.names("part-")
            (staging_dir / part_file).move_to(self.file, replace)
        if not (marker := self.path / "_SUCCESS").exists():
            marker.touch()
        return self.read(report.schema)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the report using the given schema."""
        return read_tuples(self._spark, str(self.file), schema)
