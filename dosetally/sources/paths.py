"""Path utilities for metadata operations on any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed through the Hadoop FileSystem for its URI scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme and absolute path."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names with the given prefix, or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
        jvm = self._spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in names if name.startswith(prefix))

    def touch(self, content: bytes = b"") -> None:
        """Create a small file, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as file:
            file.write(content)

    def move_to(self, target: SharedPath, replace: bool = False) -> None:
        """Atomically rename this file, overwriting the target only if ``replace`` is set."""
        if target.exists() and not replace:
            raise FileExistsError(f"{target} already exists")
        self._files.mkdirs(target._path.getParent())
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = (
            hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
        )
        hadoop.FileUtil.rename(self._files, self._path, target._path, options)

    @contextmanager
    def staging(self) -> Iterator[SharedPath]:
        """Yield a unique hidden staging directory next to this path and delete it on exit."""
        parent = self._files.makeQualified(self._path).getParent().toString()
        staging_dir = SharedPath(self._spark, parent) / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._files.delete(staging_dir._path, True)


def require_new_path(spark: SparkSession, path: str) -> str:
    """Return the output path, raising if it already exists. Call this first to fail fast."""
    if SharedPath(spark, path).exists():
        raise FileExistsError(f"the output folder {path} already exists")
    return path
