"""Apply vectorized functions to a DataFrame in size-limited Arrow batches."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dosetally.sources.paths import SharedPath
from dosetally.workspace import scratch_path

# Intermediate arrays are much larger than the input text. This size keeps them CPU cache-friendly.
CHUNK_BYTES = 2**19

Columns = Mapping[str, object]

_SHIP_LIBRARY_LOCK = Lock()


def split_batch(
    batch: pa.RecordBatch, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries, about every ``limit`` bytes or items of its first column."""
    first_column = batch.column(0)
    length_func = (
        pc.list_value_length
        if pa.types.is_list(first_column.type)
        else pc.binary_length
    )
    sizes = length_func(first_column).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    input_cols: list[Column | str],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``func`` with one Arrow array per input column.

    Only the input columns are serialized to Python. All other columns stay in the JVM.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in split_batch(
                pa.RecordBatch.from_struct_array(batch), chunk_bytes
            ):
                yield _to_record_batch(
                    func(*chunk.columns), arrow_schema
                ).to_struct_array()

    _ship_library(df.sparkSession)
    # Mark the UDF nondeterministic so filter pushdown does not cause it to be evaluated twice.
    udf = F.arrow_udf(apply, spark_schema).asNondeterministic()
    temp_col = spare_name("result")
    result_df = df.withColumn(temp_col, udf(F.struct(*input_cols)))
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in arrow_schema.names}
    ).drop(temp_col)


def flat_map_arrow(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Flat-map to rows of ``schema`` by calling ``func`` with one Arrow array per column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, chunk_bytes):
                yield _to_record_batch(func(*chunk.columns), arrow_schema)

    return map_arrow_partitions(df, apply, schema)


def map_arrow_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors and apply ``func`` to each partition's Arrow batches."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_lookup_columns(
    df: DataFrame, keys: list[Column], lookup_df: DataFrame
) -> DataFrame:
    """Add a lookup's value columns with a null-safe left join of ``keys`` to its leading columns.

    The lookup must have at most one row per join key. Unmatched rows get nulls.
    """
    aliases = [spare_name(name) for name in lookup_df.columns]
    conditions = [key.eqNullSafe(F.col(alias)) for key, alias in zip(keys, aliases)]
    value_cols = {
        name: F.col(alias)
        for name, alias in list(zip(lookup_df.columns, aliases))[len(keys) :]
    }
    return (
        df.join(lookup_df.toDF(*aliases), conditions, "left")
        .withColumns(value_cols)
        .drop(*aliases)
    )


def spare_name(purpose: str) -> str:
    """Return a temporary column name with a hash suffix to avoid collisions with input columns."""
    return f"{purpose}_{uuid.uuid5(uuid.NAMESPACE_OID, purpose).hex[:8]}"


def _ship_library(spark: SparkSession) -> None:
    """Ship the library's source to the executors, unless it was already deployed as an archive."""
    # addPyFile invalidates the import caches, which is not thread-safe.
    with _SHIP_LIBRARY_LOCK:
        _ship_once(spark)


@cache
def _ship_once(spark: SparkSession) -> None:
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    archive_path = SharedPath(
        spark, scratch_path(spark, f"library-{uuid.uuid4().hex}.zip")
    )
    archive_path.touch(buffer.getvalue())
    spark.sparkContext.addPyFile(str(archive_path))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )
