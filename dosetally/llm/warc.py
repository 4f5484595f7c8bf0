"""Read and write web pages as dictionary-compressed WARC files.

Tasks access the files directly through Arrow file systems, so the directory must be reachable from
every executor: HDFS, an object store or a shared mount.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dosetally.llm import warc_format
from dosetally.llm.batches import map_arrow_partitions
from dosetally.llm.training import bounded_sample
from dosetally.llm.warc_format import Capture
from dosetally.operators.joins import union_by_name
from dosetally.sources.paths import SharedPath, require_new_path
from dosetally.workspace import checkpoint

SUFFIX = ".warc.zst"

_INDEX_SCHEMA = (
    "page_id long, record_id string, file_name string, offset long, length long"
)
_RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to_record string, "
    "payload_digest string, payload binary"
)
_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class ArchiveSettings:
    """WARC writer settings.

    Payloads smaller than ``min_revisit_bytes`` are not deduplicated. The writer rolls over to a new
    file after reaching ``file_bytes``. The compression dictionary is trained on at most
    ``sample_records`` records, with each payload truncated to ``sample_bytes``.
    """

    min_revisit_bytes: int = 0
    file_bytes: int = 2**30
    level: int = 3
    dictionary_bytes: int = 110 * 2**10
    sample_records: int = 1_000
    sample_bytes: int = 2**15


def write_warc(
    pages: DataFrame,
    output_dir: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` to a new directory and return the record index.

    Every row produces a record, including duplicates. Among pages with identical payloads, the
    first by id (nulls last) and then URL is written as a response, and the rest as revisits. Null
    HTML becomes an empty payload, and a page without a URL is identified by its record id. Other
    columns are ignored, and empty input writes no WARC files. ``_SUCCESS`` marks a complete archive.
    """
    spark = pages.sparkSession
    output_path = SharedPath(spark, require_new_path(spark, output_dir))
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce("html", F.lit("")).cast("binary")
    df = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    df = df.withColumn("content", F.sha2("payload", 256))
    df = df.withColumn(
        "record_id", F.md5(F.to_json(F.struct("page_id", "url", "content")))
    )
    dictionary = _train_dictionary(df, date, settings)
    output_uri = output_path.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(map(_iter_rows, batches))
        return _iter_batches(
            _write_files(records, output_uri, dictionary, date, settings), index_schema
        )

    index_schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))
    planned = _plan_records(df, settings.min_revisit_bytes)
    index = checkpoint(
        map_arrow_partitions(planned, write_partition, _INDEX_SCHEMA),
        free_shuffles=True,
    )
    (output_path / "_SUCCESS").touch()
    return index


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read response and revisit records from a WARC directory. Revisits have a null payload.

    Each file is streamed by one task. A payload that does not match its digest fails the job.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = chain.from_iterable(batch.column(0).to_pylist() for batch in batches)
        return _iter_batches(
            chain.from_iterable(map(_read_file, map(unquote, paths))), schema
        )

    files = spark.read.load(input_dir, "binaryFile", pathGlobFilter=f"*{SUFFIX}")
    return map_arrow_partitions(
        files.select("_metadata.file_path"), read_partition, _RECORDS_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, resolved payload size, digest, type and referenced page.

    A revisit with no matching response in ``records`` has null ``payload_bytes`` and ``refers_to``.
    """
    metadata = records.withColumn("payload_bytes", F.length("payload").cast("long"))
    metadata = checkpoint(metadata.drop("payload", "url"))
    responses = metadata.where(F.col("record_type") == "response")
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
    )
    revisits = metadata.where(F.col("record_type") == "revisit").drop("payload_bytes")
    resolved = union_by_name(
        [responses, revisits.join(originals, "refers_to_record", "left")]
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _plan_records(df: DataFrame, min_bytes: int) -> DataFrame:
    """Assign each row a unique ``record_id`` and set ``original`` on revisits.

    Records are sorted within each partition, so a retried task writes identical files.
    """
    duplicates = _find_duplicates(df, min_bytes)
    non_canonical = duplicates.where(F.col("record_id") != F.col("original.record_id"))
    row_number = F.row_number().over(Window.partitionBy("record_id").orderBy("url"))
    originals = df.join(
        non_canonical.select("record_id").distinct(), "record_id", "anti"
    )
    originals = (
        originals.withColumn("copy", row_number)
        .where("copy = 1")
        .drop("copy", "content")
    )
    rekeyed = duplicates.withColumns(
        {
            "record_id": F.md5(F.concat_ws(":", "record_id", "row")),
            "original": F.when(F.col("size") >= min_bytes, F.col("original")),
        }
    )
    return union_by_name(
        [originals, rekeyed.repartition("record_id").sortWithinPartitions("record_id")]
    )


def _find_duplicates(df: DataFrame, min_bytes: int) -> DataFrame:
    """Return rows that duplicate an ``original``: by payload, or by full row below ``min_bytes``.

    Only payloads below ``min_bytes`` are retained. The rest are described by ``size`` and ``sha1``.
    """
    size = F.length("payload")
    row_id = F.monotonically_increasing_id().alias("row")
    id_is_null = F.col("page_id").isNull().alias("unnumbered")
    captures = df.select(
        F.when(size < min_bytes, F.col("record_id"))
        .otherwise(F.col("content"))
        .alias("group"),
        F.struct(id_is_null, "page_id", "url", "record_id", row_id).alias("capture"),
        F.when(size < min_bytes, F.col("payload")).alias("payload"),
        size.alias("size"),
        F.unhex(F.sha1("payload")).alias("sha1"),
    )
    captures = checkpoint(captures)
    group_counts = captures.groupBy("group").agg(
        F.min("capture").alias("original"), F.count("*").alias("n")
    )
    duplicates = captures.join(checkpoint(group_counts.where("n > 1")), "group")
    duplicates = duplicates.where(F.col("capture.row") != F.col("original.row"))
    return duplicates.select("capture.*", "original", "payload", "size", "sha1").drop(
        "unnumbered"
    )


def _train_dictionary(df: DataFrame, date: str, settings: ArchiveSettings) -> bytes:
    prefix = F.substring("payload", 1, settings.sample_bytes)
    sample = bounded_sample(
        df.withColumn("payload", prefix),
        F.struct("page_id", "url"),
        settings.sample_records,
    )
    empty_row = {"record_id": "0" * 32, "page_id": None, "url": None, "payload": b""}
    records = [
        _serialize_row(row, date) for row in [empty_row, *sample.toArrow().to_pylist()]
    ]
    return warc_format.train_dictionary(
        records, settings.dictionary_bytes, settings.level
    )


def _row_to_capture(row: dict) -> Capture:
    return Capture(row["record_id"], row["page_id"], row["url"])


def _serialize_row(row: dict, date: str) -> bytes:
    if not row.get("original"):
        return warc_format.build_response_record(
            _row_to_capture(row), row["payload"], date
        )
    original = _row_to_capture(row["original"])
    return warc_format.build_revisit_record(
        _row_to_capture(row), original, row["size"], row["sha1"], date
    )


def _write_files(
    rows: Iterator[dict],
    output_dir: str,
    dictionary: bytes,
    date: str,
    settings: ArchiveSettings,
) -> Iterator[dict]:
    """Write a partition's records and yield their index entries.

    Each file is written to a hidden temporary path and, once complete, named after its first record.
    """
    fs, path = _resolve_file_system(output_dir)
    compressor = warc_format.create_record_compressor(dictionary, settings.level)
    for first_row in rows:
        file_name = first_row["record_id"] + SUFFIX
        temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
        fs.create_dir(path)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            offset = file.write(warc_format.build_dictionary_frame(dictionary))
            for row in chain([first_row], rows):
                length = file.write(compressor.compress(_serialize_row(row, date)))
                yield {
                    "page_id": row["page_id"],
                    "record_id": _row_to_capture(row).urn,
                    "file_name": file_name,
                    "offset": offset,
                    "length": length,
                }
                if (offset := offset + length) >= settings.file_bytes:
                    break
        fs.move(temp_path, f"{path}/{file_name}")


def _read_file(uri: str) -> Iterator[dict]:
    fs, path = _resolve_file_system(uri)
    with fs.open_input_stream(path, compression=None, buffer_size=2**22) as file:
        for record in warc_format.read_records(file):
            get_header, record_type = record.headers.get, record.headers.get(
                "warc-type"
            )
            if record_type not in ("response", "revisit"):
                continue
            algorithm, _, expected_digest = get_header(
                "warc-payload-digest", ""
            ).partition(":")
            payload = record.payload if record_type == "response" else None
            digest = (
                expected_digest
                if payload is None
                else warc_format.payload_digest(payload)
            )
            if algorithm == "sha1" and digest != expected_digest:
                raise ValueError(
                    f"{get_header('warc-record-id')} in {uri} does not match its digest"
                )
            yield {
                "page_id": (
                    int(get_header("warc-page-id"))
                    if get_header("warc-page-id")
                    else None
                ),
                "url": get_header("warc-target-uri"),
                "record_type": record_type,
                "record_id": get_header("warc-record-id", "").strip("<>") or None,
                "refers_to_record": get_header("warc-refers-to", "").strip("<>")
                or None,
                "payload_digest": digest,
                "payload": payload,
            }


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    if location.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", location)
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", location))


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), 256):
        yield from batch.slice(start, 256).to_pylist()


def _iter_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"") + 512
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
