"""Test the WARC on-disk format and write/read round trip. Pages and URLs are synthetic."""

import base64
import hashlib
import io
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard

from dosetally.llm import warc_format
from dosetally.llm.queries import warc_round_trip
from dosetally.llm.warc import ArchiveSettings, read_warc, resolve_revisits, write_warc
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df, read_table_rows

SCHEMA = "page_id bigint, url string, html string"


def expected_rows(pages):
    first_id_by_payload = {}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_payload.get(payload)
        first_id_by_payload.setdefault(payload, page_id)
        yield page_id, len(payload), digest, (
            "response" if original_id is None else "revisit"
        ), original_id


def test_writes_one_zstd_frame_per_record_after_dictionary_frame(spark, tmp_path):
    pages = [
        (n, f"https://example.org/{n}", f"<html>{generate_prose(60, n)}</html>")
        for n in range(300)
    ]
    archive_dir = tmp_path / "an archive 100%"
    warc_date = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    settings = ArchiveSettings(file_bytes=30_000, dictionary_bytes=8_192)
    index = write_warc(
        make_df(spark, SCHEMA, pages), str(archive_dir), settings, warc_date
    ).collect()
    file_names = {row.file_name for row in index}
    assert len(file_names) > 1
    assert {path.name for path in archive_dir.glob("[!.]*")} == {
        "_SUCCESS",
        *file_names,
    }

    size_without_dictionary = 0
    for row in index:
        data = (archive_dir / row.file_name).read_bytes()
        magic, size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(data[8 : 8 + size])
        )
        record = decompressor.decompress(
            data[row.offset :][: row.length], allow_extra_data=False
        )
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert (
            f"<{row.record_id}>\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n".encode()
            in record
        )
        assert record.endswith(f"\r\n\r\n{pages[row.page_id][2]}\r\n\r\n".encode())
        size_without_dictionary += len(zstandard.compress(record))
    assert sum(row.length for row in index) < 0.7 * size_without_dictionary
    records = collect_sorted_by_id(read_warc(spark, str(archive_dir)), "page_id")
    assert [(row.page_id, row.url, row.payload.decode()) for row in records] == pages


def test_edge_case_pages_round_trip(spark, tmp_path, many_tasks):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        generate_prose(300_000, 1),
    ]
    urls = [None, "", "https://example.org/é b\r\nWARC-Type: forged"]
    pages = [(n - 3, urls[n % 3], html) for n, html in enumerate(bodies * 2)]
    pages += [*pages[:15], (None, None, "one")]
    write_warc(
        with_conflicting_columns(make_df(spark, SCHEMA, pages)), f"{tmp_path}/odd"
    )
    records = read_warc(spark, f"{tmp_path}/odd")
    assert Counter(map(tuple, resolve_revisits(records).collect())) == Counter(
        expected_rows(pages)
    )
    escaped_url = "https://example.org/%C3%A9%20b%0D%0AWARC-Type:%20forged"
    assert records.filter("page_id = -1").first().url == escaped_url


def test_writes_one_record_per_row_and_distributes_duplicates_across_files(
    spark, tmp_path, many_tasks
):
    pages = [(7, "https://example.org/", "same")] * 400
    pages += [(None, f"https://example.org/{n}", "same") for n in range(400)]
    index = write_warc(make_df(spark, SCHEMA, pages), f"{tmp_path}/crowd").collect()
    records = read_warc(spark, f"{tmp_path}/crowd").collect()
    assert Counter((row.page_id, row.url) for row in records) == Counter(
        page[:2] for page in pages
    )
    assert len({row.record_id for row in records}) == len(pages)
    assert [row.page_id for row in records if row.record_type == "response"] == [7]
    assert max(Counter(row.file_name for row in index).values()) < len(pages) / 4


def test_skips_deduplication_of_small_payloads_and_rejects_existing_output(
    spark, tmp_path
):
    pages = make_df(
        spark, SCHEMA, zip([1, 1, 2, 3, 4], [None] * 5, ["abc"] * 3 + ["éé"] * 2)
    )
    write_warc(pages, f"{tmp_path}/small", ArchiveSettings(min_revisit_bytes=4))
    rows = collect_sorted_by_id(
        resolve_revisits(read_warc(spark, f"{tmp_path}/small")), "page_id"
    )
    assert [row.refers_to for row in rows] == [None, None, None, None, 3]
    assert [row.payload_bytes for row in rows] == [3, 3, 3, 4, 4]
    with pytest.raises(FileExistsError):
        write_warc(pages, f"{tmp_path}/small")


def test_truncated_or_corrupt_file_raises():
    record = warc_format.build_response_record(
        warc_format.Capture("1" * 32, 1, "a:"), b"body", "today"
    )
    dictionary = warc_format.train_dictionary([record], 1024, 3)
    frame = warc_format.create_record_compressor(dictionary, 3).compress(record)
    data = warc_format.build_dictionary_frame(dictionary) + frame + frame
    assert [
        parsed.payload for parsed in warc_format.read_records(io.BytesIO(data))
    ] == [b"body"] * 2
    # These files are corrupted on purpose.
    for missing_bytes in range(1, len(frame)):
        with pytest.raises(ValueError, match="cut off"):
            list(warc_format.read_records(io.BytesIO(data[:-missing_bytes])))
    with pytest.raises(zstandard.ZstdError, match="checksum"):
        list(warc_format.read_records(io.BytesIO(data[:-1] + bytes([data[-1] ^ 1]))))


def test_query_matches_source_pages(spark):
    pages = sorted(
        tuple(page.values()) for page in read_table_rows(data_dir("sf0.01"), "pages")
    )
    records = warc_round_trip(spark, data_dir("sf0.01"))
    assert collect_sorted_by_id(records, "page_id") == list(expected_rows(pages))
