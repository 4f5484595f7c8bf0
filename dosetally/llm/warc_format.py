"""Read and write WARC 1.1 records of web pages in the IIPC's Zstandard file format.

A ``.warc.zst`` file starts with a skippable frame containing a compression dictionary. Each record
is a separate frame, which allows random access by offset. The shared dictionary recovers most of
the compression ratio lost by compressing small records individually.
"""

from __future__ import annotations

import base64
import hashlib
import io
import string
import struct
import uuid
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

# Constants defined by the WARC 1.1 and WARC Zstandard specifications.
DICTIONARY_MAGIC = 0x184D2A5D
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FRAME_HEADER = struct.Struct("<II")
_BLANK_LINE = b"\r\n\r\n"
# Zstandard dictionary training fails if there are too few samples.
_MIN_SAMPLES = 16


class Capture(NamedTuple):
    """Identifiers of a page's WARC record. ``record_id`` is 32 hex digits."""

    record_id: str
    page_id: int | None
    url: str | None

    @property
    def urn(self) -> str:
        """The record ID as a UUID URN."""
        return uuid.UUID(self.record_id, version=3).urn

    @property
    def target(self) -> str:
        """The URL, percent-encoded for use in a header, or the record URN if there is no URL."""
        return quote(self.url, safe=string.punctuation) if self.url else self.urn


class Record(NamedTuple):
    """A parsed WARC record. Header names are lowercase."""

    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The body of the HTTP message in the block."""
        return self.block.partition(_BLANK_LINE)[2]


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in uppercase base32."""
    return _base32(hashlib.sha1(payload).digest())


def build_response_record(capture: Capture, payload: bytes, date: str) -> bytes:
    """Build a response record containing a page."""
    headers = {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    return _serialize_record(
        "response", capture, date, headers, _build_http_header(len(payload)) + payload
    )


def build_revisit_record(
    capture: Capture, original: Capture, payload_size: int, sha1: bytes, date: str
) -> bytes:
    """Build a revisit record that references ``original`` instead of repeating its payload."""
    headers = {
        "WARC-Payload-Digest": f"sha1:{_base32(sha1)}",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{original.urn}>",
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(
        "revisit", capture, date, headers, _build_http_header(payload_size)
    )


def train_dictionary(records: Sequence[bytes], max_size: int, level: int) -> bytes:
    """Train a dictionary of at most ``max_size`` bytes. ``records`` must not be empty."""
    samples = list(records) * -(-_MIN_SAMPLES // len(records))
    return zstandard.train_dictionary(
        max_size, samples, k=1024, d=8, level=level
    ).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of a file."""
    return _FRAME_HEADER.pack(DICTIONARY_MAGIC, len(dictionary)) + dictionary


def create_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the content size, dictionary ID and checksum."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level, dict_data=compression_dict, write_checksum=True
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Stream a file's records one at a time. Raise an error if it is corrupt or truncated."""
    stream = io.BufferedReader(_FrameReader(file))
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {version[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"the record {headers.get('warc-record-id')} is cut off")
        yield Record(headers, block)


class _FrameReader(io.RawIOBase):
    """Streaming decompressor that, unlike Zstandard's own reader, detects a truncated frame."""

    def __init__(self, file: BinaryIO) -> None:
        self._file, self._ready = file, io.BytesIO()
        self._input = file.read(_FRAME_HEADER.size)
        dictionary = None
        if int.from_bytes(self._input[:4], "little") == DICTIONARY_MAGIC:
            dict_bytes = file.read(_FRAME_HEADER.unpack(self._input)[1])
            self._input = b""
            if dict_bytes.startswith(zstandard.FRAME_HEADER):
                dict_bytes = zstandard.decompress(dict_bytes)
            dictionary = zstandard.ZstdCompressionDict(dict_bytes)
        self._decompressor = zstandard.ZstdDecompressor(dictionary)
        self._frame = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self._ready.readinto(buffer)):
            data, self._input = self._input or self._file.read(2**14), b""
            if not data:
                if self._frame is not None:
                    raise ValueError("the last frame is cut off")
                break
            self._frame = self._frame or self._decompressor.decompressobj()
            self._ready = io.BytesIO(self._frame.decompress(data))
            if self._frame.eof:
                self._input, self._frame = self._frame.unused_data, None
        return bytes_read


def _serialize_record(
    record_type: str,
    capture: Capture,
    date: str,
    extra_headers: dict[str, str],
    block: bytes,
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{capture.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Page-ID": capture.page_id,
        **extra_headers,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([_VERSION, *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE


def _build_http_header(payload_size: int) -> bytes:
    return (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {payload_size}\r\n\r\n"
    ).encode()


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
