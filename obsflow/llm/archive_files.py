"""Shared I/O helpers for the ARC and WARC web archive formats, which both store HTTP messages as records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from obsflow.session import default_settings
from obsflow.sources import files

RecordParser = Callable[[BinaryIO], Iterator[dict]]

_READ_CHUNK_BYTES = 2**16
_BATCH_BYTES = 4 * 2**20
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into head (including the blank line) and payload. Non-HTTP blocks get an empty head."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _BLANK_LINE.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def labelled_digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest with the ``sha1:`` prefix used in web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot trigger a huge up-front allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


class _GzipMemberReader(io.RawIOBase):
    """Stream that decompresses concatenated gzip members. Stops and sets ``damaged`` on truncated or corrupt input."""

    def __init__(self, compressed_stream: BinaryIO) -> None:
        self.damaged = False
        self._packed = compressed_stream
        self._member = None
        self._pending = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self.damaged:
            compressed = self._pending or self._packed.read(_READ_CHUNK_BYTES)
            if not compressed and self._member is None:
                break
            decoder = self._member or zlib.decompressobj(_GZIP_FORMAT)
            try:
                data = decoder.decompress(compressed, len(buffer))
                self.damaged = not (compressed or data or decoder.eof)
            except zlib.error:
                self.damaged = True
            self._member, self._pending = (
                (None, decoder.unused_data)
                if decoder.eof
                else (decoder, decoder.unconsumed_tail)
            )
        buffer[: len(data)] = data
        return len(data)


def _file_records(content: pa.Buffer, parse: RecordParser) -> Iterator[dict]:
    stream = pa.BufferReader(content)
    if content[: len(_GZIP_MAGIC)].to_pybytes() != _GZIP_MAGIC:
        yield from parse(io.BufferedReader(stream, _READ_CHUNK_BYTES))
        return
    gzip_reader = _GzipMemberReader(stream)
    yield from parse(io.BufferedReader(gzip_reader, _READ_CHUNK_BYTES))
    if gzip_reader.damaged:
        yield {"problem": "damaged compression"}


def read_records(
    spark: SparkSession, path: str, parse: RecordParser, record_schema: pa.Schema
) -> DataFrame:
    """Parse the plain or gzipped files at a path into rows with ``file`` and the ``record_schema`` columns.

    Each file is parsed by a single task, which holds the raw file and a few megabytes of records in memory.
    """
    schema = record_schema.insert(0, pa.field("file", pa.string()))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_records, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _file_records(content.as_buffer(), parse):
                    buffered_records.append(record | {"file": file_path})
                    buffered_bytes += (
                        1024
                        + len(record.get("http_head", b""))
                        + len(record.get("payload", b""))
                    )
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffered_records, schema)
                        buffered_records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_records, schema)

    binary_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return binary_files.select("path", "content").mapInArrow(
        parse_batches, from_arrow_schema(schema)
    )


def _gzip_member(record: bytes) -> bytes:
    """Compress a record as a separate gzip member and strip the trailing zero byte.

    A member ends with the high byte of its uncompressed size. If non-zero (16 MiB and up), append an empty member.
    """
    member = gzip.compress(record, zlib.Z_BEST_SPEED, mtime=0)
    return member + _gzip_member(b"") if member[-1] else member[:-1]


def write_records(
    records: DataFrame, folder: str, terminator: str, suffix: str, records_per_file: int
) -> None:
    """Write a single binary column to gzipped files in a new folder, appending ``terminator`` to each value.

    Each record is a separate gzip member, so indexes and replay tools can seek to any record.
    Spark's text writer passes the bytes through unchanged, and its line separator restores the stripped zero byte.
    Its commit protocol prevents failed or retried tasks from leaving partial or duplicate files on any storage.
    """
    terminator_bytes = terminator.encode()

    def compress(values: pa.Array) -> pa.Array:
        return pa.array(
            [_gzip_member(value.as_py() + terminator_bytes) for value in values],
            values.type,
        )

    members = records.toDF("record").select(
        arrow_udf(compress, "BINARY")("record").cast("string")
    )
    with default_settings(
        records.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)},
    ):
        members.write.option("maxRecordsPerFile", records_per_file).text(
            folder, compression="none", lineSep="\0"
        )
    for name in list(files.list_files(records.sparkSession, folder)):
        if name.endswith(".txt"):
            old_path, new_path = (
                files.join(folder, name.replace(".txt", extension))
                for extension in (".txt", f"{suffix}.gz")
            )
            files.move_file(records.sparkSession, old_path, new_path, replace=False)
