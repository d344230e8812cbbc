"""Reader for ARC, the web archive format that preceded WARC (Burner and Kahle, 1996).

Each record is a space-delimited header line followed by a block whose byte length is given by the last field.
The first record in a file (``filedesc://``) declares the version, which determines the header fields of the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from obsflow.llm.archive_files import (
    labelled_digest,
    read_up_to,
    read_records,
    split_http,
)

ARC_FIELDS = pa.schema(
    {
        "offset": pa.int64(),
        "version": pa.int32(),
        "url": pa.string(),
        "ip_address": pa.string(),
        "archived_at": pa.timestamp("us", "UTC"),
        "content_type": pa.string(),
        "result_code": pa.string(),
        "checksum": pa.string(),
        "location": pa.string(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "block_digest": pa.string(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)
TRUNCATED = "truncated"
WRONG_LENGTH = "wrong length"
UNREADABLE = "unreadable header"

# Crawlers left spaces in URLs and content types, so anchor the match on the IP address, date and length.
_COMMON_FIELDS = r"(?P<url>\S.*?) (?P<ip_address>[0-9A-Fa-f.:]+|-) (?P<date>\d{8,17}) (?P<content_type>.*?)"
_V2_FIELDS = r"(?P<result_code>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
_LENGTH = r"(?P<length>\d{1,18})\r?\n"
_HEADER_LINES = {
    1: re.compile(f"{_COMMON_FIELDS} {_LENGTH}", re.ASCII),
    2: re.compile(f"{_COMMON_FIELDS} {_V2_FIELDS} {_LENGTH}", re.ASCII),
}
_DECLARED_VERSION = re.compile(rb"([12]) \d")


def parse_date(digits: str) -> datetime | None:
    """Parse a UTC ``YYYYMMDDhhmmss`` timestamp, zero-padded or truncated to 14 digits. Return ``None`` if invalid."""
    padded = digits.ljust(14, "0")
    try:
        return datetime(
            int(padded[:4]),
            *(int(padded[i : i + 2]) for i in range(4, 14, 2)),
            tzinfo=timezone.utc,
        )
    except ValueError:
        return None


def _parse_header(line: bytes, version: int) -> dict | None:
    text = line.decode(errors="replace")
    versions = (2, 1) if text.startswith("filedesc:") else (version,)
    match = next(
        filter(
            None, (_HEADER_LINES[candidate].fullmatch(text) for candidate in versions)
        ),
        None,
    )
    return match and {
        name: None if value in ("-", "") else value
        for name, value in match.groupdict().items()
    }


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    """Yield ``ARC_FIELDS`` records from an uncompressed stream of one or more concatenated ARC files."""
    version, position, resyncing = 1, 0, False
    line = stream.readline()
    while line:
        offset, position = position, position + len(line)
        record = _parse_header(line, version)
        if record is None:
            if line.strip() and not resyncing:
                resyncing = True
                yield {"offset": offset, "problem": UNREADABLE}
            line = stream.readline()
            continue

        declared_length = int(record.pop("length"))
        block = read_up_to(stream, declared_length)
        position = position + len(block)
        resyncing = False
        line = stream.readline()
        if (record["url"] or "").startswith("filedesc:") and (
            version_match := _DECLARED_VERSION.match(block)
        ):
            version = int(version_match[1])
        if len(block) < declared_length:
            record["problem"] = TRUNCATED
        elif line.strip() and _parse_header(line, version) is None:
            record["problem"], resyncing = WRONG_LENGTH, True
        http_head, payload = split_http(block)
        record |= {
            "offset": offset,
            "version": version,
            "archived_at": parse_date(record.pop("date")),
        }
        digests = {
            "block_digest": labelled_digest(block),
            "payload_digest": labelled_digest(payload),
        }
        yield record | {"http_head": http_head, "payload": payload} | digests


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped ARC files from a path or glob, one row per record with ``file`` and ``ARC_FIELDS``.

    ``offset`` is in uncompressed bytes. Fields that are ``-``, invalid, or undefined in the file's
    version are null. Corrupt data never fails the read and is reported in ``problem``. A truncated record
    or one with an incorrect length retains the bytes read, up to its declared length. A section with
    no valid header produces one row without content, and parsing resumes at the next header.
    """
    return read_records(spark, path, parse_arc, ARC_FIELDS)
