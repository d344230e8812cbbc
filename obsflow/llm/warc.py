"""Convert ARC records to WARC 1.1 (ISO 28500), and read WARC files.

ARC has no record IDs, types or digests, and uses its own date format. The converter derives these
fields from each record, so conversion is deterministic. Payloads are deduplicated: a repeated payload
is stored in one response, and the other records become revisits that refer to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    expr,
    format_string,
    lit,
    overlay,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    timestamp_add,
    translate,
    unhex,
    unix_seconds,
    when,
    zeroifnull,
)

from obsflow.llm.arc import TRUNCATED, UNREADABLE, read_arc
from obsflow.llm.archive_files import (
    labelled_digest,
    read_up_to,
    read_records,
    split_http,
    write_records,
)
from obsflow.llm.tables import materialize_table
from obsflow.operators.skew import salted_join

# Maps column names to the WARC header fields that are read and written.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "profile": "WARC-Profile",
    "truncated": "WARC-Truncated",
    "block_digest": "WARC-Block-Digest",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
WARC_FIELDS = pa.schema(
    dict.fromkeys(HEADERS, pa.string())
    | {"http_head": pa.binary(), "payload": pa.binary(), "problem": pa.string()}
)
WRONG_DIGEST = "wrong digest"
RECORDS_PER_FILE = 20_000

# The standard profile URI for revisit records that omit an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The URL namespace UUID from RFC 4122.
_URL_NAMESPACE = bytes.fromhex("6ba7b8119dad11d180b400c04fd430c8")


def _uuid5_record_id(name: Column) -> Column:
    """Return the version 5 UUID of ``name``, formatted as a WARC record ID."""
    digest = sha1(concat(lit(_URL_NAMESPACE), name.cast("binary")))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    pattern = "(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return regexp_replace(
        overlay(digest, variant, 17), pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def _to_warc_headers(records: DataFrame, precedence: Column) -> DataFrame:
    """Derive the WARC fields of each ARC record with a non-null payload, before deduplication."""
    is_info = coalesce(col("url").startswith("filedesc:"), lit(False))
    is_http = F.length("http_head") > 0
    is_dns = col("url").startswith("dns:")
    media_type = when(
        col("content_type").rlike(r"\A[ -~]+/[ -~]+\z"), col("content_type")
    )
    epoch_seconds = zeroifnull(unix_seconds("archived_at"))
    utc_timestamp = timestamp_add(
        "SECOND", epoch_seconds, expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    url = coalesce("url", lit("about:blank"))
    for unsafe_char in " \t\r\n":
        url = replace(url, lit(unsafe_char), lit(f"%{ord(unsafe_char):02X}"))
    columns = {
        "record_type": when(is_info, "warcinfo")
        .when(is_http | is_dns, "response")
        .otherwise("resource"),
        "record_id": _uuid5_record_id(concat_ws("#", "file", "offset")),
        "date": date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "url": when(~is_info, url),
        "ip_address": when(
            ~is_info & (col("ip_address") != "0.0.0.0"), col("ip_address")
        ),
        "truncated": when(col("problem").isNotNull(), "unspecified"),
        "block_digest": col("block_digest"),
        "payload_digest": when(~is_info, col("payload_digest")),
        "content_type": coalesce(
            when(is_http, "application/http; msgtype=response"),
            media_type,
            lit("application/octet-stream"),
        ),
        "http_head": coalesce("http_head", lit(b"")),
        "payload": col("payload"),
        "precedence": precedence,
    }
    return records.filter(col("payload").isNotNull()).select(
        *(value.alias(name) for name, value in columns.items())
    )


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``record_id`` of each response with a duplicate payload, and the fields referencing the original."""
    is_full_response = (F.length("http_head") > 0) & col("truncated").isNull()
    # SHA-1 collisions occur in real crawl data, so deduplicate payloads by SHA-256.
    captures = records.filter(
        is_full_response & (F.length("payload") >= min_bytes)
    ).select(
        unhex(sha2("payload", 256)).alias("content"),
        "precedence",
        "record_id",
        "url",
        "date",
    )
    captures = materialize_table(captures, "captures")
    original = F.max(struct("precedence", "record_id", "url", "date")).alias("original")
    originals = (
        captures.groupBy("content")
        .agg(original, count("*").alias("captures"))
        .filter(col("captures") > 1)
    )
    references = {
        "refers_to": "record_id",
        "refers_to_url": "url",
        "refers_to_date": "date",
    }
    revisits = (
        salted_join(captures, originals, ["content"], ["record_id"])
        .filter(col("record_id") != col("original.record_id"))
        .select(
            "record_id",
            *(col("original")[field].alias(name) for name, field in references.items()),
        )
    )
    return materialize_table(revisits.distinct(), "revisits")


def to_warc_records(
    arc_records: DataFrame,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert ``read_arc`` rows to WARC records with the ``HEADERS`` columns, ``http_head`` and ``payload``.

    A version block becomes a warcinfo, an HTTP or DNS reply a response, and anything else a resource.
    Among complete HTTP responses with identical payloads of at least ``min_revisit_bytes``, the one with
    the highest ``precedence`` (by default the earliest) is kept and the rest become revisits. Ties are
    broken by record ID. Retained payloads of any length, including empty ones, are unchanged.

    A null URL becomes ``about:blank`` and a null date the Unix epoch. Corrupt records are marked as
    truncated, and rows with a null payload are dropped. A duplicate row produces a duplicate record,
    not a revisit of itself. Empty input gives an empty result.
    """
    earliest_first = -unix_seconds("archived_at")
    records = _to_warc_headers(
        arc_records, earliest_first if precedence is None else precedence
    )
    is_revisit = col("refers_to").isNotNull()
    overrides = {
        "record_type": when(is_revisit, "revisit").otherwise(col("record_type")),
        "profile": when(is_revisit, _REVISIT_PROFILE),
        "block_digest": when(~is_revisit, col("block_digest")),
        "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
    }
    joined = records.join(
        _find_revisits(records, min_revisit_bytes), "record_id", "left"
    )
    return joined.withColumns(overrides).select(*HEADERS, "http_head", "payload")


def write_warc(
    records: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write the output of ``to_warc_records`` to ``.warc.gz`` files in a new folder. Null fields are omitted.

    Each record is compressed separately, as the standard recommends, to allow random access by offset.
    """
    lines = [concat(lit(f"{header}: "), col(name)) for name, header in HEADERS.items()]
    length = format_string(
        "Content-Length: %d\r\n\r\n", F.length("http_head") + F.length("payload")
    )
    record = concat(
        concat_ws("\r\n", lit("WARC/1.1"), *lines, length).cast("binary"),
        "http_head",
        "payload",
    )
    write_records(records.select(record), folder, "\r\n\r\n", ".warc", records_per_file)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of an uncompressed WARC stream as dicts matching ``WARC_FIELDS``."""
    resyncing = False
    while line := stream.readline():
        fields = _read_fields(stream) if line.startswith(b"WARC/") else {}
        if not fields.get("content-length", "").isdecimal():
            if line.strip() and not resyncing:
                resyncing = True
                yield {"problem": UNREADABLE}
            continue
        resyncing = False
        content_length = int(fields["content-length"])
        record = {name: fields.get(header.lower()) for name, header in HEADERS.items()}
        block = read_up_to(stream, content_length)
        digest = record["block_digest"] or ""
        if len(block) < content_length:
            record["problem"] = TRUNCATED
        elif digest.startswith("sha1:") and digest != labelled_digest(block):
            record["problem"] = WRONG_DIGEST
        is_http = (record["content_type"] or "").startswith("application/http")
        record["http_head"], record["payload"] = (
            split_http(block) if is_http else (b"", block)
        )
        yield record


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files from a path or glob into one row per record: ``file`` and ``WARC_FIELDS``.

    Lengths and block digests are validated. Corruption is reported in ``problem`` and never fails the read.
    """
    return read_records(spark, path, parse_warc, WARC_FIELDS)


def convert_arc_to_warc(
    spark: SparkSession,
    arc_path: str,
    warc_folder: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert ARC files with ``to_warc_records``, write them to a new folder, and return the records read back."""
    write_warc(
        to_warc_records(read_arc(spark, arc_path), min_revisit_bytes, precedence),
        warc_folder,
    )
    return read_warc(spark, warc_folder)
