"""Tests for converting ARC files to WARC and reading them back. All archives, including corrupt ones, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from obsflow.llm.arc import TRUNCATED, UNREADABLE, WRONG_LENGTH, parse_arc, read_arc
from obsflow.llm.warc import (
    WRONG_DIGEST,
    convert_arc_to_warc,
    parse_warc,
    to_warc_records,
)
from tests import support
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
BINARY_PAYLOAD = bytes(range(256)) * 4


def make_arc_record(
    url: str,
    block: bytes,
    version: int = 1,
    date: str = "19961104142103",
    length: int | None = None,
) -> bytes:
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} text/html{v2_fields} {length or len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_version_block(version: int) -> bytes:
    return make_arc_record(
        "filedesc://old.arc", f"{version} 0 Test\nURL IP-address\n".encode(), version
    )


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


@given(
    st.lists(
        st.binary() | st.just(b"\n" + make_arc_record("http://inner.test/", b"x"))
    ),
    st.sampled_from([1, 2]),
)
@settings(deadline=None)
def test_parse_arc_splits_records_by_declared_length_only(payloads, version):
    raw_records = [
        make_version_block(version),
        *(
            make_arc_record("http://a.test/x y", HTTP_HEADER + body, version)
            for body in payloads
        ),
    ]
    _, *parsed = parse_arc(io.BytesIO(b"".join(raw_records)))
    assert [record["payload"] for record in parsed] == payloads
    for i, record in enumerate(parsed, 1):
        assert (record["url"], record["content_type"], record["version"]) == (
            "http://a.test/x y",
            "text/html",
            version,
        )
        assert record["archived_at"] == datetime(
            1996, 11, 4, 14, 21, 3, tzinfo=timezone.utc
        )
        assert (
            record["offset"] == sum(map(len, raw_records[:i]))
            and "problem" not in record
        )
        assert record.get("result_code") == ("200" if version == 2 else None)


def test_parse_arc_continues_after_corrupt_records():
    raw_records = [
        make_arc_record("http://1.test/", b"fine"),
        b"stray\nlines\n",
        make_arc_record("http://2.test/", b"longer than declared", length=6),
        make_arc_record("http://3.test/", b"fine", date="19961399"),
        make_arc_record("http://4.test/", b"cut", length=10**17),
    ]
    parsed = list(parse_arc(io.BytesIO(b"".join(raw_records))))
    assert [record.get("payload") for record in parsed] == [
        b"fine",
        None,
        b"longer",
        b"fine",
        b"cut\n",
    ]
    assert [record.get("problem") for record in parsed] == [
        None,
        UNREADABLE,
        WRONG_LENGTH,
        None,
        TRUNCATED,
    ]


def test_parse_warc_validates_lengths_and_digests():
    def make_warc_record(block: bytes) -> bytes:
        return (
            f"WARC/1.0\r\nwarc-block-digest:\r\n {digest(b'abc')}\r\nContent-Length: 3\r\n\r\n".encode()
            + block
        )

    stream = io.BytesIO(
        b"\r\n\r\n".join(
            [
                make_warc_record(b"abc"),
                b"stray",
                make_warc_record(b"abd"),
                make_warc_record(b"a"),
            ]
        )
    )
    assert [record.get("problem") for record in parse_warc(stream)] == [
        None,
        UNREADABLE,
        WRONG_DIGEST,
        TRUNCATED,
    ]


def test_conversion_is_lossless_and_deduplicates_payloads(spark, tmp_path):
    large_payload = b"\r\n\r\nWARC/1.1\r\n\xff" * 400_000
    v1_records = [
        make_version_block(1),
        make_arc_record(
            "http://later.test/", HTTP_HEADER + BINARY_PAYLOAD, date="20010203040506"
        ),
    ]
    v1_records += [
        make_arc_record("dns:a.test", b"192.0.2.7"),
        make_arc_record("ftp://a.test/a b", large_payload),
        make_arc_record("-", b"", date="00000000"),
    ]
    v2_records = [
        make_version_block(2),
        make_arc_record("http://earlier.test/", HTTP_HEADER + BINARY_PAYLOAD, 2),
    ]
    v2_records += [
        make_arc_record(f"http://small.test/{i}", HTTP_HEADER + BINARY_PAYLOAD[:999], 2)
        for i in range(2)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.arc").write_bytes(b"".join(v1_records))
    (tmp_path / "in/2.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))

    with support.settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        warc_df = convert_arc_to_warc(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_rows(
        warc_df.filter("record_type != 'warcinfo'").select(
            "url", "record_type", "date", "payload", "payload_digest"
        ),
        [
            (
                "http://earlier.test/",
                "response",
                "1996-11-04T14:21:03Z",
                BINARY_PAYLOAD,
                digest(BINARY_PAYLOAD),
            ),
            (
                "http://later.test/",
                "revisit",
                "2001-02-03T04:05:06Z",
                b"",
                digest(BINARY_PAYLOAD),
            ),
            (
                "http://small.test/0",
                "response",
                "1996-11-04T14:21:03Z",
                BINARY_PAYLOAD[:999],
                digest(BINARY_PAYLOAD[:999]),
            ),
            (
                "http://small.test/1",
                "response",
                "1996-11-04T14:21:03Z",
                BINARY_PAYLOAD[:999],
                digest(BINARY_PAYLOAD[:999]),
            ),
            (
                "dns:a.test",
                "response",
                "1996-11-04T14:21:03Z",
                b"192.0.2.7",
                digest(b"192.0.2.7"),
            ),
            (
                "ftp://a.test/a%20b",
                "resource",
                "1996-11-04T14:21:03Z",
                large_payload,
                digest(large_payload),
            ),
            ("about:blank", "resource", "1970-01-01T00:00:00Z", b"", digest(b"")),
        ],
    )
    warc_rows = warc_df.drop("payload").collect()
    rows_by_url = {row.url: row for row in warc_rows}
    original = rows_by_url["http://earlier.test/"]
    revisit = rows_by_url["http://later.test/"]
    assert (revisit.refers_to, revisit.refers_to_url, revisit.http_head) == (
        original.record_id,
        original.url,
        HTTP_HEADER,
    )
    assert (
        revisit.record_id
        == f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'file:{tmp_path}/in/1.arc#{len(v1_records[0])}').urn}>"
    )
    assert len({row.record_id for row in warc_rows}) == 9 and not any(
        row.problem for row in warc_rows
    )
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    )
    assert (
        b"Content-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(HTTP_HEADER + BINARY_PAYLOAD), HTTP_HEADER + BINARY_PAYLOAD)
        in warc_bytes
    )


def test_each_record_is_written_as_separate_gzip_member(spark, tmp_path):
    payloads = [b"", BINARY_PAYLOAD, b"x" * 2**24, b"\0"]
    (tmp_path / "old.arc").write_bytes(
        b"".join(
            make_arc_record("http://a.test/", HTTP_HEADER + payload)
            for payload in payloads
        )
    )
    warc_df = convert_arc_to_warc(spark, f"{tmp_path}/old.arc", f"{tmp_path}/out")
    assert_rows(
        warc_df.select("payload_digest", "problem"),
        [(digest(payload), None) for payload in payloads],
    )

    (warc_path,) = tmp_path.glob("out/*.warc.gz")
    remaining, member_digests = warc_path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        member_digests.append(
            [
                digest(record["payload"])
                for record in parse_warc(io.BytesIO(decompressor.decompress(remaining)))
            ]
        )
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert sorted(filter(None, member_digests)) == sorted(
        [digest(payload)] for payload in payloads
    )


def test_handles_truncated_files_duplicate_rows_and_ties(spark, tmp_path):
    members = [
        gzip.compress(
            make_arc_record(f"http://{i}.test/", HTTP_HEADER + BINARY_PAYLOAD),
            compresslevel=0,
        )
        for i in range(3)
    ]
    (tmp_path / "cut.arc.gz").write_bytes(b"".join(members)[:-20])
    arc_df = read_arc(spark, str(tmp_path))
    assert_rows(
        arc_df.select("problem"),
        [(None,), (None,), (TRUNCATED,), ("damaged compression",)],
    )
    warc_df = to_warc_records(with_conflicting_columns(arc_df.union(arc_df))).select(
        "record_type", "truncated"
    )
    assert_rows(
        warc_df,
        [("response", None), ("revisit", None), ("response", "unspecified")] * 2,
    )


def test_empty_archive_produces_no_records(spark, tmp_path):
    support.write_files(tmp_path, {"in/empty.arc": ""})
    assert not convert_arc_to_warc(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
