"""Test exact round trips through WARC files and the content-addressed archive. Pages and records are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from carrel.llm import queries, sql
from carrel.llm.warc import parse_records, read_warc, write_warc
from carrel.llm.web_archive import archive_pages, archive_records, list_captures
from tests.llm.corpora import PAGES, with_clashing_columns
from tests.support import (
    assert_matches_sql,
    create_df,
    collect_sorted_rows,
    write_tables,
)


def record(record_type, block, content_type="application/http; msgtype=response"):
    header = f"WARC/1.0\r\nwarc-type:  {record_type}\r\nCONTENT-TYPE: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def read_gzip_members(directory):
    for path in sorted(directory.glob("*.warc.gz")):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def pages(spark, rows):
    return with_clashing_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


def test_warc_captures_matches_reference_sql(spark, sample_dir, empty_corpus, tmp_path):
    htmls = [
        None,
        "",
        "é🎲",
        "é🎲",
        "WARC/1.1\r\n\r\n\0",
        "long " * 500_000,
        "long " * 500_000,
    ]
    rows = [
        {"page_id": 9 - n, "url": "http://a/b c" if n else None, "html": html}
        for n, html in enumerate(htmls)
    ]
    for data_dir in (sample_dir, write_tables(tmp_path, {PAGES: rows}), empty_corpus):
        assert_matches_sql(
            queries.warc_captures(spark, data_dir), data_dir, sql.PAGE_CAPTURES
        )


def test_writes_each_record_as_standard_gzip_member(spark, tmp_path, location):
    rows = [(1, "http://a/\r\nPage-ID: 5", "é"), (2, "http://b/", "é")]
    captured_at = datetime(2025, 3, 3, 12, tzinfo=UTC)
    write_warc(
        archive_pages(pages(spark, rows), location, captured_at=captured_at).records(),
        str(tmp_path / "out"),
    )
    response, revisit = (
        member.decode().split("\r\n\r\n")
        for member in sorted(read_gzip_members(tmp_path / "out"))
    )
    response_headers, revisit_headers = (
        dict(line.split(": ") for line in parts[0].splitlines()[1:])
        for parts in (response, revisit)
    )

    assert (response[2:], revisit[2:]) == (["é", ""], ["", ""])
    assert (
        int(response_headers["Content-Length"])
        == len(response[1]) + 4 + 2
        == int(revisit_headers["Content-Length"]) + 2
    )
    assert (
        response_headers["WARC-Payload-Digest"]
        == "sha1:" + base64.b32encode(hashlib.sha1("é".encode()).digest()).decode()
    )
    assert (response_headers["WARC-Date"], response_headers["WARC-Target-URI"]) == (
        "2025-03-03T12:00:00Z",
        "http://a/%0D%0APage-ID:%205",
    )
    assert (revisit_headers["WARC-Type"], revisit_headers["WARC-Refers-To"]) == (
        "revisit",
        response_headers["WARC-Record-ID"],
    )


def test_external_records_round_trip_exactly_and_payloads_are_deduplicated(
    spark, tmp_path, location
):
    payload = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"
    records = [
        record("response", b"HTTP/1.1 200 OK\r\nX: %d\r\n\r\n" % n + payload)
        for n in range(3)
    ]
    records += [
        record("warcinfo", b"a\r\n\r\nb", "text/plain"),
        record("resource", b"x" * 2**24, "text/plain"),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:]))
    )

    archive = archive_records(read_warc(spark, str(tmp_path / "in")), location)
    write_warc(archive.records(), str(tmp_path / "out"))

    assert archive.payloads.count() == 3
    assert sorted(filter(None, read_gzip_members(tmp_path / "out"))) == sorted(records)


def test_large_partition_is_split_into_files_at_record_boundaries(spark, tmp_path):
    records = [
        record("resource", b"%03d" % n * 20_000, "text/plain") for n in range(120)
    ]
    parsed_records = list(parse_records(io.BytesIO(b"".join(records))))
    single_partition_df = create_df(
        spark, "header binary, payload binary", parsed_records
    ).coalesce(1)

    write_warc(single_partition_df, str(tmp_path / "out"), packs_per_file=2)

    contents = [
        gzip.decompress(path.read_bytes())
        for path in sorted((tmp_path / "out").glob("*.warc.gz"))
    ]
    assert b"".join(contents) == b"".join(records)
    assert len(contents) > 3 and max(map(len, contents)) <= 2 * (
        2**20 + len(records[0])
    )
    assert (
        collect_sorted_rows(
            read_warc(spark, str(tmp_path / "out")), "header", "payload"
        )
        == parsed_records
    )


def test_handles_small_payloads_null_ids_duplicates_and_skew(
    spark, no_broadcast, location
):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        *((n, "u", "abc") for n in [None, 3, *range(3, 900)]),
    ]
    archive = archive_pages(pages(spark, rows), location, min_revisit_bytes=3)
    responses = [
        (1, 2, "response", None),
        (2, 2, "response", None),
        (3, 3, "response", None),
    ]
    assert collect_sorted_rows(
        list_captures(archive.records()),
        "page_id",
        "payload_bytes",
        "record_type",
        "refers_to",
    ) == (
        [
            (None, 3, "revisit", 3),
            *responses,
            *((n, 3, "revisit", 3) for n in range(3, 900)),
        ]
    )
    assert archive.payloads.count() == 2


def test_missing_or_corrupt_payload_raises(spark, location):
    archive = archive_pages(pages(spark, [(1, "u", "sound")]), location)
    # Deliberately corrupt the payload, then remove it.
    for payloads_df in (
        archive.payloads.withColumn("payload", F.lit(b"altered")),
        archive.payloads.limit(0),
    ):
        archive.payloads = payloads_df
        with pytest.raises(PySparkException, match="no sound payload"):
            archive.records().collect()


@pytest.mark.parametrize(
    "content", [b"<html>", record("resource", b"payload")[:-7], b"WARC/1.0\r\n\r\n"]
)
def test_malformed_file_raises(content):
    with pytest.raises(ValueError, match="record"):
        list(parse_records(io.BytesIO(content)))
