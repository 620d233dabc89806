"""Tests for WARC parsing and revisit record resolution. All records are synthetic."""

import gzip
import random

from pyspark.sql.functions import col, isnull, lit

from loadcube.llm.revisits import canonical_url, resolve_revisits
from loadcube.llm.warc import parse_archives, read_archives
from loadcube.workspace import stage
from tests.helpers import sort_expected_rows, rows, collect_in_order

URL = "http://example.com/a"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def record(kind, name, minute, status, headers="", body=b"", url=URL, extra=""):
    http_block = f"HTTP/1.1 {status} X\r\n{headers}\r\n".encode() + body
    warc_date = (
        "" if minute is None else f"2024-03-01T{minute // 60:02}:{minute % 60:02}:00Z"
    )
    warc_header = (
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nWARC-Date: {warc_date}\r\n"
        f"WARC-Target-URI: {url}\r\n{extra}Content-Type: application/http\r\n"
        f"Content-Length: {len(http_block)}\r\n\r\n"
    )
    return warc_header.encode() + http_block + b"\r\n\r\n"


def response(name, minute, headers="", status=200, **more):
    return record("response", name, minute, status, headers, name.encode(), **more)


def revisit(name, minute, headers="", extra="", **more):
    extra += f"WARC-Profile: {REVISIT_PROFILE}\r\n"
    return record("revisit", name, minute, 304, headers, extra=extra, **more)


def parse_and_resolve_revisits(frame, *records):
    parsed_df = parse_archives(
        frame("content binary", *[(content,) for content in records])
    )
    conflicting_columns = dict.fromkeys(
        ["capture", "outcome", "latest", "_part"], lit("extra")
    )
    return resolve_revisits(stage(parsed_df.withColumns(conflicting_columns)))


def test_plain_and_gzipped_archives_round_trip(spark, tmp_path):
    bodies = [b"", b"\xff\r\n\r\nWARC/1.1\r\n", bytes(range(256)) * 20_000]
    headers = "Vary: a\r\nVARY: b,\r\n\tc\r\n"
    records = [
        record("response", n, n, 200, headers, body) for n, body in enumerate(bodies)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    records_df = read_archives(spark, str(tmp_path))
    expected = [
        (f"2024-03-01 00:0{n}", 200, "a, b, c", body) for n, body in enumerate(bodies)
    ]
    actual = rows(
        records_df, "warc_date", "http_status", "http_headers.vary", "payload"
    )
    assert actual == sort_expected_rows(2 * expected)


def test_corrupt_archive_yields_preceding_records_and_error_row(frame):
    valid_record = response("r", 1)
    corrupt_archives = [
        valid_record + valid_record[:-9],
        valid_record + b"noise",
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30],
    ]
    parsed_df = parse_archives(
        frame(
            "content binary",
            (None,),
            (b"",),
            *[(content,) for content in corrupt_archives],
        )
    )
    assert (
        rows(parsed_df, "record_id", isnull("error"))
        == [(None, False)] * 3 + [("r", True)] * 3
    )


def test_canonicalizes_urls(frame):
    expected_by_url = {
        "HTTP://Example.COM:80": "http://example.com/",
        "https://user@example.com:443/A?b=2&utm_source=x&a=1#top": "https://example.com/A?a=1&b=2",
        "https://example.com:80/?utm_medium=x": "https://example.com:80/",
        "dns:example.com": "dns:example.com",
        " ": None,
        None: None,
    }
    urls_df = frame("url string", *[(url,) for url in expected_by_url])
    assert (
        dict(collect_in_order(urls_df, "url", canonical_url(col("url"))))
        == expected_by_url
    )


def test_revisit_resolves_to_latest_prior_full_response(frame):
    result = parse_and_resolve_revisits(
        frame,
        revisit("early", 1),
        response("first", 1),
        response("first", 1),
        revisit("twice", 2, url="HTTP://example.com/a#x"),
        revisit("twice", 2),
        response("tie-a", 3),
        response("tie-b", 3),
        response("partial", 4, status=206),
        response("elsewhere", 4, url=f"{URL}b"),
        response("undated", None),
        response("nowhere", 1, url=""),
        revisit("late", 5),
        revisit("no date", None),
        revisit("no url", 5, url=""),
    )
    assert rows(result, "record_id", "outcome", "payload") == [
        ("early", "no_original", None),
        ("late", "resolved", b"tie-b"),
        ("no date", "no_original", None),
        ("no url", "no_original", None),
        *[("twice", "resolved", b"first")] * 2,
    ]


def test_validates_etag_last_modified_and_payload_digest(frame):
    result = parse_and_resolve_revisits(
        frame,
        response(
            "r",
            1,
            'ETag: "1"\r\nLast-Modified: Mon\r\n',
            extra="WARC-Payload-Digest: a\r\n",
        ),
        revisit("weak tag", 2, 'ETag: W/"1"\r\nLast-Modified: Tue\r\n'),
        revisit("other tag", 2, 'ETag: "2"\r\nLast-Modified: Mon\r\n'),
        revisit("same date", 2, "Last-Modified: Mon\r\n"),
        revisit("other date", 2, "Last-Modified: Tue\r\n"),
        revisit("other digest", 2, 'ETag: "1"\r\n', extra="WARC-Payload-Digest: b\r\n"),
        revisit("silent", 2),
    )
    assert dict(rows(result, "record_id", "outcome")) == {
        **dict.fromkeys(["weak tag", "same date"], "resolved"),
        **dict.fromkeys(["other tag", "other date", "other digest"], "mismatch"),
        "silent": "unverified",
    }


def test_only_permitted_headers_are_merged(frame):
    original_headers = (
        "Content-Length: 1\r\nCache-Control: old\r\nServer: s\r\nX-Hop: old\r\n"
    )
    revisit_headers = "Content-Length: 0\r\nCache-Control: new\r\nAge: 3\r\nConnection: X-Hop\r\nX-Hop: n\r\n"
    result = parse_and_resolve_revisits(
        frame, response("r", 1, original_headers), revisit("v", 2, revisit_headers)
    )
    preserved_headers = {"content-length": "1", "server": "s", "x-hop": "old"}
    assert result.first().http_headers == {
        **preserved_headers,
        "cache-control": "new",
        "age": "3",
    }


def test_skewed_url_resolves_across_partitions(frame, without_broadcasts):
    rng = random.Random(0)
    events = [
        (
            f"n{minute}",
            minute,
            rng.choice([URL, URL, URL, f"{URL}b"]),
            rng.random() < 0.01,
        )
        for minute in range(1200)
    ]
    records = []
    latest_response_by_url = {}
    expected = []
    for record_id, minute, url, is_full_response in events:
        records.append(
            (response if is_full_response else revisit)(record_id, minute, url=url)
        )
        if is_full_response:
            latest_response_by_url[url] = record_id
        else:
            expected.append((record_id, latest_response_by_url.get(url)))
    assert rows(
        parse_and_resolve_revisits(frame, *records), "record_id", "original_id"
    ) == sort_expected_rows(expected)
    assert rows(parse_and_resolve_revisits(frame)) == []
