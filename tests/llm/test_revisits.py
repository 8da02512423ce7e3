"""Tests for WARC record parsing and resolving revisits to their responses. All captures are synthetic."""

import gzip
import random
from collections import Counter
from datetime import datetime
from urllib.parse import quote

from eventlens.llm.revisits import canonical_url, resolve_revisits
from eventlens.llm.warc import parse_warc, read_warc
from tests.llm.corpus import collect_row_counts, with_conflicting_columns


def record(name, kind, url, second, status, headers=(), payload=b"", extra=()):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + payload
        if status
        else payload
    )
    fields = [
        f"WARC-Type: {kind}",
        f"warc-record-id: {name}",
        f"Content-Length: {len(block)}",
        *extra,
    ]
    fields += [f"WARC-Target-URI: {url}"] if url else []
    fields += [f"WARC-Date: 2024-03-10T02:30:{second:02d}Z"]
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def full(name, url, second, *headers, **options):
    return record(name, "response", url, second, 200, headers, name.encode(), **options)


def revisit(name, url, second, *headers):
    return record(name, "revisit", url, second, 304, headers)


def parse_and_resolve_revisits(spark, records):
    archives_df = spark.createDataFrame(
        [(content,) for content in records], "content BINARY"
    )
    return resolve_revisits(
        with_conflicting_columns(parse_warc(with_conflicting_columns(archives_df)))
    )


def test_reads_records_from_plain_and_gzipped_files(spark, tmp_path):
    payloads = [full("inner", "http://x/", 1), bytes(range(256)) * 20_000, b""]
    headers = ["A: 1", " more", "B:"]
    records = [
        record(f"r{i}", "response", "http://a/", i, 200, headers, p)
        for i, p in enumerate(payloads)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    parsed_rows = read_warc(spark, str(tmp_path)).collect()
    assert all(
        row.headers == [("A", "1 more"), ("B", "")] and row.status == 200
        for row in parsed_rows
    )
    assert Counter(
        (row.record_id, row.captured_at, row.payload) for row in parsed_rows
    ) == {
        (f"r{i}", datetime(2024, 3, 10, 2, 30, i), payload): 2
        for i, payload in enumerate(payloads)
    }


def test_corrupt_archive_yields_preceding_records_and_error_row(spark):
    valid_record = full("good", "http://a/", 1)
    # Deliberately corrupted archives.
    contents = [
        None,
        b"",
        valid_record + valid_record[:-8],
        valid_record + b"junk",
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30],
    ]
    parsed_df = parse_warc(
        spark.createDataFrame([(content,) for content in contents], "content BINARY")
    )
    assert collect_row_counts(parsed_df.selectExpr("record_id", "error IS NULL")) == {
        ("good", True): 3,
        (None, False): 3,
    }


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://User@Example.COM:80?b=2&utm_source=x&a=1#top": "http://example.com/?a=1&b=2",
        " <https://example.com:443/Path?gclid=7> ": "https://example.com/Path",
        "https://example.com:80/a/?": "https://example.com:80/a/",
        "http://a/%7euser/%41%2f%c3%a9?%71=%2b+&utm%5Fterm=x": "http://a/~user/A%2F%C3%A9?q=%2B+",
        "http://a/100%/%zz%2541%4": "http://a/100%/%zz%2541%4",
        "http://a/b/./c/../%2E%2e/d//e.": "http://a/d//e.",
        "http://a/../../b/c/..?to=/../x": "http://a/b/?to=/../x",
        "\thttp://a/.\r\n": "http://a/",
        " \t\n": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url STRING")
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == expected


def test_percent_encoding_matches_standard_library(spark):
    expected = {
        f"http://a/x%{byte:02x}": f"http://a/x{quote(bytes([byte]), safe='')}"
        for byte in range(256)
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url STRING")
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == expected


def test_revisit_resolution_outcomes(spark):
    last_modified = "Last-Modified: Fri, 01 Mar 2024"
    profile = "WARC-Profile: http://x/revisit/server-not-modified"
    records = [
        *[full("v1", "http://a/", 10, 'ETag: "1"', last_modified)] * 2,
        full("cut", "http://a/", 11, 'ETag: "1"', extra=["WARC-Truncated: length"]),
        record("gone", "response", "http://a/", 12, 404),
        full("v2", "http://a/", 20, 'ETag: "2"'),
        full("nowhere", None, 1),
        full("never", "http://a/", 99),
        revisit("too_early", "http://a/", 10, 'ETag: "1"'),
        *[revisit("weak", "http://A:80#x", 15, 'etag: W/"1"')] * 2,
        revisit("by_date", "http://a/", 20, last_modified),
        revisit("roundabout", "http://a/b/%2e%2e", 17, 'ETag: "1"'),
        revisit("tag_decides", "http://a/", 16, 'ETag: "9"', last_modified),
        revisit("stale", "http://a/", 21, 'ETag: "1"'),
        revisit("other_kind", "http://a/", 22, last_modified),
        record("bare", "revisit", "http://a/", 23, None, extra=[profile]),
        record("same_digest", "revisit", "http://a/", 24, 200),
        revisit("no_url", None, 30),
        revisit("no_time", "http://a/", 99),
    ]
    assert collect_row_counts(
        parse_and_resolve_revisits(spark, records),
        "record_id",
        "outcome",
        "response_id",
        "payload",
    ) == {
        ("too_early", "no_earlier_response", None, None): 1,
        ("weak", "resolved", "v1", b"v1"): 2,
        ("by_date", "resolved", "v1", b"v1"): 1,
        ("roundabout", "resolved", "v1", b"v1"): 1,
        ("tag_decides", "validator_mismatch", "v1", None): 1,
        ("stale", "validator_mismatch", "v2", None): 1,
        ("other_kind", "unverifiable", "v2", None): 1,
        ("bare", "resolved", "v2", b"v2"): 1,
        ("no_url", "no_earlier_response", None, None): 1,
        ("no_time", "no_earlier_response", None, None): 1,
    }


def test_only_permitted_headers_are_merged(spark):
    response_headers = [
        "Date: old",
        "Content-Length: 2",
        "Link: a",
        "Link: b",
        "Server: s",
        "X-Hop: old",
    ]
    revisit_headers = [
        "DATE: new",
        "Content-Length: 0",
        "Link: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 5",
    ]
    (row,) = parse_and_resolve_revisits(
        spark,
        [
            full("v1", "http://a/", 1, *response_headers),
            revisit("r", "http://a/", 2, *revisit_headers),
        ],
    ).collect()
    expected = [
        "Content-Length: 2",
        "Server: s",
        "X-Hop: old",
        "DATE: new",
        "Link: c",
        "Age: 5",
    ]
    assert [f"{name}: {value}" for name, value in row.headers] == expected


def test_skewed_url_resolution_matches_brute_force(spark):
    rng = random.Random(0)
    urls = [f"http://{host}/" for host in rng.choices("aaaaabcd", k=600)]
    captures = [
        (url, rng.randrange(60), f"c{i}", rng.random() < 0.1)
        for i, url in enumerate(urls)
    ]
    records = [
        (full if is_response else revisit)(name, url, second)
        for url, second, name, is_response in captures
    ]
    expected = Counter()
    for url, second, name, is_response in captures:
        earlier_responses = [
            capture
            for capture in captures
            if capture[3] and capture[0] == url and capture[1] < second
        ]
        expected[
            name, max(earlier_responses)[2].encode() if earlier_responses else None
        ] += not is_response
    assert (
        collect_row_counts(
            parse_and_resolve_revisits(spark, records), "record_id", "payload"
        )
        == +expected
    )


def test_empty_input_returns_no_rows(spark):
    assert parse_and_resolve_revisits(spark, []).isEmpty()
