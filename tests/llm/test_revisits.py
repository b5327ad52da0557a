"""Tests for WARC parsing, URL canonicalization and revisit resolution. All archives and URLs are synthetic."""

import gzip
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from stardelta.llm.crawl.as_of import as_of_join
from stardelta.llm.crawl.revisits import resolve_revisits
from stardelta.llm.crawl.urls import with_canonical_url
from stardelta.llm.crawl.warc import (
    RECORD_SCHEMA,
    parse_archives,
    read_crawl,
    read_warc,
)
from tests.llm.corpora import add_clashing_columns
from tests.support.compare import assert_same_rows, rows_of

REVISIT_PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def build_warc_record(
    record_id: str,
    record_type: str,
    url_path: str,
    day: int,
    block: bytes,
    *fields: str,
) -> bytes:
    base_fields = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: <http://example.org/{url_path}>",
    ]
    header_lines = [
        "WARC/1.1",
        *base_fields,
        f"WARC-Date: 2024-01-{day:02d}T00:00:00Z",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def build_http_response(
    status: int, headers: tuple[str, ...], body: bytes = b""
) -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + body


def build_response_record(
    record_id: str,
    url_path: str,
    day: int,
    *headers: str,
    status: int = 200,
    fields: tuple = (),
) -> bytes:
    return build_warc_record(
        record_id,
        "response",
        url_path,
        day,
        build_http_response(status, headers, f"page of {record_id}".encode()),
        *fields,
    )


def build_revisit_record(
    record_id: str, url_path: str, day: int, *headers: str, fields: tuple = ()
) -> bytes:
    return build_warc_record(
        record_id,
        "revisit",
        url_path,
        day,
        build_http_response(304, headers),
        REVISIT_PROFILE_HEADER,
        *fields,
    )


def parse(spark: SparkSession, *files: bytes | None) -> DataFrame:
    return parse_archives(
        spark.createDataFrame([(file,) for file in files], "content binary")
    )


def test_read_warc_uses_content_length_and_isolates_corrupt_records(spark, tmp_path):
    payload = b"\xff\x00\r\n\r\nWARC/1.1\r\n" * 300_000
    headers = ("Vary: a,", "  b", "VARY: c", "Set-Cookie: x", "Set-Cookie: y")
    first_record = build_warc_record(
        "first", "response", "a", 1, build_http_response(200, headers, payload)
    )
    (tmp_path / "packed.warc.gz").write_bytes(
        gzip.compress(first_record)
        + gzip.compress(build_revisit_record("second", "a", 2))[:-30]
    )
    (tmp_path / "plain.warc").write_bytes(
        b"noise\nnoise\n"
        + build_revisit_record("third", "a", 99)
        + build_response_record("cut", "a", 3)[:-8]
    )
    records_df = read_warc(spark, str(tmp_path))
    assert rows_of(
        records_df.selectExpr(
            "record_id", "record_type", "status", "truncated", "isnull(fetched_at)"
        )
    ) == [
        ("cut", "response", 200, "unspecified", False),
        ("first", "response", 200, None, False),
        ("third", "revisit", 304, None, True),
        *[(None, "damaged", None, None, True)] * 2,
    ]
    intact_record = records_df.where("record_id = 'first'").first()
    assert intact_record.payload == payload and intact_record.headers == {
        "vary": "a, b, c",
        "set-cookie": "x\ny",
    }


def test_read_crawl_matches_read_warc_and_requires_gzip(spark, tmp_path):
    rng = Random(3)
    fragments = (
        b"\r\n",
        b"\r",
        b"\n",
        b"\r\n\r\n",
        b"\xff\x00",
        b"text",
        build_response_record("nested", "a", 1),
    )
    bodies = [b"".join(rng.choices(fragments, k=i % 12)) for i in range(9_000)] + [
        bytes(5 << 20)
    ]
    records = [
        build_warc_record(
            str(i), "response", "a", 1, build_http_response(200, (), body)
        )
        for i, body in enumerate(bodies)
    ]
    files = [
        records[::2],
        records[1::2],
        [
            b"noise\n",
            build_revisit_record("after", "a", 2),
            build_response_record("cut", "a", 3)[:-8],
        ],
        [b""],
    ]
    for file_index, members in enumerate(files):
        (tmp_path / f"{file_index}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, members))
        )
    actual, expected = (
        read(spark, str(tmp_path)).orderBy("record_id").collect()
        for read in (read_crawl, read_warc)
    )
    assert actual == expected and len(actual) == len(records) + 3

    (tmp_path / "plain.warc").write_bytes(records[0])
    with pytest.raises(PySparkException, match="plain.warc is no .gz"):
        read_crawl(spark, str(tmp_path)).count()


def test_equivalent_urls_are_canonicalized(spark):
    expected = {
        "HTTP://user@Example.ORG.:80": "http://example.org/",
        "https://example.org:443/A/./b/../c/..?utm_source=x#top": "https://example.org/A/",
        "https://www.example.org:80/../%7ea%2fb%zz%": "https://www.example.org:80/~a%2Fb%zz%",
        "http://[::1]:8080//a/?z=1&a=2&&a=1&gclid=7": "http://[::1]:8080//a/?a=2&a=1&z=1",
        "http://example.org?q="
        + "x" * 100_000: "http://example.org/?q="
        + "x" * 100_000,
        **dict.fromkeys(
            [
                None,
                "",
                "/relative",
                "dns:example.org",
                "http://",
                "http://example.org/a\nb",
            ]
        ),
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert_same_rows(with_canonical_url(urls_df), expected.items())


def test_revisits_resolve_to_latest_prior_full_response_when_validators_match(
    tight_spark,
):
    originals = [
        build_response_record("old", "a", 1, 'ETag: "1"'),
        *[
            build_response_record(
                "new", "a?utm_source=feed", 5, 'ETag: "2"', "Last-Modified: Friday"
            )
        ]
        * 2,
        build_response_record(
            "cut", "a", 6, 'ETag: "3"', fields=("WARC-Truncated: length",)
        ),
        build_response_record("error", "a", 7, status=500),
        build_response_record("weak", "b", 1, 'ETag: W/"1"'),
        build_response_record("tied-1", "c", 1),
        build_response_record("tied-2", "c", 1),
        build_warc_record(
            "other kind",
            "revisit",
            "a",
            9,
            b"",
            "WARC-Profile: identical-payload-digest",
        ),
    ]
    revisits = {
        ("same instant", "resolved", "old"): build_revisit_record(
            "same instant", "a#top", 5, 'ETag: "1"'
        ),
        ("weak tag", "resolved", "new"): build_revisit_record(
            "weak tag", "a", 9, 'ETag: W/"2"', "Last-Modified: Monday"
        ),
        ("date only", "resolved", "new"): build_revisit_record(
            "date only", "a", 9, "Last-Modified: Friday"
        ),
        ("as response", "resolved", "new"): build_response_record(
            "as response", "a", 9, 'ETag: "2"', status=304
        ),
        ("no block", "resolved", "tied-2"): build_warc_record(
            "no block", "revisit", "c", 2, b"", REVISIT_PROFILE_HEADER
        ),
        ("lost version", "mismatch", "new"): build_revisit_record(
            "lost version", "a", 9, 'ETag: "3"', "Last-Modified: Friday"
        ),
        ("other date", "mismatch", "new"): build_revisit_record(
            "other date", "a", 9, "Last-Modified: Monday"
        ),
        ("strong tag", "mismatch", "weak"): build_revisit_record(
            "strong tag", "b", 2, 'ETag: "1"'
        ),
        ("refers", "mismatch", "new"): build_revisit_record(
            "refers", "a", 9, fields=("WARC-Refers-To: old",)
        ),
        ("unrelated", "unverified", "weak"): build_revisit_record(
            "unrelated", "b", 2, "Last-Modified: Friday"
        ),
        ("too early", "no_original", None): build_revisit_record("too early", "b", 1),
        ("no date", "unplaced", None): build_revisit_record("no date", "a", 99),
    }
    records_df = parse(
        tight_spark, b"".join(originals), *[b"".join(revisits.values())] * 2, b"", None
    )
    resolved_df = resolve_revisits(add_clashing_columns(records_df)).select(
        "record_id", "outcome", "original_id", "payload"
    )
    expected = [
        (*row, f"page of {row[2]}".encode() if row[1] == "resolved" else None)
        for row in revisits
    ]
    assert_same_rows(resolved_df, expected * 2)


def test_only_permitted_headers_are_refreshed(spark):
    original = build_response_record(
        "page",
        "a",
        1,
        "Content-Length: 12",
        "Content-Type: text/html",
        "Age: 1",
        "Vary: a",
    )
    revisit_headers = (
        "Content-Length: 0",
        "Age: 2",
        "Expires: soon",
        "Vary: b",
        "Connection: close, Vary",
        "Set-Cookie: x",
    )
    headers = (
        resolve_revisits(
            parse(
                spark,
                original + build_revisit_record("again", "a", 2, *revisit_headers),
            )
        )
        .first()
        .headers
    )
    assert headers == {
        "content-length": "12",
        "content-type": "text/html",
        "age": "2",
        "expires": "soon",
        "vary": "a",
    }


def test_as_of_join_matches_across_range_partitions_of_a_hot_key(spark):
    session, rng = spark.newSession(), Random(19)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    events = [
        (rng.choice([1, *[2] * 8, 3]), rng.randrange(30), rng.random() < 0.01, 0, n)
        for n in range(900)
    ]
    candidates = sorted(event for event in events if event[2])
    expected = [
        (
            row_id,
            next(
                (
                    candidate[4]
                    for candidate in reversed(candidates)
                    if candidate[0] == key and candidate[1] < time
                ),
                None,
            ),
        )
        for key, time, is_candidate, _, row_id in events
        if not is_candidate
    ]
    timeline_df = session.createDataFrame(
        events, "key int, time int, is_answer boolean, precedence int, row long"
    )
    assert_same_rows(as_of_join(timeline_df), expected)


@pytest.mark.parametrize("rows", [[], [(None,) * 10]])
def test_input_without_revisits_returns_no_rows(spark, rows):
    assert resolve_revisits(spark.createDataFrame(rows, RECORD_SCHEMA)).collect() == []
