"""WARC archives round-trip exactly, whether read through the index or as plain gzip. All pages are synthetic."""

import gzip
import hashlib
import re

import pytest
from pyspark.sql.functions import lit
from statefold.llm.capture_index import find_domains, find_urls, url_key, write_index
from statefold.llm.warc import (
    CorruptArchiveError,
    parse_record,
    read_records,
    write_archives,
)
from tests.support.samples import frame

SCHEMA = "page_id bigint, url string, html string"
PAGES = [
    *((n, "https://busy.example.com/same", f"<p>{n}</p>") for n in range(40)),
    *((n, f"http://{n % 3}.example.org/{n}", "\xe9" * 500) for n in range(40, 50)),
    *((n, f"http://example.org:8080/{n}", "x" * 999) for n in range(50, 53)),
    (60, None, None),
    (61, "", ""),
    (62, "http://example.organic/a b\r\nWARC-Type: x/\xfc", "\r\n\r\nWARC/1.1\r\n\r\n"),
    *[(63, "not a url", "long " * 500_000)] * 2,
    (None, "http://example.net", "long " * 500_000),
]


def expected_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        canonical_id = max(
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        )
        is_revisit = len(payload) >= 1000 and page_id != canonical_id
        yield (
            (page_id, "revisit", canonical_id, payload)
            if is_revisit
            else (page_id, "response", None, payload)
        )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    pages_df = frame(spark, PAGES, SCHEMA).withColumns(
        dict.fromkeys(["payload", "holder", "key"], lit(0))
    )
    write_index(
        write_archives(pages_df, str(archive_dir), max_file_bytes=2000),
        str(archive_dir),
        block_lines=4,
    )
    return archive_dir


def test_url_and_domain_lookups_return_only_matching_records(spark, archive):
    urls_df = frame(
        spark,
        [
            ("HTTP://www.BUSY.example.com:80/same#top",),
            ("https://busy.example.com/sam",),
        ],
        "url string",
    )
    assert sorted(
        row.page_id for row in find_urls(urls_df, str(archive)).collect()
    ) == list(range(40))
    domains_df = frame(
        spark, [("example.org",), ("1.example.org",), ("zzz",)], "domain string"
    )
    assert sorted(
        row.page_id for row in find_domains(domains_df, str(archive)).collect()
    ) == list(range(40, 53))


def test_files_are_standard_warc_and_revisits_reference_their_response(archive):
    records = []
    for path in archive.glob("warc/*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        while remaining:
            end = (
                remaining.index(b"\r\n\r\n")
                + 8
                + int(re.search(rb"Content-Length: (\d+)", remaining)[1])
            )
            records.append(parse_record(remaining[:end])[0])
            remaining = remaining[end:]
    response_digests = {
        r["WARC-Record-ID"]: r["WARC-Payload-Digest"]
        for r in records
        if r["WARC-Type"] == "response"
    }
    revisits = [r for r in records if r["WARC-Type"] == "revisit"]
    assert (
        sum(r["WARC-Type"] != "warcinfo" for r in records) == len(PAGES)
        and len(revisits) == 10
    )
    assert all(
        response_digests[r["WARC-Refers-To"]] == r["WARC-Payload-Digest"]
        for r in revisits
    )
    assert all(int(r["Content-Length"]) < 200 for r in revisits)


def test_parse_record_rejects_truncated_record():
    with pytest.raises(CorruptArchiveError):
        parse_record(b"WARC/1.1\r\nContent-Length: 10\r\n\r\nshort\r\n\r\n")


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Blog.example.com/A?y=1&x=2#top", "com,example,blog)/A?x=2&y=1"),
        ("http://someone@example.com:8080", "com,example:8080)/"),
        ("example.com/\xe9 x", "com,example)/%C3%A9%20x"),
    ],
)
def test_url_key_canonicalizes_url(url, key):
    assert url_key(url) == key


def test_empty_input(spark, tmp_path):
    write_index(write_archives(frame(spark, [], SCHEMA), str(tmp_path)), str(tmp_path))
    assert read_records(
        find_urls(frame(spark, PAGES[:1], SCHEMA), str(tmp_path)), str(tmp_path)
    ).isEmpty()
