import gzip
import hashlib
import random
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import (
    deterministic_settings,
    run_corpus_sql,
    with_conflicting_columns,
)
from vanewatch.llm import loser_tree
from vanewatch.llm.capture_index import build_capture_index
from vanewatch.llm.queries import ARCHIVED_RECORDS_SQL, archived_captures
from vanewatch.llm.warc import ArchiveConfig, read_archives, write_archives
from vanewatch.llm.warc_format import (
    read_records,
    serialize_record,
    encode_target_uri,
    to_surt_key,
)

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic pages, including a URL and a payload that attempt WARC header injection.
LARGE, SMALL = "é" * 500, "x" * 999
EDGE_CASE_PAGES = [
    (1, "http://example.org/a", LARGE),
    (9, "http://example.org/b", LARGE),
    (9, "http://example.org/b", LARGE),
    (None, None, LARGE),
    (2, "http://example.org/c", SMALL),
    (0, "http://example.org/c", SMALL),
    (-4, "", None),
    (
        5,
        "http://example.org/ü \r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00",
    ),
    (6, "http://example.org/long", random.Random(0).randbytes(400_000).hex()),
]


@deterministic_settings
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_loser_tree_merge_matches_stable_sort(runs):
    assert list(loser_tree.merge_sorted_runs(runs)) == sorted(
        (key, run_index) for run_index, run in enumerate(runs) for key in run
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://user@WWW.Example.org:443/A/?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://m.example.org:8080", "org,example,m:8080)/"),
        ("example.org/a b", "org,example)/a%20b"),
        (None, "about:blank)/"),
    ],
)
def test_converts_url_to_surt_key(url, key):
    assert to_surt_key(encode_target_uri(url)) == key


@deterministic_settings
@given(st.text())
def test_surt_key_is_printable_ascii_without_spaces(url):
    assert re.fullmatch("[!-~]+", to_surt_key(encode_target_uri(url)))


def test_archived_captures_matches_reference_sql(spark, sample_dir):
    columns, expected = run_corpus_sql(ARCHIVED_RECORDS_SQL, sample_dir)
    assert_same_rows(
        rows_of(archived_captures(spark, sample_dir).select(columns)), expected
    )


def test_pages_round_trip_with_large_duplicates_as_revisits(spark, place, either_plan):
    write_archives(
        with_conflicting_columns(spark.createDataFrame(EDGE_CASE_PAGES, PAGES_SCHEMA)),
        place("warc"),
    )
    expected = Counter()
    for page_id, url, html in EDGE_CASE_PAGES:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 9, None)
            if html == LARGE and page_id != 9
            else ("response", None, payload)
        )
        expected[
            page_id,
            encode_target_uri(url),
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *record_fields,
        ] += 1
    columns = (
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert (
        Counter(rows_of(read_archives(spark, place("warc")).select(*columns)))
        == expected
    )

    records = {}
    for row in build_capture_index(spark, place("warc")).collect():
        records[row.page_id] = gzip.decompress(
            Path(place("warc"), row.file).read_bytes()[row.offset :][: row.length]
        )
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records.values()
    )
    assert re.findall(rb"WARC-Refers-To: (\S+)", records[1]) == re.findall(
        rb"WARC-Record-ID: (\S+)", records[9]
    )


def test_capture_numbering_is_continuous_across_runs_and_ranges(spark, place):
    rng = random.Random(8)
    start = datetime(2024, 1, 1, tzinfo=UTC)
    paths = [
        "hot" if i % 3 == 0 else "hp"[i % 2] + "o" * rng.randrange(30)
        for i in range(900)
    ]
    pages = [
        (
            page_id,
            f"http://example.org/{path}",
            "",
            start + timedelta(days=rng.randrange(40)),
        )
        for page_id, path in enumerate(paths, start=-9)
    ]
    pages_df = spark.createDataFrame(pages, f"{PAGES_SCHEMA}, fetched timestamp")
    assert (
        write_archives(
            pages_df,
            place("warc"),
            ArchiveConfig(file_bytes=20_000),
            fetched_at="fetched",
        ).count()
        > 8
    )

    expected, capture_counts = [], Counter()
    for url, fetched_at, page_id in sorted(
        (url, fetched_at, page_id) for page_id, url, _, fetched_at in pages
    ):
        capture_counts[url] += 1
        expected.append(
            (
                len(expected) + 1,
                capture_counts[url],
                page_id,
                f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}",
            )
        )
    index_df = build_capture_index(spark, place("warc"), run_rows=25, range_rows=70)
    assert (
        sorted(rows_of(index_df.select("position", "capture_no", "page_id", "date")))
        == expected
    )


def test_detects_truncated_file():
    # Simulate truncation by dropping the last three bytes.
    with pytest.raises(ValueError, match="cut off"):
        list(
            read_records(
                serialize_record({"WARC-Type": "response"}, b"some block", level=1)[:-3]
            )
        )


def test_empty_input_produces_no_records(spark, place):
    assert (
        write_archives(spark.createDataFrame([], PAGES_SCHEMA), place("warc")).count()
        == 0
    )
    assert (
        read_archives(spark, place("warc")).count()
        == build_capture_index(spark, place("warc")).count()
        == 0
    )
