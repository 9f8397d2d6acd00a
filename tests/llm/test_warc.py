"""Tests for WARC writing and indexing. All pages and URLs are synthetic."""

import gzip
import re
from base64 import b32encode
from collections import Counter
from datetime import datetime, timedelta
from hashlib import sha1

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seatloom.llm import queries
from seatloom.llm.loser_tree import merge_runs
from seatloom.llm.warc import fetch_payloads, write_warc
from seatloom.llm.warc_index import (
    add_capture_numbers,
    extend_index,
    index_warc,
    resolve_revisits,
    url_key,
)
from seatloom.session import create_small_dataframe
from tests.llm.made_up import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, collect_tuples

BASE_FETCH_TIME = datetime(2024, 3, 10, 2, 30)
HOT_URL = "https://www.example.org/"
PAGES = [
    (
        i,
        HOT_URL if i % 3 == 0 else f"http://h{i % 7}.example.com/{i % 11}",
        html,
        BASE_FETCH_TIME + timedelta(seconds=i * 7 % 50),
    )
    for i in range(240)
    for html in ["<p>Not found</p>" if i % 3 == 1 else generate_text(i % 100, 30)]
] + [
    (300, None, None, None),
    (301, "", "", BASE_FETCH_TIME),
    (
        302,
        "http://example.com/a b\r\nWARC-Type: forged/é",
        "\r\n\r\nWARC/1.1\r\n\r\n漢🙂\0\r\n\r\n",
        BASE_FETCH_TIME,
    ),
    (None, HOT_URL, "<p>Not found</p>", BASE_FETCH_TIME),
    (None, HOT_URL, "without an id", BASE_FETCH_TIME),
    *[(303, HOT_URL, "twice", BASE_FETCH_TIME)] * 2,
    (-(2**63), HOT_URL, "twice", BASE_FETCH_TIME),
    (304, HOT_URL, generate_text(1, 400_000), BASE_FETCH_TIME),
]
RESULT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark,
            rows,
            "page_id long, url string, html string, fetched_at timestamp_ntz",
        )
    )


def expected_warc_records(rows, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html, *_ in rows]
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(row for row in payloads if row[0] is not None)
    }
    for page_id, payload in payloads:
        original_id = (
            max_id_by_payload.get(payload)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), b32encode(
            sha1(payload).digest()
        ).decode(), *type_and_reference


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archives")
    write_warc(create_pages_df(spark, PAGES), str(archive_dir), bytes_per_archive=6_000)
    return archive_dir


@pytest.fixture(scope="module")
def index(spark, archives):
    return index_warc(spark, str(archives), captures_per_run=9, captures_per_range=25)


@given(st.lists(st.lists(st.sampled_from([0, 0.0, 1, 1.0, 2, 3, 4.0]))))
def test_loser_tree_merge_is_stable_for_any_number_of_runs(runs):
    runs = [sorted(run) for run in runs]
    assert repr(list(merge_runs(runs))) == repr(
        sorted(item for run in runs for item in run)
    )


def test_url_key_canonicalizes_urls():
    equivalent_urls = [
        "https://WWW.Example.org:443/A?y=2&x=1#top",
        "http://user@example.org./A?x=1&y=2",
    ]
    assert set(map(url_key, equivalent_urls)) == {"org,example)/A?x=1&y=2"}
    assert [url_key(url) for url in ("http://m.example.org:81", "about:blank", "")] == [
        "org,example,m:81)/",
        "about:blank",
        "",
    ]


def test_archives_are_plain_gzip_with_one_well_formed_record_per_page(archives):
    files = list(archives.glob("*.warc.gz"))
    type_counts = Counter()
    for file in files:
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n") and header.isascii()
            length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
            assert remaining[length : length + 4] == b"\r\n\r\n"
            type_counts.update(
                record_type.decode()
                for record_type in re.findall(rb"\nWARC-Type: (\w+)", header)
            )
            remaining = remaining[length + 4 :]
    assert len(files) > 8 and type_counts == Counter(
        row[3] for row in expected_warc_records(PAGES)
    )


def test_revisits_resolve_and_payloads_round_trip(index):
    captures_df = resolve_revisits(index)
    assert_rows_equal(captures_df.select(RESULT_COLUMNS), expected_warc_records(PAGES))
    expected = [(page_id, (html or "").encode()) for page_id, _, html, _ in PAGES]
    assert_rows_equal(
        fetch_payloads(captures_df).select("page_id", "payload"), expected
    )


def test_merged_index_is_globally_sorted_and_numbers_captures_per_url(index):
    columns = (
        "position",
        "url_key",
        "timestamp",
        "file",
        "offset",
        "capture_no",
        "n_captures",
    )
    rows = sorted(collect_tuples(add_capture_numbers(index).select(*columns)))
    assert [row[0] for row in rows] == list(range(len(PAGES)))
    assert [row[1:5] for row in rows] == sorted(row[1:5] for row in rows)
    times = sorted(
        f"{time:%Y%m%d%H%M%S%f}" for _, url, _, time in PAGES if url == HOT_URL
    )
    history = [(row[2], *row[5:]) for row in rows if row[1] == url_key(HOT_URL)]
    assert history == [
        (time, capture_no, len(times)) for capture_no, time in enumerate(times, 1)
    ]


def test_incremental_indexing_skips_already_indexed_archives(
    spark, tmp_path, no_broadcast
):
    write_warc(create_pages_df(spark, PAGES[:150]), str(tmp_path / "first"))
    initial_df = index_warc(spark, str(tmp_path))
    write_warc(create_pages_df(spark, PAGES[100:-1]), str(tmp_path / "second"))
    expected = collect_tuples(index_warc(spark, str(tmp_path)))
    for file in tmp_path.glob("first/*.warc.gz"):
        file.write_text("damaged for the test")
    extended_df = extend_index(
        initial_df.orderBy("record_id").selectExpr("*", "1 AS sort_key"),
        str(tmp_path),
        9,
        25,
    )
    assert len(expected) == len(PAGES) + 49
    assert_rows_equal(extended_df, expected)
    assert_rows_equal(extend_index(extended_df, str(tmp_path)), expected)


def test_extending_empty_index_adds_all_archives(archives, index):
    assert_rows_equal(
        extend_index(index.filter("false"), str(archives)), collect_tuples(index)
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path, no_broadcast):
    write_warc(
        create_pages_df(spark, PAGES).drop("fetched_at"),
        str(tmp_path),
        min_revisit_bytes=16,
    )
    assert_rows_equal(
        resolve_revisits(index_warc(spark, str(tmp_path))).select(RESULT_COLUMNS),
        expected_warc_records(PAGES, 16),
    )


def test_rejects_truncated_archive_and_non_empty_output_directory(
    spark, archives, tmp_path
):
    (tmp_path / "cut.warc.gz").write_bytes(
        next(archives.glob("*.warc.gz")).read_bytes()[:-3]
    )
    with pytest.raises(Exception, match="cut.warc.gz: Bad WARC record"):
        index_warc(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_warc(create_pages_df(spark, PAGES), str(tmp_path))


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_warc(create_pages_df(spark, []), str(tmp_path))
    assert resolve_revisits(index_warc(spark, str(tmp_path))).isEmpty()


def test_query_returns_every_page(spark, delivered):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{delivered(0.01)}/pages.parquet").to_pylist()
    ]
    assert_rows_equal(
        queries.archived_pages(spark, delivered(0.01)).select(RESULT_COLUMNS),
        expected_warc_records(rows),
    )
