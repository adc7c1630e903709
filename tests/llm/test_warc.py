"""Tests for WARC round trips, deduplication and conformance to the WARC standard."""

import gzip
import hashlib
import re

import pyarrow as pa
import pytest

from linernotes.llm import warc, warc_format
from linernotes.sources import task_files
from tests.compare import assert_rows_equal
from tests.llm.corpus import prose, add_conflicting_columns

LARGE, SMALL = "é" * 500, "x" * 999
# Page 40 has a synthetic body and URL that mimic WARC headers to test injection handling.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    *[(n, f"https://example.org/{n}", LARGE) for n in range(20)],
    (19, "https://example.org/19", LARGE),
    (None, None, LARGE),
    *[(30 + n, "https://example.org/é", SMALL) for n in range(2)],
    (40, "https://example.org/a b\r\nWARC-Type: revisit", FAKE_WARC_HEADER),
    (41, "", None),
    (42, None, ""),
    (43, "https://example.org/long", prose(1, 400_000)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("web archives")
    pages = add_conflicting_columns(
        spark.createDataFrame(PAGES, "page_id long, url string, html string")
    )
    headers = warc.write_archives(
        pages.repartition(2), f"{base_dir}/crawl", archive_bytes=2000
    )
    warc.deduplicate_archives(headers, f"{base_dir}/once")
    return base_dir


def test_pages_round_trip(spark, folder):
    records = warc.read_archives(spark, f"{folder}/crawl", payloads=True)
    expected = [
        (page_id, "response", (html or "").encode()) for page_id, _, html in PAGES
    ]
    assert_rows_equal(records.select("page_id", "record_type", "payload"), expected)
    assert_rows_equal(
        records.filter("page_id in (40, 41)").select("url"),
        [("https://example.org/a%20b%0D%0AWARC-Type:%20revisit",), ("about:blank",)],
    )


def test_revisits_resolve_to_payload_of_max_page_id(spark, folder):
    records = warc.resolve_revisits(
        warc.read_archives(spark, f"{folder}/once")
    ).collect()
    revisits = [record for record in records if record.record_type == "revisit"]
    assert len(records) == len(PAGES) == len({record.record_id for record in records})
    assert_rows_equal(
        [(r.page_id, r.refers_to) for r in revisits],
        [(n, 19) for n in [*range(20), None]],
    )
    for record in records:
        location = record.original or record
        with task_files.open_input_file(location.archive) as file:
            _, payload = warc_format.read_record_at(
                file, location.offset, location.size
            ).http_parts()
        assert (record.page_id, payload.decode()) in [
            (id, html or "") for id, _, html in PAGES
        ]
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == hashlib.sha1(payload).hexdigest()


def test_archives_are_standard_gzip_with_regenerated_headers(folder):
    archives = list((folder / "once/archives").iterdir())
    texts = [gzip.decompress(archive.read_bytes()).decode() for archive in archives]
    assert len(archives) > 2 and "".join(texts).count(LARGE) == 1
    assert (
        "".join(texts).count("WARC-Refers-To-Target-URI: https://example.org/19\r")
        == 21
    )
    for archive, text in zip(archives, texts):
        assert text.startswith("WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        assert re.findall("WARC-Filename: (.*)\r", text) == [archive.name]


def test_deduplication_is_idempotent_on_raw_archive_directory(spark, folder, tmp_path):
    headers = warc.read_archives(spark, f"{folder}/once/archives")
    warc.deduplicate_archives(headers, f"{tmp_path}/new")
    columns = ["page_id", "record_type", "payload_bytes", "payload_digest", "refers_to"]
    first_pass, second_pass = (
        warc.resolve_revisits(warc.read_archives(spark, path)).select(*columns)
        for path in (f"{folder}/once", f"{tmp_path}/new")
    )
    assert_rows_equal(second_pass, first_pass)


def test_ignores_orphan_file_from_failed_task(spark, folder):
    archive = next((folder / "crawl/archives").iterdir())
    archive.with_name("lost.warc.gz").write_bytes(archive.read_bytes())
    assert warc.read_archives(spark, f"{folder}/crawl").count() == len(PAGES)


def test_corrupt_archive_raises():
    content = warc_format.response_record(
        "<id>", "2021-01-01T00:00:00Z", 1, "a", b"b"
    ).compressed()
    for corrupt_bytes in (content[:-3], gzip.compress(gzip.decompress(content) * 2)):
        with pytest.raises(ValueError):
            list(warc_format.iter_records(pa.BufferReader(corrupt_bytes)))
