"""Test reading and writing seekable WARC bundles."""

import hashlib
import io
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from awardlens.llm import warc_records
from awardlens.llm.seekable import SeekableReader, SeekableWriter
from awardlens.llm.warc import read_archive, read_index, write_archive
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, frame, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
DUPLICATE_PAYLOAD = "é" * 50
# Synthetic adversarial inputs: a payload that mimics WARC records and a URL that attempts header injection.
NESTED_WARC_PAYLOAD = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 5
CASES = [
    ((9, "http://example.com/9", DUPLICATE_PAYLOAD), "http://example.com/9", 4),
    (
        (4, "http://example.com/ä b", DUPLICATE_PAYLOAD),
        "http://example.com/%C3%A4%20b",
        None,
    ),
    (
        (4, "http://example.com/ä b", DUPLICATE_PAYLOAD),
        "http://example.com/%C3%A4%20b",
        None,
    ),
    ((None, None, DUPLICATE_PAYLOAD), "about:blank", None),
    ((1, "", "x" * 99), "about:blank", None),
    ((2, "u\r\nWARC-Type: revisit", "x" * 99), "u%0D%0AWARC-Type:%20revisit", None),
    ((3, "u", None), "u", None),
    ((5, "u", ""), "u", None),
    ((0, "u", NESTED_WARC_PAYLOAD), "u", None),
    ((6, "u", NESTED_WARC_PAYLOAD), "u", 0),
    ((7, "u", generate_text(0, 300_000)), "u", None),
]


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcast"])
def test_archive_round_trip_preserves_all_pages(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    pages_df = with_conflicting_columns(
        frame(spark, PAGES_SCHEMA, [page for page, _, _ in CASES]).repartition(3)
    )
    write_archive(pages_df, str(tmp_path), frame_bytes=1500)
    expected = []
    for (page_id, _, html), url, refers_to in CASES:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        expected.append(
            (
                page_id,
                url,
                record_type,
                refers_to,
                hashlib.sha256(payload).hexdigest(),
                len(payload),
                stored_payload,
            )
        )
    assert_same_rows(
        collect_sorted_tuples(read_archive(spark, str(tmp_path)).drop("record_id")),
        expected,
    )


def test_revisit_records_match_brute_force_deduplication(spark, tmp_path):
    rng = random.Random(0)
    html_samples = [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "é" * 49,
        DUPLICATE_PAYLOAD,
        *(generate_text(i, 5 * i) for i in range(1, 60)),
    ]
    rows = [
        (page_id, "u", rng.choice(html_samples))
        for page_id in rng.sample(range(-500, 500), 300)
    ]
    write_archive(
        frame(spark, PAGES_SCHEMA, rows).repartition(4), str(tmp_path), frame_bytes=3000
    )
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_page_id = min(
            other_id for other_id, _, other_html in rows if other_html == html
        )
        is_revisit = len(payload) >= 100 and first_page_id < page_id
        expected.append(
            (page_id, "revisit", first_page_id, None)
            if is_revisit
            else (page_id, "response", None, payload)
        )
    actual = collect_sorted_tuples(
        read_archive(spark, str(tmp_path)),
        "page_id",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_same_rows(actual, expected)


def test_record_lookup_reads_only_its_frame(spark, tmp_path):
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [(page_id, "u", generate_text(page_id % 40, 60)) for page_id in range(50)],
    ).coalesce(1)
    write_archive(
        pages_df, str(tmp_path), datetime(2026, 1, 2, tzinfo=UTC), frame_bytes=4000
    )
    (bundle_path,) = tmp_path.glob("bundles/*.warc.zst")
    compressed = bundle_path.read_bytes()
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    index = {row.page_id: row for row in read_index(spark, str(tmp_path)).collect()}
    assert decompressed.count(b"WARC-Date: 2026-01-02T00:00:00Z") == 51
    assert f"WARC-Refers-To: <{index[3].record_id}>".encode() in decompressed
    assert 5 < index[30].frame < 30

    # Corrupt the first frame to verify that the lookup does not read it.
    bundle_path.write_bytes(bytes(200) + compressed[200:])
    (record,) = read_archive(
        spark, str(tmp_path), F.col("record_id") == index[30].record_id
    ).collect()
    assert record.payload.decode() == generate_text(30, 60)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(frame(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []


def test_seek_table_matches_spec_and_detects_corrupt_frames():
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer, frame_bytes=8)
    assert [
        writer.append(record) for record in (b"abcd", b"efgh", b"a longer record", b"z")
    ] == [
        (0, 0),
        (0, 4),
        (1, 0),
        (2, 0),
    ]
    writer.finish()
    content = buffer.getvalue()
    assert content[-9:] == bytes.fromhex("03000000 80 b1ea928f")
    assert content[-53:-45] == bytes.fromhex("5e2a4d18 2d000000")
    assert SeekableReader(pa.BufferReader(content)).frame(1) == b"a longer record"
    with pytest.raises(ValueError, match="checksum"):
        SeekableReader(pa.BufferReader(content.replace(b"longer", b"lonGer"))).frame(1)


def test_rejects_payload_digest_mismatch():
    _, record = warc_records.build_page_record(
        1, "u", b"abc", hashlib.sha256(b"abd").hexdigest(), None, "2026"
    )
    with pytest.raises(ValueError, match="digest"):
        warc_records.parse_page_record(record)
