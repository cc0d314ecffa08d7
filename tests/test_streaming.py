"""Test streaming queries across restarts and replayed micro-batches. All pages are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from awardlens.operators.pages import extract_page_records
from awardlens.operators.terms import Term
from awardlens.plans.store import Store
from awardlens.schema import CONTRACTS, RAW_CONTRACTS, REVIEW_DECISIONS
from awardlens.sources.landing import land_pages, read_pages
from awardlens.streaming import contracts, pages
from awardlens.streaming.runner import read_page_stream, read_parquet_stream
from awardlens.streaming.shares import track_shares
from awardlens.streaming.sinks import KeyedTable, publish_version, read_latest_version
from tests.support import (
    list_data_files,
    fetch_pages,
    fetch_runs,
    frame,
    page,
    record,
    collect_sorted_tuples,
    values,
)


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "inbox")


@pytest.fixture
def sink(tmp_path) -> dict[str, str]:
    return {"path": str(tmp_path / "table"), "checkpoint": str(tmp_path / "checkpoint")}


@pytest.fixture
def deliver_rows(spark, inbox):
    def append_and_read_stream(schema, *rows):
        frame(spark, schema, rows).coalesce(1).write.mode("append").parquet(inbox)
        return read_parquet_stream(spark, inbox, schema)

    return append_and_read_stream


@pytest.fixture
def deliver_pages(spark, inbox):
    def append_and_read_stream(*new_pages):
        land_pages(fetch_pages(spark, *new_pages).coalesce(1), inbox)
        return read_page_stream(spark, inbox)

    return append_and_read_stream


def delete_last_commit(checkpoint: str) -> None:
    """Delete the last checkpoint commit to simulate a crash after the sink write and force a batch replay."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def test_pages_are_ingested_exactly_once(spark, deliver_pages, sink, tmp_path):
    options = {
        "runs": fetch_runs(spark, {"fetch_id": 1}),
        "rejects_path": str(tmp_path / "rejects"),
        **sink,
    }
    first_page = page(1, 1, 3, record(1, ""), record(1, ""))
    malformed_page = {"fetch_id": 1, "page_no": 3, "body": "<html>"}
    pages.ingest_pages(deliver_pages(first_page), **options)
    stream_df = deliver_pages(first_page, page(1, 2, 3, record(2, "")), malformed_page)
    pages.ingest_pages(stream_df, **options)
    delete_last_commit(sink["checkpoint"])
    assert values(pages.ingest_pages(stream_df, **options), "contractid") == [1, 1, 2]
    assert values(spark.read.parquet(options["rejects_path"]), "page_no") == [3]


def test_fetch_is_buffered_until_complete_and_never_overwrites_newer_fetch(
    spark, deliver_pages, sink
):
    store = Store(spark, sink["path"])
    existing_row = {
        "contractid": 1,
        "entityid": 1,
        "dateofgrant": "2024-01-05",
        "grant_year": 2024,
    }
    store.load_raw(frame(spark, RAW_CONTRACTS, [existing_row]))
    runs_df = fetch_runs(
        spark, {"fetch_id": 1, "page_length": 1}, {"fetch_id": 2, "date_from": "01/06"}
    )

    def refresh_and_get_ids(stream_df) -> list[int]:
        return values(
            pages.refresh_and_clean(stream_df, runs_df, store, sink["checkpoint"]),
            "contractid",
        )

    stream_df = deliver_pages(
        page(1, 2, 2, record(11, "2024-07-01")), page(2, 1, 1, record(20, "2024-08-01"))
    )
    assert refresh_and_get_ids(stream_df) == [1, 20]
    stream_df = deliver_pages(page(1, 1, 2, record(10, "2024-02-01")))
    assert refresh_and_get_ids(stream_df) == [10, 20]
    delete_last_commit(sink["checkpoint"])
    assert refresh_and_get_ids(stream_df) == [10, 20]
    assert spark.read.parquet(f"{sink['checkpoint']}/waiting_pages").count() == 0
    assert refresh_and_get_ids(
        deliver_pages(page(1, 3, 2, record(12, "2024-03-01")))
    ) == [10, 12, 20]


def test_reads_page_with_25_million_characters(spark, inbox, sink):
    Path(inbox).mkdir()
    Path(inbox, "pages.json").write_text(
        json.dumps(page(1, 1, 1, record(1, "", Service="x" * 25_000_000)))
    )
    assert values(
        extract_page_records(read_pages(spark, inbox)).selectExpr(
            "length(service) AS n"
        ),
        "n",
    ) == [25_000_000]
    assert values(
        pages.track_progress(read_page_stream(spark, inbox), **sink), "received_rows"
    ) == [1]


def test_upsert_defers_compaction_until_changes_accumulate(spark, sink):
    df = spark.range(5000, numPartitions=1).selectExpr("id", "0 AS value")
    table = KeyedTable(spark, sink["path"], df.schema, ["id"], fold_bytes=0)
    table.upsert(df, 0)
    initial_files = list_data_files(sink["path"])
    table.upsert(df.filter("id = 7").selectExpr("id", "1 AS value"), 1)
    assert initial_files < list_data_files(sink["path"])
    table.upsert(spark.range(10, 20_000).selectExpr("id", "2 AS value"), 2)
    assert not initial_files & list_data_files(sink["path"])
    assert collect_sorted_tuples(table.read().groupBy("value").count()) == [
        (0, 9),
        (1, 1),
        (2, 19_990),
    ]


def test_published_report_stays_readable_after_failed_write(spark, sink):
    for row_id in range(2):
        publish_version(report_df := spark.range(row_id, row_id + 1), sink["path"])
        with pytest.raises(Exception, match="stopped"):
            publish_version(
                report_df.selectExpr("cast(raise_error('stopped') AS long) AS id"),
                sink["path"],
            )
        assert values(
            read_latest_version(spark, sink["path"], report_df.schema), "id"
        ) == [row_id]


def test_progress_counts_duplicate_pages_only_as_deliveries(deliver_pages, sink):
    duplicate_page = page(1, 2, 5, record(1, ""))
    progress_columns = ("fetch_id", "deliveries", "received_pages", "expected_rows")
    stream_df = deliver_pages(duplicate_page, page(2, 1, 0))
    assert collect_sorted_tuples(
        pages.track_progress(stream_df, **sink), *progress_columns
    ) == [(1, 1, 1, None), (2, 1, 1, 0)]
    stream_df = deliver_pages(duplicate_page, page(1, 1, 5))
    pages.track_progress(stream_df, **sink)
    delete_last_commit(sink["checkpoint"])
    assert collect_sorted_tuples(
        pages.track_progress(stream_df, **sink), *progress_columns
    ) == [(1, 3, 2, 5), (2, 1, 1, 0)]


def test_contract_is_counted_once_across_batches(deliver_rows, sink):
    options = {
        "terms": [Term("only", date(2024, 1, 1), date(2024, 12, 31))],
        "dimension": "service",
        **sink,
    }
    row = {
        "contractid": 1,
        "service": "A",
        "amounttopay": 10,
        "dateofgrant": datetime(2024, 1, 1),
    }
    assert collect_sorted_tuples(
        track_shares(deliver_rows(CONTRACTS, row), **options)
    ) == [("only", "A", 10, 100, 1, 100, 0, 0)]
    null_service_row = row | {"contractid": 2, "service": None, "amounttopay": 60}
    stream_df = deliver_rows(
        CONTRACTS, row | {"cancellationdate": datetime(2025, 1, 1)}, null_service_row
    )
    track_shares(stream_df, **options)
    delete_last_commit(sink["checkpoint"])
    assert collect_sorted_tuples(track_shares(stream_df, **options)) == [
        ("only", "A", 20, 25, 1, 50, 1, 100)
    ]


def test_less_frequent_spelling_can_become_canonical_in_later_batch(deliver_rows, sink):
    def deliver_spellings(*names: str):
        return deliver_rows(
            CONTRACTS, *({"contractors": name, "grant_year": 2024} for name in names)
        )

    initial_lookup_df = contracts.track_canonical_contractors(
        deliver_spellings("ACME", "ACME", "Acme", "Beta"), **sink
    )
    assert values(initial_lookup_df, "canonical") == ["ACME", "Beta"]
    stream_df = deliver_spellings("Acme", "Acme")
    contracts.track_canonical_contractors(stream_df, **sink)
    delete_last_commit(sink["checkpoint"])
    lookup_df = contracts.track_canonical_contractors(stream_df, **sink)
    assert collect_sorted_tuples(lookup_df) == [
        (2024, "acme", "Acme", 3, 5, 2),
        (2024, "beta", "Beta", 1, 1, 1),
    ]


def test_replayed_batch_does_not_duplicate_alerts(spark, deliver_rows, sink):
    history_df = frame(
        spark,
        "contractor string, n_obs long, median_amount double, mad double",
        [("acme", 3, 2e4, 1e3)],
    )
    row = {
        "contractid": 1,
        "contractors": '{"Name": "Acme"}',
        "amounttopay": 90000,
        "grant_year": 2024,
    }
    stream_df = deliver_rows(
        RAW_CONTRACTS, row, row, row | {"contractid": 2, "amounttopay": 21000}
    )
    contracts.raise_outlier_alerts(stream_df, history_df, **sink)
    delete_last_commit(sink["checkpoint"])
    assert values(
        contracts.raise_outlier_alerts(stream_df, history_df, **sink), "contractid"
    ) == [1, 1]


def test_late_arriving_decision_is_counted_but_does_not_override_newer_verdict(
    deliver_rows, sink
):
    stream_df = deliver_rows(
        REVIEW_DECISIONS, (1, 7, "acme", 5, "ok", None, datetime(2026, 2, 1))
    )
    contracts.track_review_status(stream_df, **sink)
    stream_df = deliver_rows(
        REVIEW_DECISIONS, (2, 7, "acme", 5, "drop", None, datetime(2026, 1, 1))
    )
    contracts.track_review_status(stream_df, **sink)
    delete_last_commit(sink["checkpoint"])
    assert collect_sorted_tuples(
        contracts.track_review_status(stream_df, **sink), "verdict", "decisions"
    ) == [("ok", 2)]
