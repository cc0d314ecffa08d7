"""Tests for ingesting pages and merging fetches into the store. All pages are synthetic."""

import re
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from awardlens.operators.fetches import get_fetch_status
from awardlens.operators.history import build_contract_versions
from awardlens.operators.pages import (
    build_fetch_lookup,
    extract_page_records,
    get_pages_for_fetches,
)
from awardlens.operators.search import search
from awardlens.operators.terms import Term
from awardlens.plans.archive import PartitionedPageStore
from awardlens.plans.cleaning import clean
from awardlens.plans.ingest import import_yearly_files, ingest_pages, read_yearly_files
from awardlens.plans.refresh import refresh_and_clean, refresh_raw
from awardlens.plans.reports import period_folder_name, update_reports
from awardlens.plans.store import Store
from awardlens.queries import inputs
from awardlens.queries.downloads_sql import REFRESH_RAW_TABLE
from awardlens.schema import CONTRACTS, RAW_CONTRACTS, SEARCH_REQUESTS
from awardlens.sources import files
from awardlens.sources.landing import land_pages
from awardlens.sources.scratch import stash
from awardlens.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    list_data_files,
    fetch_pages,
    fetch_runs,
    frame,
    page,
    record,
    recorded_writes,
    run_sql,
    collect_sorted_tuples,
    values,
    write_rules,
)

STORED_CONTRACTS = [
    (1, "2024-03-01", 2024),
    (2, "2024-08-01", 2024),
    (3, "pendiente", 2024),
    (4, "2023-05-01", 2023),
]


@pytest.fixture
def store(spark, tmp_path):
    rows = [
        {
            "contractid": contract_id,
            "entityid": 1,
            "service": "Obras",
            "dateofgrant": grant_date,
            "grant_year": year,
        }
        for contract_id, grant_date, year in STORED_CONTRACTS
    ]
    store = Store(spark, str(tmp_path / "store"))
    store.load_raw(frame(spark, RAW_CONTRACTS, rows).coalesce(1))
    return store


def test_ingest_preserves_exact_values_and_quarantines_malformed_pages(spark, tmp_path):
    body = """{"data": [null, {"ContractId": "7", "AmountToPay": 9999999999999999.99, "FundId": 12,
        "Contractors": [{"Role": "x", "Name": "Pe\\u00f1a \U00020bb7"}]}]}"""
    valid_page = {"fetch_id": 1, "page_no": 1, "body": body}
    bad_page = {"fetch_id": 1, "page_no": 2, "body": "<html>"}
    landing_dir, raw_dir, rejects_dir = (
        str(tmp_path / name) for name in ("landing", "raw", "rejects")
    )
    land_pages(
        fetch_pages(
            spark,
            valid_page,
            valid_page,
            bad_page,
            bad_page,
            valid_page | {"fetch_id": 2},
        ),
        landing_dir,
    )
    for _ in range(2):
        ingested_df = ingest_pages(
            landing_dir, fetch_runs(spark, {"fetch_id": 1}), raw_dir, rejects_dir
        )
        assert collect_sorted_tuples(
            ingested_df, "item_no", "contractid", "amounttopay", "contractors", "extra"
        ) == [
            (
                2,
                7,
                Decimal("9999999999999999.99"),
                '[{"Role":"x","Name":"Peña \U00020bb7"}]',
                {"FundId": "12"},
            )
        ]
    assert collect_sorted_tuples(
        spark.read.parquet(rejects_dir), "fetch_id", "page_no", "body"
    ) == [(1, 2, "<html>")]


def test_numbers_in_string_columns_preserve_source_formatting(spark):
    body = """{"data": ["{\\"ContractId\\": 1}", {"ContractNumber": 2021.10, "DateOfGrant": 1735790400000.0,
        "Service": "1.50 \\" 2.50", "Contractors": [0.50, 12345678901234567890.12], "Rate": 1e2, "x": 1, "x": 1}]}"""
    pages_df = fetch_pages(
        spark, {"body": body}, {"body": '{"data":[{"a":1}]}]],"closed":true} junk'}
    )
    (row,) = extract_page_records(pages_df).collect()
    assert (row.item_no, row.contractnumber, row.dateofgrant) == (
        2,
        "2021.10",
        "1735790400000.0",
    )
    assert (row.service, row.contractors, row.extra["Rate"]) == (
        '1.50 " 2.50',
        "[0.50,12345678901234567890.12]",
        "1e2",
    )


def test_read_yearly_files_merges_schemas(spark, tmp_path):
    pq.write_table(
        pa.table({"DateOfGrant": [1100000000], "AmountToPay": [" 5.005 "]}),
        tmp_path / "c_2004.parquet",
    )
    recent_table = pa.table(
        {"DateOfGrant": ["1/2/2025"], "AmountToPay": [7], "FundId": [3]}
    )
    pq.write_table(recent_table, tmp_path / "c_2025.parquet")
    df, schema_diffs = read_yearly_files(spark, str(tmp_path))
    assert collect_sorted_tuples(
        df, "grant_year", "dateofgrant", "amounttopay", "fundid", "origin"
    ) == [
        (2004, datetime(2004, 11, 9, 11, 33, 20), Decimal("5.01"), None, "early"),
        (2025, datetime(2025, 1, 2), 7, 3, "raw"),
    ]
    assert schema_diffs["c_2004.parquet"]["dateofgrant"] == "bigint instead of string"
    assert schema_diffs["c_2025.parquet"]["service"] == "missing"


def test_fetch_overwrites_only_its_date_range_and_is_applied_once(spark, store):
    runs_df = fetch_runs(
        spark,
        {"fetch_id": 1, "date_from": "01/08"},
        {"fetch_id": 2, "grant_year": 2023},
        {"fetch_id": 3, "date_from": "31/02"},
    )
    pages_df = fetch_pages(
        spark, page(1, 1, 1, record(20, "2024-09-01")), page(2, 1, 3), page(3, 1, 0)
    )
    state_before = store.raw.state()[2023]
    assert refresh_raw(store, runs_df, pages_df) == [2024]
    assert values(store.raw.read(), "contractid") == [1, 3, 4, 20]
    assert store.raw.state()[2023] == state_before
    skipped_df = store.skipped_fetches.read()
    assert collect_sorted_tuples(skipped_df, "fetch_id", "valid", "complete") == [
        (2, True, False),
        (3, False, True),
    ]
    assert refresh_raw(store, runs_df, pages_df) == []


def test_empty_fetch_clears_partition_and_supersedes_late_arriving_older_fetch(
    spark, store
):
    runs_df = fetch_runs(
        spark, {"fetch_id": 1, "grant_year": 2023}, {"fetch_id": 2, "grant_year": 2023}
    )
    refresh_raw(store, runs_df, fetch_pages(spark, page(2, 1, 0)))
    assert values(store.raw.read(), "contractid") == [1, 2, 3]
    refresh_raw(
        store, runs_df, fetch_pages(spark, page(1, 1, 1, record(40, "2023-05-01")))
    )
    assert values(store.raw.read(), "contractid") == [1, 2, 3]


def test_fetch_is_reapplied_when_page_is_added_but_not_when_removed(spark, store):
    runs_df = fetch_runs(spark, {"fetch_id": 1})
    first_page = page(1, 1, 1, record(20, "2024-09-01"))
    late_page = page(1, 2, 1, record(21, "2024-09-02"))
    for landed_pages, expected_years in [
        ([first_page], [2024]),
        ([first_page, late_page], [2024]),
        ([first_page], []),
    ]:
        assert (
            refresh_raw(store, runs_df, fetch_pages(spark, *landed_pages))
            == expected_years
        )
    assert values(store.raw.read(), "contractid") == [3, 4, 20, 21]


@pytest.mark.parametrize(
    ("owner", "step"),
    [(VersionedTable, "edit"), (files, "write_note"), (files, "move")],
)
def test_interrupted_refresh_does_not_lose_or_duplicate_rows(
    spark, store, monkeypatch, owner, step
):
    original_step = getattr(owner, step)

    def fail_after_step(*args):
        original_step(*args)
        raise InterruptedError

    runs_df = fetch_runs(spark, {"fetch_id": 1, "date_from": "01/08"})
    pages_df = fetch_pages(
        spark, page(1, 1, 2, record(20, "2024-09-01"), record(21, "pendiente"))
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, fail_after_step)
        refresh_raw(store, runs_df, pages_df)
    committed_ids = values(Store(spark, store.root).raw.read(), "contractid")
    assert committed_ids == ([1, 3, 4, 20, 21] if step == "move" else [1, 2, 3, 4])
    refresh_raw(store, runs_df, pages_df)
    assert values(store.raw.read(), "contractid") == [1, 3, 4, 20, 21]


def test_refresh_without_new_pages_does_not_read_body_column(spark, store):
    runs_df = fetch_runs(spark, {"fetch_id": 1}, {"fetch_id": 2})
    pages_df = stash(
        fetch_pages(spark, page(1, 1, 1, record(20, "2024-09-01")), page(2, 1, 9))
    )
    refresh_raw(store, runs_df, pages_df)
    assert (
        refresh_raw(
            store,
            runs_df,
            pages_df.withColumn(
                "body", F.raise_error("A body was read").cast("string")
            ),
        )
        == []
    )


def test_fetches_are_reapplied_after_year_is_reloaded(spark, store):
    imported_df = frame(
        spark,
        RAW_CONTRACTS,
        collect_sorted_tuples(store.raw.read([2024]), *RAW_CONTRACTS.names),
    )
    runs_df = fetch_runs(spark, {"fetch_id": 1}, {"fetch_id": 2, "grant_year": 2023})
    pages_df = fetch_pages(
        spark, page(1, 1, 1, record(20, "2024-09-01")), page(2, 1, 0)
    )
    assert refresh_raw(store, runs_df, pages_df) == [2023, 2024]
    store.load_raw(imported_df)
    assert refresh_raw(store, runs_df, pages_df) == [2024]
    assert values(store.raw.read(), "contractid") == [3, 20]


def test_extra_fields_become_columns_that_rules_can_match_and_update(spark, tmp_path):
    (tmp_path / "years").mkdir()
    legacy_data = {
        "ContractId": [1],
        "EntityId": [1],
        "DateOfGrant": [1725148800],
        "PCONumber": ["P-1"],
        "Ref.No": [5],
    }
    pq.write_table(pa.table(legacy_data), tmp_path / "years" / "c_2024.parquet")
    fetched_record = record(20, "2024-09-01", FundId="7", Latest="new", Page_No="x")
    runs_df = fetch_runs(spark, {"fetch_id": 1})
    pages_df = fetch_pages(spark, page(1, 1, 1, fetched_record))
    fixes = [
        {"PCONUMBER": "P-1", "FundId_new": 3},
        {"latest": "new", "PCONumber_new": "P-2"},
    ]
    for _ in range(2):
        store = Store(spark, str(tmp_path / "store"))
        import_yearly_files(store, str(tmp_path / "years"))
        refresh_and_clean(
            store, runs_df, pages_df, write_rules(tmp_path / "rules", {"Fix": fixes})
        )
        fixed_df = store.fixed.read()
        assert collect_sorted_tuples(
            fixed_df,
            "contractid",
            "pconumber",
            "fundid",
            "ref_no",
            "latest",
            "source_page_no",
        ) == [
            (1, "P-1", 3, 5, None, None),
            (20, "P-2", 7, None, "new", "x"),
        ]


def test_each_contract_change_creates_new_version(spark):
    stored_row = {
        "contractid": 1,
        "entityid": 1,
        "dateofgrant": "2024-03-01",
        "amounttopay": 5,
        "grant_year": 2024,
    }
    snapshots = [
        [record(1, "2024-03-01", AmountToPay=5)],
        [record(1, "2024-03-01", CancellationDate="2024-04-01")],
        [],
    ]
    pages_df = fetch_pages(
        spark,
        *(
            page(fetch_id, 1, len(rows), *rows)
            for fetch_id, rows in enumerate([*snapshots, snapshots[0]], 1)
        ),
    )
    status_df = get_fetch_status(
        fetch_runs(spark, *({"fetch_id": fetch_id} for fetch_id in range(1, 5))),
        pages_df,
    )
    records_df = extract_page_records(
        get_pages_for_fetches(pages_df, build_fetch_lookup(status_df))
    )
    jan_2, jan_3, jan_4 = (datetime(2026, 1, day) for day in (2, 3, 4))
    assert collect_sorted_tuples(
        build_contract_versions(
            frame(spark, RAW_CONTRACTS, [stored_row]), records_df, status_df
        )
    ) == [
        (1, 1, "stored", None, None, jan_2, 1, 5, False),
        (1, 2, "changed", 2, jan_2, jan_3, 1, 0, True),
        (1, 3, "removed", 3, jan_3, jan_4, 0, 0, False),
        (1, 4, "added", 4, jan_4, None, 1, 5, False),
    ]


def test_superseded_fetches_are_archived_on_retry_and_restored_by_late_data(
    spark, tmp_path, monkeypatch
):
    runs_df = fetch_runs(
        spark, {"fetch_id": 1, "date_from": "01/12"}, {"fetch_id": 2}, {"fetch_id": 3}
    )
    landed_pages = [
        page(1, 1, 1, record(10, "2024-12-05")),
        page(2, 1, 0),
        page(3, 1, 9),
        page(9, 1, 0),
    ]
    page_store = PartitionedPageStore(spark, str(tmp_path))
    page_store.add(fetch_pages(spark, *landed_pages, landed_pages[0]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", Mock(side_effect=InterruptedError))
        page_store.retire(runs_df)
    assert collect_sorted_tuples(page_store.retire(runs_df)) == [
        (1, "retired", 1, 0, 0),
        (2, "live", 1, 0, 366),
        (3, "unusable", 1, 0, 0),
    ]
    assert values(page_store.archived(), "body") == [landed_pages[0]["body"]]
    assert values(page_store.current(), "fetch_id") == [2, 3, 9]
    page_store.add(
        fetch_pages(spark, landed_pages[0], page(1, 2, 1, record(11, "pendiente")))
    )
    assert collect_sorted_tuples(page_store.retire(runs_df))[0] == (1, "live", 2, 1, 0)
    assert (
        values(page_store.current(), "fetch_id") == [1, 1, 2, 3, 9]
        and page_store.archived().isEmpty()
    )


def test_archiving_pages_does_not_change_refresh_result(spark, sample, tmp_path):
    runs_df, pages_df = inputs.read_runs_and_pages(spark, sample)
    page_store = PartitionedPageStore(spark, str(tmp_path))
    page_store.add(pages_df)
    page_store.retire(runs_df)
    refresh_raw(
        store := inputs.create_raw_store(spark, sample), runs_df, page_store.current()
    )
    assert not page_store.archived().isEmpty()
    assert_same_rows(
        collect_sorted_tuples(store.raw.read(), *RAW_CONTRACTS.names, "fetch_id"),
        run_sql(sample, REFRESH_RAW_TABLE)[1],
    )


def test_cleaning_and_reporting_are_incremental_after_refresh(spark, store):
    terms = [
        Term("2023", date(2023, 1, 1), date(2023, 12, 31)),
        Term("2024", date(2024, 1, 1), date(2024, 12, 31)),
        Term("long ago", date(2010, 1, 1), date(2010, 12, 31)),
    ]
    clean(store)
    update_reports(store, terms)
    files_before = list_data_files(store.reports)
    runs_df = fetch_runs(spark, {"fetch_id": 1})
    pages_df = fetch_pages(
        spark, page(1, 1, 1, record(20, "2010-09-01", Service="Obras"))
    )
    refresh_raw(store, runs_df, pages_df)
    assert refresh_and_clean(store, runs_df, pages_df).years == {
        "merged": [2024],
        "fixed": [2024],
    }
    with recorded_writes(input_files := set()):
        reports_df = update_reports(store, terms)
    assert set(re.findall(r"/fixed/.*/grant_year=(\d+)", "\n".join(input_files))) == {
        "2024"
    }
    assert collect_sorted_tuples(reports_df, "term_name", "contract_ids") == [
        ("2023", ["4"]),
        ("long ago", ["20"]),
    ]
    assert {
        path.split("/")[0] for path in files_before & list_data_files(store.reports)
    } == {f"period={period_folder_name('2023')}"}


@pytest.mark.parametrize("group_limit", [10, 1000])
def test_search_paginates_when_all_rows_share_one_date(spark, group_limit):
    grant_date = datetime(2024, 1, 1)
    contracts_df = frame(
        spark,
        CONTRACTS,
        [{"contractid": i // 3, "dateofgrant": grant_date} for i in range(300)],
    )
    requests_df = frame(
        spark, SEARCH_REQUESTS, [{"request_id": 1, "start_row": 200, "page_length": 5}]
    )
    hits = collect_sorted_tuples(
        search(contracts_df, requests_df, group_limit),
        "hit_no",
        "contractid",
        "records_filtered",
    )
    assert hits == [(i + 1, i // 3, 300) for i in range(200, 205)]
