"""Tests for the daily run: landed file tracking, table versions and the change feed. All pages are synthetic."""

import json
from collections import Counter
from pathlib import Path

import pytest

from awardlens.plans.cleaning import clean
from awardlens.plans.daily import run_daily, get_run_versions
from awardlens.plans.layout import compact
from awardlens.plans.refresh import refresh_raw
from awardlens.plans.store import Store
from awardlens.schema import RAW_CONTRACTS
from awardlens.sources import files
from tests.support import (
    list_data_files,
    fetch_runs,
    frame,
    page,
    record,
    recorded_writes,
    collect_sorted_tuples,
    values,
    write_rules,
)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    contracts = [
        (1, "2024-03-01", 2024),
        (2, "2024-08-01", 2024),
        (2, "2024-08-01", 2024),
        (4, "2023-05-01", 2023),
    ]
    rows = [
        {
            "contractid": contract_id,
            "entityid": 1,
            "service": "Obras",
            "dateofgrant": grant_date,
            "grant_year": year,
        }
        for contract_id, grant_date, year in contracts
    ]
    store = Store(spark, str(tmp_path / "store"))
    store.load_raw(frame(spark, RAW_CONTRACTS, rows).coalesce(1))
    return store


@pytest.fixture
def landing(tmp_path) -> str:
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing")


def write_landing_file(landing_dir: str, file_name: str, *pages: dict) -> Path:
    path = Path(landing_dir, file_name)
    path.parent.mkdir(exist_ok=True)
    with path.open("a") as file:
        file.writelines(f"{json.dumps(page_row)}\n" for page_row in pages)
    return path


def test_refresh_reads_only_new_files_and_files_of_newly_completed_fetches(
    spark, store, landing
):
    runs_df = fetch_runs(
        spark, {"fetch_id": 1, "page_length": 1}, {"fetch_id": 2, "date_from": "01/08"}
    )
    newer_page = page(2, 1, 1, record(20, "2024-09-01"))
    applied_file = write_landing_file(
        landing, "applied.json", newer_page, page(3, 1, 9)
    )
    write_landing_file(
        landing, "day 1/waiting [50%] {é}.json", page(1, 2, 2, record(11, "2024-10-01"))
    )
    with recorded_writes() as plans:
        assert refresh_raw(store, runs_df, landing) == [2024]
    assert "GreaterThanOrEqual(_day,2024-08-01)" in "".join(plans)

    # Corrupt the file without changing its size, so the job fails if it reads the file again.
    applied_file.write_bytes(b"x" * applied_file.stat().st_size)
    write_landing_file(
        landing, "late.json", page(1, 1, 2, record(10, "2024-02-01")), newer_page
    )
    assert refresh_raw(store, runs_df, landing) == [2024]
    assert values(store.raw.read(), "contractid") == [4, 10, 20]
    write_landing_file(landing, "late.json", page(1, 3, 2, record(12, "2024-02-02")))
    refresh_raw(store, runs_df, landing)
    assert values(store.raw.read(), "contractid") == [4, 10, 12, 20]
    landed_files_df = store.landed_files.read().selectExpr(
        "version", "regexp_extract(file, '/([a-z]+)[^/]*$')"
    )
    assert collect_sorted_tuples(landed_files_df) == [
        (2, "applied"),
        (2, "waiting"),
        (3, "late"),
        (4, "late"),
    ]


def test_early_arriving_pages_are_applied_once_their_fetch_run_exists(
    spark, store, landing
):
    write_landing_file(landing, "early.json", page(1, 1, 1, record(50, "2025-01-05")))
    assert refresh_raw(store, fetch_runs(spark), landing) == []
    assert refresh_raw(
        store, fetch_runs(spark, {"fetch_id": 1, "grant_year": 2025}), landing
    ) == [2025]
    assert values(store.raw.read([2025]), "contractid") == [50]


def test_daily_run_is_atomic_and_idempotent(spark, store, landing, monkeypatch):
    clean(store)
    runs_df = fetch_runs(spark, {"fetch_id": 1, "date_from": "01/08"})
    version = 3
    rows_before = collect_sorted_tuples(store.cleaned())
    write_landing_file(
        landing,
        "1.json",
        page(
            1,
            1,
            2,
            *(
                record(contract_id, "2024-09-01", Service="OBRAS")
                for contract_id in (20, 20)
            ),
        ),
    )

    def fail_before_commit(*_) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", fail_before_commit)
        run_daily(store, runs_df, landing)
    assert (
        list_data_files(store.feed.path)
        and store.catalog.version == version
        and collect_sorted_tuples(store.cleaned()) == rows_before
    )

    expected = [(1, "OBRAS", 1), (1, "Obras", -1), (2, "Obras", -2), (20, "OBRAS", 2)]
    assert (
        collect_sorted_tuples(
            run_daily(store, runs_df, landing), "contractid", "service", "delta"
        )
        == expected
    )
    files_before = list_data_files(store.root)
    assert (
        collect_sorted_tuples(
            run_daily(store, runs_df, landing, run_no=1),
            "contractid",
            "service",
            "delta",
        )
        == expected
    )
    assert run_daily(store, runs_df, landing).isEmpty()
    assert list_data_files(store.root) == files_before and get_run_versions(store) == {
        1: store.catalog.version
    } == {1: version + 1}
    assert (
        collect_sorted_tuples(Store(spark, store.root, version).cleaned())
        == rows_before
    )
    with pytest.raises(ValueError, match="cannot follow run 1"):
        run_daily(store, runs_df, landing, run_no=0)


def test_change_feed_reconciles_with_table_after_changes_between_runs(
    spark, store, landing, tmp_path
):
    runs_df = fetch_runs(spark, {"fetch_id": 1, "grant_year": 2023})
    run_daily(store, runs_df, landing)
    rules_dir = write_rules(
        tmp_path / "rules",
        {"Drop": {"ContractId": 1}, "Fix": {"ContractId": 2, "Service_new": "x"}},
    )
    clean(store, rules_dir)
    compact(store)
    write_landing_file(landing, "empty-year.json", page(1, 1, 0))
    assert values(run_daily(store, runs_df, landing, rules_dir), "delta") == [
        -2,
        -1,
        -1,
        2,
    ]
    row_counts = Counter()
    for _, *row, delta in collect_sorted_tuples(store.feed.read()):
        row_counts[tuple(row)] += delta
    assert row_counts == Counter(collect_sorted_tuples(store.cleaned())) and values(
        store.cleaned(), "service"
    ) == ["x", "x"]
