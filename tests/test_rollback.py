"""Test rolling back to earlier versions and diffing any two versions. All pages are synthetic."""

from collections import Counter

import pytest

from awardlens.cli import main
from awardlens.operators.terms import GOVERNOR_TERMS
from awardlens.plans.cleaning import clean
from awardlens.plans.daily import run_daily, get_run_versions
from awardlens.plans.reports import update_reports
from awardlens.plans.rollback import diff_versions, restore, rollback_run
from awardlens.plans.store import Store
from awardlens.schema import INT, KEYED_CONTRACTS, LONG, RAW_CONTRACTS, struct_of
from awardlens.sources.landing import land_pages
from awardlens.sources.versioned import VersionedTable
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

ITEMS_SCHEMA = struct_of(item=LONG, grant_year=INT)


def items(spark, item_ids, year: int = 2024):
    return frame(
        spark, ITEMS_SCHEMA, [(item_id, year) for item_id in item_ids]
    ).coalesce(1)


def remove(table: VersionedTable, condition: str, added_ids=()) -> None:
    table.edit(
        table.read(internal=True).filter(condition), items(table.spark, added_ids)
    )


def test_unknown_versions_and_runs_are_rejected(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no version 3"):
        restore(store, 3)
    with pytest.raises(ValueError, match="Run 1"):
        rollback_run(store, 1)
    assert diff_versions(store, 0).isEmpty() and not store.catalog.versions()


def test_rolls_back_bad_fetches_and_reapplies_valid_fetch(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    landing_dir = str(tmp_path / "landing")
    defaults = {"entityid": 1, "service": "Obras", "grant_year": 2024}
    existing_contracts = [
        (1, "2024-03-01"),
        (2, "2024-08-01"),
        (2, "2024-08-01"),
        (3, "2024-05-01"),
    ]
    rows = [
        defaults | {"contractid": contract_id, "dateofgrant": grant_date}
        for contract_id, grant_date in existing_contracts
    ]
    store.load_raw(frame(spark, RAW_CONTRACTS, rows))
    clean(store)
    baseline_version = store.catalog.version
    row_counts = Counter(collect_sorted_tuples(store.cleaned()))

    valid_fetch = {"fetch_id": 1, "date_to": "31/03"}
    bad_fetches = {"fetch_id": 2, "date_from": "01/08"}, {
        "fetch_id": 3,
        "grant_year": 2025,
    }
    pages = (
        page(1, 1, 1, record(10, "2024-02-01")),
        page(
            2,
            1,
            2,
            *(
                record(contract_id, "2024-09-01", Service="OBRAS", Stray="x")
                for contract_id in (20, 21)
            )
        ),
        page(3, 1, 1, record(30, "2025-06-01", Service="Obras")),
    )
    land_pages(fetch_pages(spark, *pages), landing_dir)
    first_feed_rows = collect_sorted_tuples(
        run_daily(store, fetch_runs(spark, valid_fetch, *bad_fetches), landing_dir)
    )
    assert (
        len(set(values(update_reports(store, GOVERNOR_TERMS[-2:]), "term_name"))) == 2
    )
    assert values(store.cleaned().filter("contractid = 3"), "service") == ["OBRAS"]

    bad_version = store.catalog.version
    files_before = list_data_files(store.root)
    main(["restore", store.root, "--before-run", "1"])
    assert list_data_files(store.root) == files_before
    assert (
        Counter(collect_sorted_tuples(store.cleaned())) == row_counts
        and "stray" not in store.fixed.read().columns
    )
    main(["diff", store.root, str(tmp_path / "diff"), "--since", str(bad_version)])
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "diff"))
    ) == collect_sorted_tuples(diff_versions(store, bad_version, baseline_version))
    assert not diff_versions(store, baseline_version).inputFiles()

    second_feed_df = run_daily(store, fetch_runs(spark, valid_fetch), landing_dir)
    assert collect_sorted_tuples(second_feed_df, "contractid", "delta") == [
        (2, 2),
        (3, -1),
        (3, 1),
        (20, -1),
        (21, -1),
        (30, -1),
    ]
    assert (
        values(store.cleaned(), "contractid") == [2, 2, 3, 10]
        and collect_sorted_tuples(store.feed.read([1])) == first_feed_rows
    )
    assert set(values(update_reports(store, GOVERNOR_TERMS[-2:]), "term_name")) == {
        GOVERNOR_TERMS[-2].name
    }
    for *row, delta in collect_sorted_tuples(
        store.feed.read(), *KEYED_CONTRACTS.names, "delta"
    ):
        row_counts[tuple(row)] += delta
    assert row_counts == Counter(collect_sorted_tuples(store.cleaned()))
    assert run_daily(
        store, fetch_runs(spark, valid_fetch), landing_dir
    ).isEmpty() and list(get_run_versions(store)) == [1, 2]
