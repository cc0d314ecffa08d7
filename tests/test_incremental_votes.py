"""Test incremental spelling vote updates against a full rebuild. All pages are synthetic."""

import pytest

from awardlens.operators.recount import NAME_KEY
from awardlens.plans.cleaning import CleaningOptions, clean
from awardlens.plans.refresh import refresh_and_clean, refresh_raw
from awardlens.plans.store import Store
from awardlens.queries import inputs
from awardlens.schema import RAW_CONTRACTS
from awardlens.sources.versioned import sum_deltas
from tests.support import (
    list_data_files,
    fetch_pages,
    fetch_runs,
    frame,
    page,
    record,
    count_rows_written,
    collect_sorted_tuples,
)


def test_single_day_refresh_writes_only_fetched_rows_and_canonical_spelling_changes(
    spark, tmp_path
):
    awards = [(1, "ACME", 5), (2, "ACME", 5), (3, "Acme", 6), (4, "Same", 5)]
    awards += [
        (contract_id, "Beta" if contract_id % 3 else "BETA", 7)
        for contract_id in range(100, 400)
    ]
    rows = [
        {
            "contractid": contract_id,
            "contractors": name,
            "dateofgrant": f"2024-03-0{day}",
            "entityid": 1,
            "grant_year": 2024,
        }
        for contract_id, name, day in awards
    ]
    store = Store(spark, str(tmp_path))
    store.load_raw(frame(spark, RAW_CONTRACTS, rows))
    clean(store)
    files_before = {
        table.path: list_data_files(table.path)
        for table in (store.raw, store.votes, store.merged, store.fixed)
    }

    runs = fetch_runs(spark, {"fetch_id": 1, "date_from": "05/03", "date_to": "05/03"})
    fetched_records = record(4, "2024-03-05", Contractors="Same"), record(
        5, "2024-03-05", Contractors="beta"
    )
    pages = fetch_pages(spark, page(1, 1, 2, *fetched_records))
    report = refresh_and_clean(store, runs, pages)
    assert collect_sorted_tuples(
        store.cleaned().filter("contractid < 100"), "contractid", "contractors"
    ) == [
        (3, "Acme"),
        (4, "Same"),
        (5, "Beta"),
    ]
    assert collect_sorted_tuples(store.vote_changes.read()) == [
        ("contractors", 2024, "acme", "ACME", "Acme", 3, 1, 1),
        ("contractors", 2024, "beta", "Beta", "Beta", 300, 301, 0),
    ]
    assert all(files < list_data_files(path) for path, files in files_before.items())
    # The five vote rows cover two contractors plus the null name in each of the other three columns.
    assert [
        count_rows_written(path, files) for path, files in files_before.items()
    ] == [2, 5, 3, 3]
    assert report.changed_cells["dateofgrant"] == 2

    version = store.catalog.version
    assert (
        refresh_and_clean(store, runs, pages).years == {}
        and store.catalog.version == version
    )


@pytest.mark.parametrize(
    ("session", "options"),
    [
        ("spark", CleaningOptions(strip="first", keep_normalized=True)),
        ("spark_without_broadcast", CleaningOptions()),
    ],
)
def test_incremental_votes_and_tables_match_full_rebuild(session, options, prefetched):
    incremental, rebuilt = prefetched
    assert incremental == rebuilt and all(rebuilt)


def prefetch(get_fixture, session: str, options: CleaningOptions):
    spark = get_fixture(session)
    data_dir = get_fixture("another_awkward")

    def collect_tables(store: Store) -> list[list[tuple]]:
        votes = sum_deltas(store.votes.read(), [*NAME_KEY, "raw_value"], "freq")
        return [
            collect_sorted_tuples(df)
            for df in (votes, store.merged.read(), store.fixed.read())
        ]

    def run() -> tuple[list, list]:
        store, rules = inputs.create_store_and_rules(spark, data_dir)
        runs, pages = inputs.read_runs_and_pages(spark, data_dir)
        clean(store, rules, options=options)
        refresh_and_clean(store, runs, pages.filter("fetch_id % 3 = 0"), rules, options)
        refresh_raw(store, runs, pages.filter("page_no < 4"))
        refresh_and_clean(store, runs, pages, rules, options)
        incremental = collect_tables(store)
        clean(store, rules, options=options, from_scratch=True)
        return incremental, collect_tables(store)

    return run
