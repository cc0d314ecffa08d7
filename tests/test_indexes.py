"""Test that indexed searches match a full scan while reading less data."""

import random
from datetime import date

import pytest

from awardlens.operators.search import match_requests, search
from awardlens.plans.layout import compact
from awardlens.plans.searching import SearchableTable
from awardlens.plans.store import Store
from awardlens.queries import inputs
from awardlens.schema import CONTRACTS, RAW_CONTRACTS, SEARCH_REQUESTS, TEXT, struct_of
from tests.support import frame, count_rows_scanned, collect_sorted_tuples, values

NAMES_SCHEMA = struct_of(name=TEXT)


def texts(spark, column: str, strings):
    return frame(spark, f"{column} string", [(text,) for text in strings])


def requests(spark, *request_params: dict):
    rows = [
        {"request_id": i, "start_row": 0, "page_length": 50, **params}
        for i, params in enumerate(request_params)
    ]
    return frame(spark, SEARCH_REQUESTS, rows)


@pytest.fixture(scope="module")
def searchable(spark, data_root, tmp_path_factory) -> SearchableTable:
    """Create a searchable table with AQE disabled so that scan nodes can be found in query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    contracts_df = inputs.contracts(session, f"{data_root}/sf0.1")
    return SearchableTable.create(
        contracts_df,
        str(tmp_path_factory.mktemp("searchable")),
        row_group_bytes=64 * 1024,
    )


@pytest.mark.parametrize("kind", ["number", "day"])
def test_search_by_contract_number_or_date_skips_most_row_groups(searchable, kind):
    contracts_df = searchable.contracts.read()
    if kind == "number":
        bounds_df = contracts_df.filter("contractnumber LIKE '20__-%'").selectExpr(
            "min(contractnumber)", "max(contractnumber)"
        )
        request_params = [
            {"contractnumber": number}
            for number in (*bounds_df.first(), "2016-000123-absent")
        ]
    else:
        request_params = [
            {"dateofgrantfrom": day, "dateofgrantto": day}
            for day in (date(2010, 3, 3), date(2024, 7, 1))
        ]
    matches_df = match_requests(
        contracts_df, requests(contracts_df.sparkSession, *request_params), "request_id"
    )
    assert (
        set(values(matches_df, "request_id")) == {0, 1}
        and count_rows_scanned(matches_df) < 0.05 * contracts_df.count()
    )


def test_bloom_filters_skip_row_groups_for_absent_number_within_min_max_range(
    searchable,
):
    contracts_df = searchable.contracts.read()
    range_df = contracts_df.filter(
        "contractnumber BETWEEN '2016-000123-x' AND '2016-000123-y'"
    )
    assert count_rows_scanned(
        contracts_df.filter("contractnumber = '2016-000123-x'")
    ) < 0.3 * count_rows_scanned(range_df)


def test_compaction_splits_skewed_date_across_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store = Store(session, str(tmp_path))
    store.load_raw(
        frame(
            session,
            RAW_CONTRACTS,
            [{"dateofgrant": "2024-03-04", "grant_year": 2024}] * 800,
        ).coalesce(1)
    )
    compact(store)
    rows_per_file = values(
        store.raw.read(internal=True).groupBy("_file").count(), "count"
    )
    assert sum(rows_per_file) == 800 and max(rows_per_file) < 200


def test_search_is_correct_with_stale_and_updated_index(spark, tmp_path):
    def make_awards_df(*labels: str | None):
        df = frame(
            spark,
            CONTRACTS,
            [{"contractors": label, "grant_year": 2024} for label in labels],
        )
        return df.selectExpr("*", "date(dateofgrant) AS grant_date")

    table = SearchableTable.create(
        make_awards_df("Acme Inc", "ACME INC", "Beta", None), str(tmp_path)
    )
    table.contracts.append(make_awards_df("Acme Inc", "Beta; Acme Inc"))
    requests_df = requests(spark, {"contractorname": "acme INC"})
    expected = ["ACME INC", "Acme Inc", "Acme Inc", "Beta; Acme Inc"]
    assert values(table.search(requests_df), "contractors") == expected
    table.update_index()
    assert (
        values(table.search(requests_df), "contractors") == expected
        and table.labels.rows().count() == 4
    )


def test_search_results_are_independent_of_batch_size(spark, awkward):
    request_params = [
        {"entityid": i % 4, "amountfrom": 500 * i, "page_length": 2} for i in range(70)
    ]
    contracts_df = inputs.contracts(spark, awkward)
    requests_df = requests(spark, *request_params, {"service": "Obras"})
    batch_results = [
        collect_sorted_tuples(
            search(contracts_df, requests_df.filter(f"request_id div 40 = {batch}"))
        )
        for batch in (0, 1)
    ]
    assert collect_sorted_tuples(search(contracts_df, requests_df)) == batch_results[
        0
    ] + batch_results[1] and all(batch_results)
