"""Test small cases against hand-computed results, without reference SQL. All rows and pages are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from awardlens.plans.ingest import write_invalid_rows
from awardlens.plans.outliers import write_review_queue
from awardlens.plans.stages import write_canonical_spellings
from awardlens.queries import amounts, corrections, downloads, names, reports
from awardlens.schema import CONTRACTS, RAW_CONTRACTS, REVIEW_DECISIONS
from awardlens.sources.tables import SCHEMAS
from tests.support import (
    make_arrow_table,
    list_data_files,
    frame,
    read_in_file_order,
    page,
    record,
    collect_sorted_tuples,
)

TERMS = [
    ("old", date(2023, 1, 1), date(2024, 1, 10)),
    ("new", date(2024, 1, 11), date(2024, 12, 31)),
]
IN_OLD = datetime(2024, 1, 10, 23)
IN_NEW = datetime(2024, 1, 11)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables; the rest are empty, except for the default terms."""

    def run_query(query, **tables):
        for name, schema in SCHEMAS.items():
            rows = {"office_terms": TERMS, **tables}.get(name, [])
            pq.write_table(make_arrow_table(schema, rows), tmp_path / f"{name}.parquet")
        return collect_sorted_tuples(query(spark, str(tmp_path)))

    return run_query


def make_award(contract_id: int | None, amount: int | None = None, **overrides) -> dict:
    defaults = {"entityid": 1, "dateofgrant": IN_NEW, "grant_year": 2024}
    return defaults | {"contractid": contract_id, "amounttopay": amount} | overrides


def fetch(fetch_id: int, date_from: str, date_to: str) -> tuple:
    return fetch_id, 1, 2024, date_from, date_to, False, 10, datetime(2026, 1, fetch_id)


def make_review_decision(
    contract_id: int, amount: int | None, verdict: str, new_amount: int | None = None
) -> tuple:
    return (
        contract_id,
        contract_id,
        "",
        amount,
        verdict,
        new_amount,
        datetime(2026, 1, 1),
    )


def test_dates_need_refetch_until_covered_by_later_complete_fetch(run):
    runs = [
        fetch(1, "01/03", "10/03"),
        fetch(2, "04/03", "05/03"),
        fetch(3, "11/03", "12/03"),
        fetch(4, "31/02", ""),
    ]
    assert run(
        downloads.plan_refetch_windows, fetch_runs=runs, fetch_pages=[page(2, 1, 0)]
    ) == [
        (1, 2024, date(2024, 3, 1), date(2024, 3, 3), 3),
        (1, 2024, date(2024, 3, 6), date(2024, 3, 12), 7),
    ]


def test_field_inventory_deduplicates_pages_but_not_records(run):
    duplicate_page = page(1, 1, 0, {"A": 1}, {"A": 1}, {"A": "1", "a": None}, {}, None)
    actual = run(
        downloads.page_field_inventory,
        fetch_runs=[fetch(1, "", "")],
        fetch_pages=[duplicate_page, duplicate_page],
    )
    assert actual == [
        (2024, "A", "number", 2, 3),
        (2024, "A", "string", 1, 3),
        (2024, "a", "null", 1, 3),
    ]


def test_refetch_detects_added_removed_and_changed_contracts(run):
    existing_rows = [
        make_award(contract_id, 5, dateofgrant="2024-03-01")
        for contract_id in (1, 2, 3)
    ]
    fetched_records = [
        record(contract_id, "2024-03-01", AmountToPay=amount)
        for contract_id, amount in ((1, 5), (2, 6), (4, 7))
    ]
    tables = {
        "fetch_runs": [fetch(1, "01/03", "01/03")],
        "fetch_pages": [page(1, 1, 3, *fetched_records)],
    }
    assert run(downloads.refetch_changes, raw_contracts=existing_rows, **tables) == [
        (2, "changed", 1, 1, 5, 6, False, False),
        (3, "removed", 1, 0, 5, 0, False, False),
        (4, "added", 0, 1, 0, 7, False, False),
    ]


def test_search_by_fund_and_filing_covers_fetched_and_early_contracts(run):
    fetched_records = [
        record(1, "2024-03-01", FundId=142, ContractingFormId="1"),
        record(2, "2025-01-02", FundId=142),
    ]
    tables = {
        "fetch_runs": [fetch(1, "01/01", "")],
        "fetch_pages": [page(1, 1, 2, *fetched_records)],
    }
    early_rows = [{"contractid": 3, "pconumber": "PCO-22891", "grant_year": 2004}] * 2
    actual = run(
        downloads.search_by_fund_and_filing, early_contracts=early_rows, **tables
    )
    assert [(*row[:2], row[-1]) for row in actual] == [
        (2, 1, 1),
        (3, 3, 2),
        (3, 3, 2),
        (4, 1, 1),
    ]


def test_rule_match_counts_reflect_earlier_rules(run):
    fixes = [
        {"AmountToPay": 5, "AmountToPay_new": 6},
        {"AmountToPay": 6, "Service_new": "x"},
        {"ContractId": 2},
    ]
    rule_files = [
        (1, json.dumps({"Fix": fixes})),
        (2, json.dumps({"Drop": [{"ContractId": 1}, {"ContractId": 1}, None]})),
    ]
    rows = [make_award(1, 5), make_award(1, 5), make_award(2, 5), make_award(3, 6)]
    assert run(
        corrections.rule_match_counts, contract_rows=rows, rule_files=rule_files
    ) == [
        (1, "Fix", 1, 1, "applied"),
        (1, "Fix", 2, 2, "applied"),
        (1, "Fix", 3, 0, "skipped"),
        (2, "Drop", 1, 2, "applied"),
        (2, "Drop", 2, 0, "dead"),
        (2, "Drop", 3, 0, "skipped"),
    ]


def test_corrections_change_agency_spending_shares(run):
    rows = [make_award(1, 500), make_award(2, 250), make_award(3, 250, entityid=2)]
    decisions = [
        make_review_decision(1, None, "drop"),
        make_review_decision(3, 250, "fix", 750),
    ]
    assert run(
        corrections.correction_impact, contract_rows=rows, review_decisions=decisions
    ) == [
        ("new", 1, 750, 250, 1, 0, 75, 25),
        ("new", 2, 250, 750, 0, 1, 25, 75),
    ]


def test_name_conflicts_list_top_five_spellings_and_flag_truncation(run):
    spellings = [
        "ab",
        "ab",
        "AB",
        "Ab",
        "a b",
        "a-b",
        "aB",
        "c",
        "C",
        "alone",
        "-",
        "--",
    ]
    actual = run(
        names.top_name_conflicts,
        contract_rows=[make_award(1, service=spelling) for spelling in spellings],
    )
    assert [row[2:] for row in actual] == [
        (1, 1, "ab", "ab", 2, 7, 6, True, False),
        (1, 2, "ab", "AB", 1, 7, 6, False, False),
        (1, 3, "ab", "Ab", 1, 7, 6, False, False),
        (1, 4, "ab", "a b", 1, 7, 6, False, False),
        (1, 5, "ab", "a-b", 1, 7, 6, False, True),
        (2, 1, "c", "C", 1, 2, 2, True, False),
        (2, 2, "c", "c", 1, 2, 2, False, False),
    ]


def test_agencies_are_grouped_transitively_by_names_in_at_least_ten_percent_of_rows(
    run,
):
    agency_names = [
        (1, "A"),
        (2, "a"),
        (2, "B"),
        (3, "b"),
        *[(3, None)] * 9,
        (4, "b"),
        *[(4, "C")] * 10,
    ]
    rows = [
        make_award(1, entityid=agency_id, entityname=name)
        for agency_id, name in agency_names
    ]
    assert run(names.entity_alias_groups, contract_rows=rows) == [
        (1, 1, 3, 1, ["a"]),
        (2, 1, 3, 2, ["a", "b"]),
        (3, 1, 3, 10, ["b"]),
        (4, 4, 1, 11, ["c"]),
    ]


def test_spelling_lookup_is_partitioned_by_column_and_year(spark, tmp_path):
    contracts_df = frame(
        spark,
        CONTRACTS,
        [make_award(1, service="A"), make_award(2, contractors="B", grant_year=2025)],
    )
    write_canonical_spellings(contracts_df, str(tmp_path))
    assert {
        str(Path(name).parent)
        for name in list_data_files(tmp_path)
        if pq.read_metadata(tmp_path / name).num_rows
    } == {
        "column_name=service/grant_year=2024",
        "column_name=contractors/grant_year=2025",
    }


def test_validation_errors_are_listed_in_order_and_counted_per_year(spark, tmp_path):
    valid_row = make_award(
        1, 5, contractors='"A"', dateofgrant="2024-03-01", cancellationdate=""
    )
    rows = [
        valid_row,
        valid_row | {"grant_year": 2025, "cancellationdate": "x"},
        *[make_award(None, dateofgrant="?")] * 2,
    ]
    invalid_df, error_counts = write_invalid_rows(
        frame(spark, RAW_CONTRACTS, rows), str(tmp_path)
    )
    missing_field_errors = ["no_id", "no_amount", "no_contractor", "no_grant_date"]
    assert collect_sorted_tuples(invalid_df, "faults") == [
        (missing_field_errors,),
        (missing_field_errors,),
        (["wrong_year", "bad_cancellation"],),
    ]
    assert error_counts == dict.fromkeys(missing_field_errors, {2024: 2}) | {
        "wrong_year": {2025: 1},
        "bad_cancellation": {2025: 1},
    }


def test_review_queue_is_sorted_by_descending_robust_z_score(spark, tmp_path):
    amounts_in_thousands = [10, 11, 12, 13, 14, 15, 500, 900, 700]
    contracts_df = frame(
        spark,
        CONTRACTS,
        [make_award(amount, 1000 * amount) for amount in amounts_in_thousands],
    )
    decisions_df = frame(
        spark,
        REVIEW_DECISIONS,
        [make_review_decision(700, 700_000, "ok"), make_review_decision(900, 1, "ok")],
    )
    write_review_queue(contracts_df, decisions_df, str(tmp_path))
    queue = read_in_file_order(tmp_path)
    assert queue["contractid"].to_pylist() == [900, 500]
    assert queue["robust_z"].to_pylist() == pytest.approx(
        [886 / 3 / 1.4826, 486 / 3 / 1.4826]
    )


def test_amount_correction_can_reveal_another_outlier(run):
    rows = [make_award(amount, 1000 * amount) for amount in (10, 11, 12, 20, 11_000)]
    actual = run(
        amounts.outliers_after_review,
        contract_rows=rows,
        review_decisions=[make_review_decision(11_000, 11e6, "fix", 11e3)],
    )
    assert actual == [
        pytest.approx(
            ("", "20", 20_000, 11_000, 1000, 1482.6, 9000, 9 / 1.4826, 5, False)
        )
    ]


def test_zero_mad_requires_same_amount_in_majority_of_eligible_rows(run):
    fees_by_contractor = {
        "flat": [20_000, 20_000, 50_000, 9_999],
        "half": [20_000, 20_000, 30_000, 40_000],
    }
    rows = [
        make_award(1, fee, contractors=name)
        for name, fees in fees_by_contractor.items()
        for fee in fees
    ]
    assert run(amounts.zero_mad_suspects, contract_rows=rows) == [
        ("flat", 1, 50_000, 20_000, 3, 2.5)
    ]


def test_cancelled_amounts_include_rows_with_null_contract_id(run):
    cancelled_rows = [
        make_award(contract_id, 1, service="A", cancellationdate=IN_NEW)
        for contract_id in (10, 9, 9, None)
    ]
    rows = [
        *cancelled_rows,
        make_award(9, 20, service="A"),
        make_award(3, 50, service="B"),
    ]
    assert run(reports.cancelled_amounts, contract_rows=rows) == [
        ("new", "service", "A", 4, 24, 2, ["10", "9"])
    ]


def test_share_reconciliation_accounts_for_total_amount(run):
    rows = [
        make_award(1, 1, service="A"),
        make_award(1, 2, service="B"),
        make_award(1, 4),
        make_award(2, 8),
        make_award(None, 16, service="A"),
    ]
    actual = run(reports.share_reconciliation, contract_rows=rows)
    assert actual[1:4] == [
        ("new", "entityname", 0, 15, 16, 2, 2, 0),
        ("new", "service", 3, 12, 16, 2, 1, 1),
        ("old", "contractors", 0, 0, 0, 0, 0, 0),
    ]


def test_shares_are_compared_with_previous_term_by_normalized_key(run):
    previous_term_rows = [
        make_award(1, 30, service="A", dateofgrant=IN_OLD),
        make_award(2, 10, service="B", dateofgrant=IN_OLD),
    ]
    rows = [
        *previous_term_rows,
        make_award(3, 25, service="a."),
        make_award(4, 50, service="C"),
        make_award(5, 25),
        make_award(None, 7, service="A"),
    ]
    assert run(reports.share_change_between_terms, contract_rows=rows) == [
        ("new", "service", "a", 25, 30, 25, 75, "stayed"),
        ("new", "service", "b", 0, 10, 0, 25, "gone"),
        ("new", "service", "c", 50, 0, 50, 0, "new"),
    ]


def test_time_to_cancellation_is_measured_from_earliest_award_date(run):
    rows = [
        make_award(1, 5, dateofgrant=IN_OLD),
        make_award(1, 6, cancellationdate=datetime(2024, 1, 13)),
        make_award(2, 7, dateofgrant=IN_OLD, cancellationdate=datetime(2024, 1, 20)),
        make_award(3, 8, cancellationdate=IN_OLD),
        make_award(4, 9, cancellationdate=datetime(2030, 1, 1)),
    ]
    actual = run(reports.cancellations_across_terms, contract_rows=rows)
    assert actual == [("new", "old", 1, 8, -1), ("old", "new", 2, 18, 6.5)]


def test_amount_is_prorated_over_effective_date_range(run):
    row = make_award(
        1,
        100,
        dateofgrant=IN_OLD,
        effectivedatefrom=IN_OLD,
        effectivedateto=datetime(2024, 1, 13),
    )
    rows = [
        row,
        row | {"cancellationdate": IN_NEW},
        row | {"effectivedatefrom": datetime(2024, 1, 14)},
    ]
    assert run(reports.inherited_commitments, contract_rows=rows) == [
        (1, "old", "new", 1, 75),
        (1, "old", "old", 1, 25),
    ]


def test_monthly_award_pace_splits_month_at_term_boundary(run):
    rows = [
        make_award(1, 9, dateofgrant=IN_OLD),
        make_award(2, 1),
        make_award(2, 1),
        make_award(3, 6, dateofgrant=datetime(2024, 5, 31)),
    ]
    assert run(reports.monthly_award_pace, contract_rows=rows) == [
        ("new", 1, date(2024, 1, 1), 2, 1, 2, 25),
        ("new", 1, date(2024, 5, 1), 6, 1, 8, 100),
        ("old", 1, date(2024, 1, 1), 9, 1, 9, 100),
    ]
