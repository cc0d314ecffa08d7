"""Tests for the number of shuffles in a share report that includes id lists."""

from datetime import datetime

from awardlens.operators.shares import build_share_report
from awardlens.operators.terms import GOVERNOR_TERMS
from awardlens.schema import CONTRACTS
from tests.support import (
    frame,
    get_physical_plan,
    count_shuffles_with_column,
    collect_sorted_tuples,
)


def test_categories_are_shuffled_twice_and_duplicate_contracts_count_once(spark):
    day = datetime(2025, 6, 1)
    defaults = {
        "service": "Obras",
        "dateofgrant": day,
        "amounttopay": 5,
        "grant_year": 2025,
    }
    awards = [
        (9, None),
        (9, day),
        (9, day),
        (100_001, None),
        (100_002, None),
        (None, day),
    ]
    df = frame(
        spark,
        CONTRACTS,
        [
            defaults | {"contractid": contract_id, "cancellationdate": cancelled_at}
            for contract_id, cancelled_at in awards
        ],
    )
    report = build_share_report(df, GOVERNOR_TERMS[-1:], ["service"])
    assert count_shuffles_with_column("category", get_physical_plan(report)) == 2
    actual = collect_sorted_tuples(
        report, "amount", "contracts", "cancelled", "contract_ids", "cancelled_ids"
    )
    assert actual == [(25.0, 3, 1, ["100001", "100002", "9"], ["9"])]
