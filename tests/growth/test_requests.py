"""Tests for matching search requests when there are too many to broadcast."""

from awardlens.operators.search import match_requests
from awardlens.schema import CONTRACTS, SEARCH_REQUESTS, TEXT, struct_of
from tests.support import (
    frame,
    create_session_with_broadcast_limit,
    count_rows_shuffled,
    collect_sorted_tuples,
)


def test_only_rows_matching_requested_labels_are_shuffled(spark):
    session = create_session_with_broadcast_limit(spark, 20_000)
    awards = [
        {"contractid": i, "contractors": f"Firm {i}", "entityid": i}
        for i in range(1000)
    ]
    label_requests = [
        {"request_id": i, "contractors": f"Firm {i}"} for i in range(0, 1000, 10)
    ]
    requests = frame(
        session,
        struct_of(SEARCH_REQUESTS, contractors=TEXT),
        [*label_requests, {"request_id": 7, "entityid": 7}],
    )
    matched_df = match_requests(
        frame(session, CONTRACTS, awards), requests, "request_id"
    )
    assert count_rows_shuffled(matched_df, "contractid") == 100
    assert collect_sorted_tuples(matched_df, "request_id", "contractid") == sorted(
        (i, i) for i in [7, *range(0, 1000, 10)]
    )
