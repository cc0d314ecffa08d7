"""Tests that sparse deletes and rows reinserted unchanged do not cause a full table shuffle."""

from awardlens.schema import TEXT
from awardlens.sources.versioned import Changes
from tests.support import (
    frame,
    create_session_with_broadcast_limit,
    count_rows_shuffled,
    collect_sorted_tuples,
    values,
)


def test_rows_reinserted_unchanged_cancel_out_before_shuffle(spark):
    session = create_session_with_broadcast_limit(spark, -1)
    unchanged_rows = [(str(i), "kept") for i in range(500)]
    removed_df = frame(
        session,
        "first string, second string",
        [*unchanged_rows, ("a", None), ("ab", "c"), ("d", "d"), ("d", "d")],
    )
    added_df = frame(
        session,
        "first string, second string",
        [*unchanged_rows, (None, "a"), ("a", "bc"), ("d", "d")],
    )
    net_changes = Changes(removed_df, added_df).net("first", "second", by_digest=True)
    assert count_rows_shuffled(net_changes, "second") <= 7
    assert collect_sorted_tuples(net_changes) == [
        ("a", "bc", 1),
        ("a", None, -1),
        ("ab", "c", -1),
        ("d", "d", -1),
        (None, "a", 1),
    ]
