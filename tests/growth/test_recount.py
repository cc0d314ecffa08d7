"""Tests for recomputing spelling counts when there are too many keys to broadcast."""

from awardlens.operators.recount import (
    recompute_canonical_spellings,
    compute_frequency_deltas,
)
from awardlens.operators.spellings import add_match_keys, count_spellings
from awardlens.schema import CONTRACTS
from awardlens.sources.scratch import stash
from tests.support import (
    frame,
    get_physical_plan,
    count_shuffles_with_column,
    collect_sorted_tuples,
)


def test_deltas_shuffle_once_and_recompute_shuffles_twice(spark_without_broadcast):
    def create_awards(*names: str):
        rows = [{"contractors": name, "grant_year": 2024} for name in names]
        return add_match_keys(frame(spark_without_broadcast, CONTRACTS, rows))

    spelling_counts = stash(
        count_spellings(create_awards("Acme", "Acme", "ACME", "Beta"))
    )
    deltas = compute_frequency_deltas(create_awards("Acme"), create_awards("ACME"))
    result_df = recompute_canonical_spellings(spelling_counts, stash(deltas))
    assert (
        count_shuffles_with_column("norm_value", get_physical_plan(deltas)) == 1
        and count_shuffles_with_column("norm_value", get_physical_plan(result_df)) == 2
    )
    contractors_df = result_df.filter("column_name = 'contractors'")
    assert collect_sorted_tuples(
        contractors_df, "canonical_before", "canonical_after", "respelled_rows"
    ) == [("Acme", "ACME", 2)]
