"""Tests for merging spellings when there are too many canonical spellings to broadcast."""

import pytest

from awardlens.operators.spellings import merge_spellings
from tests.support import (
    frame,
    create_session_with_broadcast_limit,
    count_rows_shuffled,
    values,
)


@pytest.mark.parametrize("columns", [["contractors"], ["contractors", "entityname"]])
def test_only_rows_with_non_canonical_spelling_are_shuffled(spark, columns):
    names = [name for i in range(50) for name in [f"Acme {i}"] * 9 + [f"ACME {i}"]]
    schema = "contractors string, entityname string, contractid long, grant_year int"
    df = frame(
        create_session_with_broadcast_limit(spark, -1),
        schema,
        [(name, name, contract_id, 2024) for contract_id, name in enumerate(names)],
    )
    merged_df = merge_spellings(df, columns)
    assert count_rows_shuffled(merged_df, "contractid") == 50
    assert values(merged_df, columns[-1]) == sorted(name.title() for name in names)
