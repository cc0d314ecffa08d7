"""Compare each query that has a reference SQL statement against it in four input scenarios."""

from collections.abc import Callable, Iterator
from contextlib import nullcontext
from importlib import import_module

import pytest

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    recorded_writes,
    run_sql,
    collect_sorted_tuples,
)

MODULES = (
    "downloads",
    "cleaning",
    "names",
    "corrections",
    "amounts",
    "reports",
    "updates",
    "streams",
)
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
# One query per call site that joins a lookup table of unknown size.
JOIN_QUERIES = (
    "refetch_changes",
    "search_contracts",
    "clean_all_years",
    "match_key_modes",
    "contractor_networks",
    "outlier_review_queue",
    "outliers_after_review",
    "contractor_concentration",
    "refresh_spelling_votes",
    "refresh_outlier_flags",
    "patch_corrections",
    "screen_watched_contractors",
)


def _iter_queries_with_sql() -> Iterator[tuple[str, tuple[Callable, str]]]:
    for name in MODULES:
        query_module, sql_module = (
            import_module(f"awardlens.queries.{name}{suffix}")
            for suffix in ("", "_sql")
        )
        for query_name, query in vars(query_module).items():
            if getattr(
                query, "__module__", None
            ) == query_module.__name__ and query_name.upper() in vars(sql_module):
                yield query_name, (query, getattr(sql_module, query_name.upper()))


QUERIES = dict(_iter_queries_with_sql())
CASES = [
    (name, register) for register in ("awkward", "sample", "empty") for name in QUERIES
]
CASES += [(name, "unbroadcast") for name in JOIN_QUERIES]


def prefetch(get_fixture: Callable, name: str, register: str) -> Callable:
    session = get_fixture(
        "spark_without_broadcast" if register == "unbroadcast" else "spark"
    )
    data_dir = get_fixture("another_awkward" if register == "unbroadcast" else register)

    def run_query() -> tuple[str, list[str], list[tuple], str]:
        with (
            recorded_writes()
            if register in ("sample", "unbroadcast")
            else nullcontext([])
        ) as plans:
            result_df = QUERIES[name][0](session, data_dir)
        return (
            data_dir,
            result_df.columns,
            collect_sorted_tuples(result_df),
            "".join([*plans, get_physical_plan(result_df)]),
        )

    return run_query


@pytest.mark.parametrize(("name", "register"), CASES)
def test_query_matches_reference_sql(name, register, prefetched):
    data_dir, columns, rows, plan = prefetched
    expected_columns, expected_rows = run_sql(data_dir, QUERIES[name][1])
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert rows or register == "empty"
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
