"""Test removing a few duplicate rows from a wide table without shuffling the rest. All pages are synthetic."""

import pytest
from pyspark.sql import functions as F

from awardlens.operators.pages import materialize_distinct_pages
from awardlens.skew import joins
from awardlens.skew.joins import as_lookup, anti_join_selective
from awardlens.sources.scratch import stash
from tests.support import frame, collect_sorted_tuples

PAGES_SCHEMA = "fetch_id long, page_no int, body string"
UNIQUE_PAGES = [
    (fetch_id, page_no, f"page {page_no} of {fetch_id}")
    for fetch_id in range(20)
    for page_no in range(1, 6)
]


@pytest.fixture(params=["spark", "spark_without_broadcast"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "pages",
    [[], UNIQUE_PAGES, [*UNIQUE_PAGES, *UNIQUE_PAGES[::7], *[(99, 1, None)] * 500]],
    ids=["no pages", "no copies", "copies and a flood of one page"],
)
def test_deduplicates_pages(session, pages):
    deduplicated_df = materialize_distinct_pages(
        frame(session, PAGES_SCHEMA, pages).repartition(5)
    )
    assert deduplicated_df.columns == ["fetch_id", "page_no", "body"]
    assert sorted(collect_sorted_tuples(deduplicated_df)) == sorted(set(pages))


def test_anti_join_retains_bitmap_false_positives(spark_without_broadcast, monkeypatch):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 1)
    rows = [(key, copy_no) for key in [None, *range(300)] for copy_no in (0, 1)]
    excluded_keys = range(0, 300, 7)
    lookup = as_lookup(
        frame(
            spark_without_broadcast,
            "key int",
            [(key,) for key in [None, *excluded_keys]],
        )
    )
    materialized_df = stash(frame(spark_without_broadcast, "key long, copy int", rows))
    actual = collect_sorted_tuples(
        anti_join_selective(materialized_df, lookup, ["key"], F.col("copy") > 0)
    )
    expected = [
        (key, copy_no)
        for key, copy_no in rows
        if key not in excluded_keys or not copy_no
    ]
    assert len(actual) == len(expected) and set(actual) == set(expected)
