"""Tests for auditing pages when there are too many new pages to broadcast."""

from awardlens.plans.intake import PageTable
from awardlens.plans.store import Store
from awardlens.sources.scratch import stash
from tests.support import (
    fetch_pages,
    page,
    record,
    recorded_writes,
    count_shuffles_with_column,
    collect_sorted_tuples,
)


def test_incremental_audit_does_not_shuffle_page_bodies(
    spark_without_broadcast, tmp_path
):
    spark = spark_without_broadcast
    store = Store(spark_without_broadcast, str(tmp_path))
    first_page, second_page = (
        page(1, page_no, 2, record(page_no, "2024-02-01")) for page_no in (1, 2)
    )
    PageTable(store, fetch_pages(spark, first_page)).audit()
    all_pages = stash(fetch_pages(spark, first_page, second_page))
    with recorded_writes() as plans:
        counts = PageTable(store, all_pages).audit()
    assert collect_sorted_tuples(counts) == [
        (1, 1, 2, 1),
        (1, 2, 2, 1),
    ] and not count_shuffles_with_column("body", *plans)
