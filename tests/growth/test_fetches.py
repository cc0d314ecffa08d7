"""Tests for applying fetches when there are too many to broadcast."""

from awardlens.plans.refresh import refresh_raw
from awardlens.plans.store import Store
from awardlens.sources.landing import land_pages, read_pages
from tests.support import (
    fetch_pages,
    fetch_runs,
    page,
    record,
    recorded_writes,
    count_shuffles_with_column,
    collect_sorted_tuples,
    values,
)


def test_page_bodies_are_shuffled_once_and_records_are_not_shuffled(
    spark_without_broadcast, tmp_path
):
    spark = spark_without_broadcast
    store = Store(spark_without_broadcast, str(tmp_path))
    runs = fetch_runs(spark, {"fetch_id": 1}, {"fetch_id": 2, "date_from": "01/06"})
    older_page = page(1, 1, 2, record(1, "2024-02-01"), record(2, "2024-07-01"))
    newer_page = page(2, 1, 1, record(3, "2024-08-01"))
    with recorded_writes() as plans:
        refresh_raw(store, runs, fetch_pages(spark, older_page, newer_page, older_page))
    assert values(store.raw.read(), "contractid") == [1, 3]
    assert (
        count_shuffles_with_column(
            "page_no",
            *(plan for plan in plans if "item_no#" in plan and "body#" in plan)
        )
        == 2
    )
    assert not count_shuffles_with_column("contractnumber", *plans)


def test_compressed_and_uncompressed_pages_read_identically(spark, tmp_path):
    pages = fetch_pages(spark, page(1, 1, 1, record(1, "2024-02-01")))
    land_pages(pages, str(tmp_path))
    land_pages(pages, str(tmp_path), compressed=True)
    assert (
        list(tmp_path.glob("*.gz"))
        and collect_sorted_tuples(read_pages(spark, str(tmp_path)))
        == collect_sorted_tuples(pages) * 2
    )
