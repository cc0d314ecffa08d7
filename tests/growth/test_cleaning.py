"""Tests for refreshing and cleaning a register whose lookups are too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from awardlens.plans.cleaning import clean
from awardlens.plans.refresh import refresh_raw
from awardlens.plans.store import Store
from awardlens.schema import RAW_CONTRACTS
from tests.support import (
    list_data_files,
    fetch_pages,
    fetch_runs,
    frame,
    page,
    record,
    recorded_writes,
    collect_sorted_tuples,
    values,
)


def test_only_rows_with_non_canonical_spelling_are_written_twice(
    spark_without_broadcast, tmp_path
):
    spark = spark_without_broadcast
    store = Store(spark_without_broadcast, str(tmp_path))
    names_by_year = {
        2023: ["Acme", "Acme", "Bolt"],
        2024: ["Acme", "Acme", "ACME", None],
    }
    rows = [
        {"contractors": name, "grant_year": year}
        for year, names in names_by_year.items()
        for name in names
    ]
    store.load_raw(frame(spark, RAW_CONTRACTS, rows))
    with recorded_writes() as plans:
        report = clean(store, stop_after="merged")
    assert (
        len(
            re.findall(r"ReadSchema: .*(?:amounttopay|contractnumber):", "".join(plans))
        )
        == 2
    )
    expected = (
        [(2023, "Acme")] * 2 + [(2023, "Bolt")] + [(2024, "Acme")] * 3 + [(2024, None)]
    )
    assert (
        collect_sorted_tuples(store.merged.read(), "grant_year", "contractors")
        == expected
    )
    rows_per_write = (
        store.merged.read(internal=True)
        .groupBy(F.substring_index("_file", "/", 1))
        .count()
    )
    assert values(rows_per_write, "count") == [1, 6]
    assert report.merged_names["contractors"]["rows_updated"] == 1
    assert len(list_data_files(store.merged.path)) == len(
        store.merged.read().inputFiles()
    )


def test_long_backlog_keeps_out_of_scope_records_and_columns_of_superseded_records(
    spark_without_broadcast, tmp_path
):
    spark = spark_without_broadcast
    store = Store(spark_without_broadcast, str(tmp_path))
    windows = [
        ("01/02", "30/11"),
        ("01/06", "30/06"),
        ("01/10", "30/11"),
        ("01/10", "30/11"),
    ]
    runs = [
        {
            "fetch_id": fetch_id,
            "date_from": date_from,
            "date_to": date_to,
            "page_length": 10,
        }
        for fetch_id, (date_from, date_to) in enumerate(windows, 1)
    ]
    retained_records = [
        record(1, "2024-02-01"),
        record(2, "2024-09-30"),
        record(3, "2024-12-01"),
        record(4, "undated"),
    ]
    retained_records += [
        record(5, "2024-10-01", EntityId=2),
        record(6, "2024-10-01", EntityId=None),
    ]
    pages = [
        page(
            1,
            1,
            8,
            *retained_records,
            record(7, "2024-06-15"),
            record(8, "2024-10-01", Region="north"),
        ),
        page(2, 1, 1, record(9, "2024-06-01")),
        page(3, 1, 2, record(10, "2024-11-30"), record(11, "2024-03-01")),
        page(4, 1, 1, record(12, "2024-11-30")),
    ]
    refresh_raw(store, fetch_runs(spark, *runs), fetch_pages(spark, *pages))
    assert collect_sorted_tuples(store.raw.read(), "contractid", "region") == [
        (contract_id, None) for contract_id in (1, 2, 3, 4, 5, 6, 9, 11, 12)
    ]


def test_large_files_are_spread_across_tasks_and_config_is_restored(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.set("spark.sql.files.minPartitionNum", "8")
    store = Store(spark, str(tmp_path))
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    digests = F.concat(
        *(F.sha2(F.concat_ws(":", "id", F.lit(salt)), 512) for salt in range(4))
    )
    year = (
        F.when(F.col("id") < 16_000, 2020 + F.col("id") % 4)
        .otherwise(F.col("id") - 16_000 + 1980)
        .cast("int")
    )
    df = spark.range(16_028, numPartitions=1).select(
        digests.alias("contractnumber"), year.alias("grant_year")
    )
    store.load_raw(df.to(RAW_CONTRACTS))
    clean(store, stop_after="merged")
    rows_per_task = (
        store.merged.read(internal=True)
        .groupBy(F.regexp_extract("_file", r"part-(\d+)", 1))
        .count()
    )
    assert (
        max(counts := values(rows_per_task, "count")) < 8_100 and sum(counts) == 16_028
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes
