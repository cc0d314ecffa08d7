"""Test the physical plan properties that jobs need to scale to large, skewed input."""

import re
from datetime import date

import pytest

from awardlens.operators.reviews import apply_decisions
from awardlens.operators.search import search
from awardlens.operators.shares import build_share_report
from awardlens.operators.spellings import merge_spellings
from awardlens.operators.terms import GOVERNOR_TERMS
from awardlens.queries import downloads, inputs, names, reports
from awardlens.schema import SEARCH_REQUESTS
from tests.support import (
    frame,
    get_physical_plan,
    recorded_writes,
    collect_sorted_tuples,
)


@pytest.fixture
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


def get_scanned_columns(plan: str) -> set[str]:
    return {
        column
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for column in re.findall(r"(\w+):", schema)
    }


def test_share_report_prunes_columns_and_pushes_down_date_filter(spark, data_dir):
    plan = get_physical_plan(
        build_share_report(
            inputs.contracts(spark, data_dir), GOVERNOR_TERMS[-1:], ["service"]
        )
    )
    assert get_scanned_columns(plan) == {
        "contractid",
        "service",
        "dateofgrant",
        "cancellationdate",
        "amounttopay",
    }
    assert "GreaterThanOrEqual(dateofgrant,2025-01-02" in plan


def test_salted_join_prunes_unused_columns(spark_without_broadcast, data_dir):
    spark = spark_without_broadcast
    reviewed_df = apply_decisions(
        inputs.contracts(spark, data_dir), inputs.decisions(spark, data_dir)
    )
    plan = get_physical_plan(reviewed_df.select("amounttopay"))
    assert "SortMergeJoin" in plan
    assert not get_scanned_columns(plan) & {"service", "entityname", "dateofgrant"}


@pytest.mark.parametrize(
    "query", [reports.top_contractors_per_entity, names.top_name_conflicts]
)
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert (
        plan.count("row_number(), 5, Partial")
        == len(re.findall(r"\) Window\n", plan))
        > 0
    )


def test_spelling_merge_stats_uses_single_scan(spark, data_dir):
    assert (
        get_physical_plan(names.spelling_merge_stats(spark, data_dir)).count(
            "ReadSchema"
        )
        == 1
    )


def test_page_audit_does_not_shuffle_page_bodies(spark, data_dir):
    exchanges = re.findall(
        r"\) Exchange\nInput .*",
        get_physical_plan(downloads.fetch_page_audit(spark, data_dir)),
    )
    assert exchanges and not any("body#" in exchange for exchange in exchanges)


def test_ingestion_shuffles_only_page_ids(spark, data_dir):
    with recorded_writes() as plans:
        downloads.ingest_result_pages(spark, data_dir)
    exchanges = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    assert exchanges and not any(
        "body#" in exchange or "listed#" in exchange for exchange in exchanges
    )


def test_merge_spellings_shuffles_full_rows_once_without_probing(
    spark, spark_without_broadcast, data_dir
):
    with recorded_writes() as plans:
        merged_df = merge_spellings(inputs.contracts(spark_without_broadcast, data_dir))
    assert len(plans) == 2
    exchanges = re.findall(
        r"\) Exchange\nInput .*", "".join([*plans, get_physical_plan(merged_df)])
    )
    (full_row_exchange,) = [
        exchange for exchange in exchanges if "amounttopay#" in exchange
    ]
    assert "_salt#" in full_row_exchange
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        merge_spellings(inputs.contracts(spark, data_dir))
    )


def test_search_pushes_down_filters_to_first_scan_and_dates_to_second(spark, data_dir):
    filters = [
        {"entityid": 1, "dateofgrantfrom": date(2020, 1, 1)},
        {"amountfrom": 10**9},
    ]
    requests = [
        {"request_id": i, "start_row": 0, "page_length": 1, **criteria}
        for i, criteria in enumerate(filters)
    ]
    with recorded_writes() as plans:
        result_df = search(
            inputs.contracts(spark, data_dir), frame(spark, SEARCH_REQUESTS, requests)
        )
    assert re.search(r"PushedFilters: .*EqualTo\(entityid,1\)", plans[-1])
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(amounttopay,1000000000", plans[-1]
    )
    assert (
        f"GreaterThanOrEqual(dateofgrant,{result_df.filter('request_id = 0').first().dateofgrant:%F}"
        in get_physical_plan(result_df)
    )
