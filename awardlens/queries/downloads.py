"""Download queries: ingesting result pages, auditing fetches and merging them into the raw table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from awardlens.operators import fetches
from awardlens.operators.history import build_contract_versions
from awardlens.operators.normalize import normalize
from awardlens.operators.pages import (
    RECORD_COLUMNS,
    build_fetch_lookup,
    profile_fields,
    extract_page_records,
    get_pages_for_fetches,
)
from awardlens.operators.refresh import diff_contracts
from awardlens.operators.search import search, search_unpaged
from awardlens.plans import ingest, refresh
from awardlens.plans.archive import PartitionedPageStore
from awardlens.plans.searching import SearchableTable
from awardlens.queries import inputs
from awardlens.schema import (
    OPTIONAL_COLUMNS,
    RAW_CONTRACTS,
    SEARCH_REQUESTS,
    YEAR,
    struct_of,
)
from awardlens.sources.partitioned import write_table
from awardlens.sources.scratch import new_scratch_path, stash
from awardlens.sources.tables import read_table

FUND_AND_FILING_SEARCHES = (
    {"request_id": 1, "fundid": 100},
    {
        "request_id": 2,
        "fundid": 142,
        "dateofgrantfrom": date(2021, 1, 2),
        "dateofgrantto": date(2025, 1, 1),
    },
    {"request_id": 3, "pconumber": "PCO-22891"},
    {"request_id": 4, "contractingformid": 1},
)


def ingest_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw contracts table from landed JSON pages: one row per record, with its source position."""
    output_dir = new_scratch_path(spark, "ingest")
    landing_dir = inputs.create_landing_folder(spark, data_dir)
    runs_df = read_table(spark, data_dir, "fetch_runs")
    return ingest.ingest_pages(
        landing_dir, runs_df, f"{output_dir}/raw", f"{output_dir}/rejects"
    ).select(*RECORD_COLUMNS)


def union_year_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the yearly files of both schemas into one typed table, tagging each row with its ``origin``."""
    input_dir = inputs.create_yearly_files_folder(spark, data_dir)
    return ingest.write_yearly_files(
        spark, input_dir, new_scratch_path(spark, "all-years")
    ).rows


def fetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch's requested date window and whether its bounds are valid."""
    runs_df = read_table(spark, data_dir, "fetch_runs")
    return fetches.add_fetch_windows(runs_df).select(
        "fetch_id", *fetches.WINDOW, "valid"
    )


def fetch_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and received page and record counts for each fetch."""
    runs_df, pages_df = inputs.read_runs_and_pages(spark, data_dir)
    return fetches.add_audit_columns(runs_df, pages_df).select(
        "fetch_id", *fetches.AUDIT_COLUMNS
    )


def plan_refetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to refetch because their latest fetch is incomplete."""
    return fetches.find_refetch_windows(
        fetches.get_fetch_status(*inputs.read_runs_and_pages(spark, data_dir))
    )


def page_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the record fields and JSON types in each year's pages, to catch schema drift before ingestion."""
    runs_df, pages_df = inputs.read_runs_and_pages(spark, data_dir)
    return profile_fields(get_pages_for_fetches(pages_df, build_fetch_lookup(runs_df)))


def refresh_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the raw table by overwriting the grant dates covered by each complete fetch."""
    store = inputs.create_raw_store(spark, data_dir)
    refresh.refresh_raw(store, *inputs.read_runs_and_pages(spark, data_dir))
    return store.raw.read().select(*RAW_CONTRACTS.names, "fetch_id")


def refresh_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job to merge fetches and clean incrementally, then return the cleaned table."""
    store, rules = inputs.create_store_and_rules(spark, data_dir)
    refresh.refresh_and_clean(
        store, *inputs.read_runs_and_pages(spark, data_dir), rules
    )
    return store.cleaned()


def _load_refresh_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the raw contracts, the records from usable fetches, and the usable fetches."""
    runs_df, pages_df = inputs.read_runs_and_pages(spark, data_dir)
    usable_df = stash(fetches.get_fetch_status(runs_df, pages_df).filter("usable"))
    return (
        read_table(spark, data_dir, "raw_contracts"),
        extract_page_records(
            get_pages_for_fetches(pages_df, build_fetch_lookup(usable_df))
        ),
        usable_df,
    )


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contracts that a refresh would add, remove, reprice or cancel."""
    return diff_contracts(*_load_refresh_inputs(spark, data_dir))


def contract_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history that a refresh overwrites: when each contract was added, repriced, cancelled or removed."""
    return write_table(
        build_contract_versions(*_load_refresh_inputs(spark, data_dir)),
        new_scratch_path(spark, "history"),
    )


def retire_superseded_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages of fully superseded fetches and report what remains of each fetch."""
    runs_df, pages_df = inputs.read_runs_and_pages(spark, data_dir)
    page_store = PartitionedPageStore(spark, new_scratch_path(spark, "shelves"))
    page_store.add(pages_df)
    return page_store.retire(runs_df)


def search_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sorted page of results for each saved search of the register."""
    return search(
        inputs.contracts(spark, data_dir),
        read_table(spark, data_dir, "search_requests"),
    )


def search_indexed_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved searches against files clustered by date, using Bloom filters and a name index."""
    table = SearchableTable.create(
        inputs.contracts(spark, data_dir), new_scratch_path(spark, "searchable")
    )
    return table.search(read_table(spark, data_dir, "search_requests"))


def search_by_fund_and_filing(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[dict] = FUND_AND_FILING_SEARCHES,
) -> DataFrame:
    """Return all contracts matching a fund, contracting form or PCO number, across all downloaded years.

    A request may combine these with any saved search filter.
    """
    contracts_df = normalize(inputs.create_refreshed_store(spark, data_dir).raw.read())
    results_df = search_unpaged(
        contracts_df,
        spark.createDataFrame(requests, struct_of(SEARCH_REQUESTS, OPTIONAL_COLUMNS)),
    )
    output_columns = (
        "contractid",
        "entityid",
        "contractors",
        "dateofgrant",
        "amounttopay",
        YEAR,
    )
    return results_df.select(
        "request_id",
        *output_columns,
        "fundid",
        "contractingformid",
        "pconumber",
        "records_filtered",
    )
