"""Streaming jobs over landed result pages. A fetch must be present in ``runs`` before its pages land."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.operators.fetches import (
    get_fetch_status,
    build_page_aggregates,
    add_page_counts,
)
from awardlens.operators.pages import (
    PAGE_KEY,
    RECORD_COLUMNS,
    deduplicate_pages,
    build_fetch_lookup,
    extract_page_records,
    parse_pages,
    filter_malformed_pages,
)
from awardlens.parallel import run_concurrently
from awardlens.plans.cleaning import DEFAULT_OPTIONS, CleaningOptions, clean
from awardlens.plans.refresh import apply_fetches
from awardlens.plans.store import AUDITED_PAGES, Store
from awardlens.schema import EXTRA, LONG, PROVENANCE, RAW_CONTRACTS, YEAR, struct_of
from awardlens.skew.joins import Lookup, as_lookup, join_lookup, anti_join_selective
from awardlens.sources.partitioned import PartitionedTable, read_parquet
from awardlens.sources.scratch import scope, stash, materialize_with_metrics
from awardlens.streaming.combining import combine_locally
from awardlens.streaming.runner import run_available_now
from awardlens.streaming.sinks import KeyedTable, append_batch, read_batches


@scope()
def ingest_pages(
    pages: DataFrame, runs: DataFrame, path: str, rejects_path: str, checkpoint: str
) -> DataFrame:
    """Append each page's records to the raw table exactly once and return the stored table.

    A ledger in the checkpoint directory tracks the pages of all earlier batches, with no expiry.
    Duplicates within a batch are combined before the shuffle. Malformed pages go to ``rejects_path``.
    """
    fetch_lookup = build_fetch_lookup(runs)
    ledger_path = f"{checkpoint}/seen_pages"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_pages = parse_pages(deduplicate_pages(batch_df))
        batch_pages, id_range = materialize_with_metrics(
            parsed_pages, first=F.min("fetch_id"), last=F.max("fetch_id")
        )
        ledger = read_batches(
            batch_df.sparkSession, ledger_path, batch_df.select(*PAGE_KEY).schema
        )
        seen_pages = ledger.filter(
            (F.col("batch_id") < batch_id)
            & F.col("fetch_id").between(id_range["first"], id_range["last"])
        )
        new_pages = batch_pages.join(seen_pages, list(PAGE_KEY), "left_anti")
        records = extract_page_records(
            join_lookup(new_pages, fetch_lookup, ["fetch_id"])
        ).select(*RECORD_COLUMNS, "extra")
        run_concurrently(
            batch_df.sparkSession,
            lambda: append_batch(records, batch_id, path, YEAR),
            lambda: append_batch(
                filter_malformed_pages(new_pages), batch_id, rejects_path
            ),
            lambda: append_batch(new_pages.select(*PAGE_KEY), batch_id, ledger_path),
        )

    run_available_now(pages, checkpoint, write_batch)
    stored_df = read_parquet(
        pages.sparkSession, path, struct_of(RAW_CONTRACTS, PROVENANCE, extra=EXTRA)
    )
    return stored_df.select(*RECORD_COLUMNS, "extra")


def refresh_and_clean(
    pages: DataFrame,
    runs: DataFrame,
    store: Store,
    checkpoint: str,
    rules_path: str | None = None,
    options: CleaningOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Apply each fetch in the batch that completes it, clean its year and return the cleaned table.

    Pending pages are staged in a table in the checkpoint directory instead of in streaming state, so a fetch
    can be any size. Counts are computed on arrival. Once a fetch is applied, only its counts are retained.
    """
    counts_path = f"{checkpoint}/page_counts"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        pages_with_counts = add_page_counts(batch_df)
        staging_schema = struct_of(pages_with_counts.schema, batch_id=LONG)
        staging_table = PartitionedTable(
            store.spark, f"{checkpoint}/waiting_pages", staging_schema, "batch_id"
        )
        staging_table.finish_rewrite()
        append_batch(pages_with_counts, batch_id, staging_table.path)
        batch_counts = staging_table.read([batch_id]).select(*AUDITED_PAGES.names)
        append_batch(batch_counts, batch_id, counts_path)

        applied_ids = store.applied_pages.read().select("fetch_id").distinct()
        applied_counts = read_batches(store.spark, counts_path, AUDITED_PAGES).join(
            applied_ids, "fetch_id", "left_semi"
        )
        all_counts = (
            staging_table.read()
            .select(*applied_counts.columns)
            .unionByName(applied_counts)
        )
        status = get_fetch_status(
            *(
                df.join(batch_counts, "fetch_id", "left_semi")
                for df in (runs, all_counts)
            )
        )
        usable_fetches = stash(status.filter("usable"))
        apply_fetches(
            store, usable_fetches, staging_table.read(), lambda _: staging_table.read()
        )
        _remove_applied_pages(
            staging_table, as_lookup(usable_fetches.select("fetch_id"))
        )
        clean(store, rules_path, options=options)

    if not run_available_now(pages, checkpoint, write_batch):
        # No batch runs without new pages, but the initial state or the rules may still have changed.
        clean(store, rules_path, options=options)
    return store.cleaned()


def _remove_applied_pages(
    staging_table: PartitionedTable, applied_fetches: Lookup
) -> None:
    """Delete the pages of applied fetches by rewriting the affected batch partitions."""
    applied_pages = join_lookup(
        staging_table.read().select("fetch_id", "batch_id"),
        applied_fetches,
        ["fetch_id"],
        "left_semi",
    )
    if batch_ids := [
        batch_id
        for (batch_id,) in applied_pages.select("batch_id").distinct().collect()
    ]:
        staging_table.rewrite(
            anti_join_selective(
                staging_table.read(batch_ids), applied_fetches, ["fetch_id"]
            ),
            batch_ids,
        )


def track_progress(pages: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Maintain delivery, distinct page and record counts per fetch and return the stored table."""
    deliveries = pages.select("fetch_id", "landed_at")
    page_counts = add_page_counts(pages).select(*PAGE_KEY, "announced", "items")
    distinct_pages = combine_locally(page_counts).dropDuplicates(list(PAGE_KEY))
    progress = (
        deliveries.unionByName(distinct_pages, allowMissingColumns=True)
        .groupBy("fetch_id")
        .agg(
            F.count("landed_at").alias("deliveries"),
            *build_page_aggregates(),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )
    table = KeyedTable(pages.sparkSession, path, progress.schema, ["fetch_id"])
    run_available_now(progress, checkpoint, table.upsert, "update")
    return table.read()
