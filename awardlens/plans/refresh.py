"""Merge landed downloads into the raw table and clean the changed data."""

import logging
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlens.functions.binding import any_of
from awardlens.functions.numbers import count_sum
from awardlens.operators.fetches import WINDOW, get_fetch_status
from awardlens.operators.further import infer_field_kinds
from awardlens.operators.pages import (
    INHERITED_COLUMNS,
    PAGE_KEY,
    deduplicate_pages,
    extract_page_records,
)
from awardlens.operators.refresh import (
    COVERAGE_COLUMN,
    get_coverage_day,
    build_latest_fetch_lookup,
    add_fetch_coverage,
    add_superseded_flag,
    prefilter_superseded,
    drop_superseded,
)
from awardlens.parallel import run_concurrently
from awardlens.plans.cleaning import (
    DEFAULT_OPTIONS,
    CleaningOptions,
    CleaningReport,
    clean,
)
from awardlens.plans.intake import LandingFolder, PageTable
from awardlens.plans.store import Store
from awardlens.schema import YEAR
from awardlens.session import small_tasks
from awardlens.skew.joins import (
    Lookup,
    as_lookup,
    join_lookup,
    estimate_row_bytes,
    bitmap_prefilter,
)
from awardlens.sources.scratch import (
    observe_metrics,
    scope,
    stash,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)


@scope()
def refresh_raw(store: Store, runs: DataFrame, pages: DataFrame | str) -> list[int]:
    """Apply valid, complete fetches to the raw table as one version, and return the affected years.

    ``pages`` is a landing folder or a table. All other fetches are recorded in ``store.skipped_fetches``
    and leave their dates unchanged. Nothing is written if there are no new pages or fetches.
    """
    source = (
        LandingFolder(store, pages)
        if isinstance(pages, str)
        else PageTable(store, pages)
    )
    with small_tasks(store.spark), store.transaction():
        counts = source.audit()
        is_skipped = ~F.col("usable")
        digest = F.bit_xor(
            F.when(is_skipped, F.xxhash64(*store.skipped_fetches.schema.names))
        )
        status, metrics = materialize_with_metrics(
            get_fetch_status(runs, counts), skipped=digest
        )

        def record_skipped() -> None:
            if metrics["skipped"] != store.catalog.get("skipped_fetches"):
                store.skipped_fetches.replace(status.filter(is_skipped))
                store.catalog.put("skipped_fetches", metrics["skipped"])

        usable = status.filter("usable")
        years, _ = run_concurrently(
            store.spark,
            lambda: apply_fetches(store, usable, counts, source.holding),
            record_skipped,
        )
    return years


@scope()
def apply_fetches(
    store: Store,
    usable: DataFrame,
    counts: DataFrame,
    holding: Callable[[DataFrame], DataFrame],
) -> list[int]:
    """Apply the pending pages in ``counts`` that belong to usable fetches, and return the affected years.

    ``holding(ids)`` returns a superset of the requested pages. Rows superseded by their fetches are
    masked and the new records are appended, so no stored file is rewritten. The log of applied pages
    prevents an old fetch that completes late from overwriting newer ones.
    """
    with store.transaction():
        applied = store.applied_pages.read()
        readable = (
            counts.filter(F.col("items").isNotNull()).select(*PAGE_KEY).distinct()
        )
        pending = (
            readable.join(applied, list(PAGE_KEY), "left_anti")
            .join(usable, "fetch_id")
            .select(*applied.columns)
        )
        pending, metrics = materialize_with_metrics(
            pending,
            size=count_sum(estimate_row_bytes(pending)),
            ids=F.struct(F.min("fetch_id"), F.max("fetch_id")),
            **{
                bound: F.collect_set(F.struct(YEAR, F.unix_date(bound)))
                for bound in WINDOW
            },
        )
        if not (years := sorted({year for year, _ in metrics["window_from"]})):
            return []

        candidate_pages = (
            holding(pending)
            .filter(F.col("fetch_id").between(*metrics["ids"]))
            .select(*PAGE_KEY, "body")
        )
        get_latest_fetches = cache(
            lambda: build_latest_fetch_lookup(
                pending.unionByName(applied.filter(F.col(YEAR).isin(years)))
            )
        )
        fetches = Lookup(pending.select("page_no", *INHERITED_COLUMNS), metrics["size"])
        if not fetches.fits:
            # A large backlog supersedes many of its own records, so resolve the latest fetches before parsing.
            fetches = as_lookup(
                add_fetch_coverage(pending, get_latest_fetches()).select(
                    *fetches.table.columns, COVERAGE_COLUMN
                )
            )
        pages = _join_fetches(candidate_pages, fetches)
        records, latest_fetches, _ = run_concurrently(
            store.spark,
            lambda: _parse_raw_rows(store, pages),
            get_latest_fetches,
            lambda: store.applied_pages.append(pending),
        )
        raw = store.raw
        is_superseded = F.col("_superseded")
        existing_df = raw.read(years, internal=True).filter(
            _date_range_filter(*(metrics[bound] for bound in WINDOW))
        )
        new_df = drop_superseded(records, latest_fetches, "_record_no")
        raw.edit(
            add_superseded_flag(existing_df, latest_fetches).filter(is_superseded),
            store.numbered(new_df),
        )
    log.info("Refreshed the raw years %s", years)
    return years


def _join_fetches(pages: DataFrame, pending: Lookup) -> DataFrame:
    """Return the pending pages with their fetch columns. A large join shares its shuffle with deduplication."""
    if pending.fits:
        return join_lookup(pages, pending, PAGE_KEY)
    return deduplicate_pages(bitmap_prefilter(pages, pending.table, PAGE_KEY)).join(
        pending.table.hint("merge"), list(PAGE_KEY)
    )


def _date_range_filter(
    start_days: list[tuple[int, int]], end_days: list[tuple[int, int]]
) -> Column:
    """Build a predicate for each year's first through last covered day that supports Parquet pushdown."""
    start_by_year = dict(sorted(start_days, reverse=True))
    end_by_year = dict(sorted(end_days))
    ranges = (
        (F.date_from_unix_date(F.lit(day)) for day in (start, end_by_year[year]))
        for year, start in start_by_year.items()
    )
    return any_of([F.col("_day").between(*bounds) for bounds in ranges])


def _parse_raw_rows(store: Store, pages: DataFrame) -> DataFrame:
    """Parse pages into records with a typed column per extra field, evolving the store's schema to match."""
    unresolved_fields = F.array_except(
        F.map_keys("extra"), F.lit(store.intake.settled())
    )
    records = extract_page_records(deduplicate_pages(pages))
    records = records.withColumn("_day", get_coverage_day(records)).withColumn(
        "_record_no", F.monotonically_increasing_id()
    )
    records, metrics = observe_metrics(
        records, unsettled=F.max(F.size(unresolved_fields))
    )
    records = stash(
        prefilter_superseded(records) if COVERAGE_COLUMN in records.columns else records
    )
    if metrics.get["unsettled"]:
        store.intake.admit(infer_field_kinds(pages, store.intake.max_fields))
    return store.intake.with_columns(records)


def refresh_and_clean(
    store: Store,
    runs: DataFrame,
    pages: DataFrame | str,
    rules_path: str | None = None,
    options: CleaningOptions = DEFAULT_OPTIONS,
) -> CleaningReport:
    """Refresh the raw table and clean all stale years, including those left by an interrupted run."""
    refresh_raw(store, runs, pages)
    return clean(store, rules_path, options=options)
