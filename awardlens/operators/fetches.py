"""Derive fetch date windows, audit fetch completeness, and find the latest fetch for each date interval."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from awardlens.functions.dates import parse_day_month
from awardlens.functions.numbers import count_sum
from awardlens.functions.page_bodies import page_counts
from awardlens.operators.pages import PAGE_KEY
from awardlens.schema import YEAR

# A fetch requests a window of award dates for one agency and year.
FETCH_SCOPE = ("entityid", YEAR)
# The order in which fetches supersede each other, regardless of where or when their pages land.
PRECEDENCE = ("started_at", "fetch_id")
WINDOW = ("window_from", "window_to")
AUDIT_COLUMNS = (
    "expected_rows",
    "expected_pages",
    "received_pages",
    "bad_pages",
    "received_rows",
    "first_short_page",
    "complete",
)


def add_fetch_windows(runs: DataFrame) -> DataFrame:
    """Add ``window_from``, ``window_to`` and ``valid``, from each fetch's ``DD/MM`` bounds.

    By default a window ends on 31/12 and starts on 01/01, or on the previous day for a scheduled fetch.
    """
    previous_day = F.date_sub(F.col("started_at").cast("date"), 1)
    default_from = F.when(
        F.col("scheduled"), F.concat_ws("/", F.day(previous_day), F.month(previous_day))
    ).otherwise("01/01")
    start = F.coalesce("date_from", default_from)
    end = F.when(F.col("date_to") != "", F.col("date_to")).otherwise("31/12")
    windows = runs.withColumns(
        {
            name: parse_day_month(bound, F.col(YEAR))
            for name, bound in zip(WINDOW, (start, end))
        }
    )
    return windows.withColumn(
        "valid", F.coalesce(F.col("window_from") <= F.col("window_to"), F.lit(False))
    )


def add_page_counts(pages: DataFrame) -> DataFrame:
    """Add each page's reported row total (``announced``) and record count (``items``), both null if unparseable."""
    if "items" in pages.columns:
        return pages
    return pages.select("*", F.inline_outer(F.array(page_counts("body"))))


def build_page_aggregates() -> list[Column]:
    """Build aggregate expressions over a fetch's deduplicated pages, which must already have page counts."""
    return [
        F.count("items").alias("received_pages"),
        (F.count("page_no") - F.count("items")).alias("bad_pages"),
        count_sum("items").alias("received_rows"),
        F.max(F.when(F.col("page_no") == 1, F.col("announced"))).alias("expected_rows"),
    ]


def add_audit_columns(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Add :data:`AUDIT_COLUMNS`, comparing the total reported on each fetch's first page with what was received.

    Page bodies are reduced to two counts before any shuffle.
    """
    page_stats = (
        add_page_counts(pages).select(*PAGE_KEY, "announced", "items").distinct()
    )
    # Pre-aggregate to one row per distinct page size to bound the join input for fetches with very many pages.
    stats_by_size = page_stats.groupBy("fetch_id", "items").agg(
        *build_page_aggregates(),
        F.min(F.when(F.col("page_no") > 1, F.col("page_no"))).alias("first_page"),
    )
    fetch_stats = (
        runs.join(stats_by_size, "fetch_id", "left")
        .groupBy(*runs.columns)
        .agg(
            F.max("expected_rows").alias("expected_rows"),
            *(
                count_sum(name).alias(name)
                for name in ("received_pages", "bad_pages", "received_rows")
            ),
            F.min(
                F.when(F.col("items") < F.col("page_length"), F.col("first_page"))
            ).alias("first_short_page"),
        )
    )
    expected_rows = F.col("expected_rows")
    pages_needed = F.ceil(
        expected_rows.cast("decimal(20,0)") / F.col("page_length")
    ).cast("long")
    is_complete = (F.col("received_pages") >= F.col("expected_pages")) & (
        F.col("received_rows") >= expected_rows
    )
    return (
        fetch_stats.withColumn(
            "expected_pages",
            F.when(expected_rows.isNotNull(), F.greatest(pages_needed, F.lit(1))),
        )
        .withColumn("complete", F.coalesce(is_complete, F.lit(False)))
        .select(*runs.columns, *AUDIT_COLUMNS)
    )


def get_fetch_status(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each fetch with its window and audit columns. A fetch is ``usable`` if it is valid and complete."""
    return add_fetch_windows(add_audit_columns(runs, pages)).withColumn(
        "usable", F.col("valid") & F.col("complete")
    )


def get_latest_fetch_by_interval(fetches: DataFrame, *extra_cols: str) -> DataFrame:
    """Split each agency's year into intervals (``day_from`` to ``day_to``), each with its ``latest`` fetch.

    ``latest`` is a struct of :data:`PRECEDENCE` and ``extra_cols``. Only the latest fetch of each distinct
    window is collected, so array sizes are bounded by the calendar: a year has at most 366 intervals.
    """
    windows = (
        fetches.groupBy(*FETCH_SCOPE, *WINDOW)
        .agg(F.max(F.struct(*PRECEDENCE, *extra_cols)).alias("fetch"))
        .groupBy(*FETCH_SCOPE)
        .agg(F.collect_list(F.struct("fetch", *WINDOW)).alias("windows"))
    )
    exclusive_ends = F.transform("windows.window_to", lambda day: F.date_add(day, 1))
    boundaries = F.sort_array(F.array_union("windows.window_from", exclusive_ends))

    def build_interval(day: Column, index: Column) -> Column:
        covering_windows = F.filter(
            "windows",
            lambda window: day.between(window["window_from"], window["window_to"]),
        )
        return F.struct(
            day.alias("day_from"),
            F.date_sub(F.get("cuts", index + 1), 1).alias("day_to"),
            F.array_max(covering_windows["fetch"]).alias("latest"),
        )

    intervals = windows.withColumn("cuts", boundaries).select(
        *FETCH_SCOPE, F.inline(F.transform("cuts", build_interval))
    )
    return intervals.filter(F.col("latest").isNotNull())


def find_refetch_windows(fetch_status: DataFrame) -> DataFrame:
    """Return the maximal contiguous date ranges whose latest fetch is incomplete, per agency and year."""
    incomplete = get_latest_fetch_by_interval(
        fetch_status.filter("valid"), "complete"
    ).filter(~F.col("latest.complete"))
    scope_window = Window.partitionBy(*FETCH_SCOPE).orderBy("day_from")
    is_contiguous = F.datediff(
        "day_from", F.lag("day_to").over(scope_window)
    ).eqNullSafe(1)
    return (
        incomplete.withColumn("gap", F.count_if(~is_contiguous).over(scope_window))
        .groupBy(*FETCH_SCOPE, "gap")
        .agg(F.min("day_from").alias("gap_from"), F.max("day_to").alias("gap_to"))
        .select(
            *FETCH_SCOPE,
            "gap_from",
            "gap_to",
            (F.datediff("gap_to", "gap_from") + 1).alias("gap_days"),
        )
    )
