"""Merge fetches into the raw table. It has no primary key, so each fetch overwrites the grant dates it covers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlens.functions.dates import parse_timestamp
from awardlens.functions.numbers import money_sum
from awardlens.operators.fetches import (
    FETCH_SCOPE,
    PRECEDENCE,
    WINDOW,
    get_latest_fetch_by_interval,
)
from awardlens.schema import EARLY_ORIGIN
from awardlens.skew.joins import Lookup, as_lookup, join_lookup, bitmap_anti_join
from awardlens.sources.scratch import stash

COVERAGE_COLUMN = "_reach"


def get_coverage_day(df: DataFrame) -> Column:
    """Return the grant date used to match a raw row to fetches, or null for ``EARLY_ORIGIN`` rows."""
    is_early = (
        F.col("origin").eqNullSafe(EARLY_ORIGIN)
        if "origin" in df.columns
        else F.lit(False)
    )
    return F.when(~is_early, parse_timestamp("dateofgrant").cast("date"))


def build_latest_fetch_lookup(fetches_df: DataFrame) -> Lookup:
    """Build a lookup of the latest usable fetch per date interval, for :func:`add_superseded_flag`."""
    return as_lookup(
        get_latest_fetch_by_interval(fetches_df).toDF(
            *FETCH_SCOPE, "_from", "_to", "_latest"
        )
    )


def add_superseded_flag(
    df: DataFrame, latest_lookup: Lookup, keys_df: DataFrame | None = None
) -> DataFrame:
    """Add a ``_superseded`` flag to raw rows. Expects the result of :func:`get_coverage_day` in ``_day``.

    A row is superseded if a later fetch covers its agency, year and day. Rows without a ``fetch_id``
    are treated as older than every fetch, and rows with a null agency or day are never superseded.
    """
    # A year has at most 366 intervals and they are disjoint, so the range join cannot fan out.
    in_interval = F.col("_day").between(F.col("_from"), F.col("_to"))
    joined_df = join_lookup(
        df, latest_lookup, FETCH_SCOPE, "left", keys_df, in_interval
    )
    latest_fetch = F.col("_latest")
    is_superseded = latest_fetch.isNotNull() & (
        F.col("fetch_id").isNull() | (latest_fetch > F.struct(*PRECEDENCE))
    )
    return joined_df.select(*df.columns, is_superseded.alias("_superseded"))


def drop_superseded(
    records_df: DataFrame, latest_lookup: Lookup, row_id_col: str
) -> DataFrame:
    """Drop rows flagged by :func:`add_superseded_flag` from materialized records with a serial id in ``row_id_col``.

    If the lookup is too large to broadcast, only the columns needed to identify superseded rows are shuffled.
    """
    flagged_df = add_superseded_flag(records_df, latest_lookup)
    if latest_lookup.fits:
        return flagged_df.filter(~F.col("_superseded")).drop("_superseded")
    return bitmap_anti_join(records_df, flagged_df.filter("_superseded"), row_id_col)


def add_fetch_coverage(fetches_df: DataFrame, latest_lookup: Lookup) -> DataFrame:
    """Add :data:`COVERAGE_COLUMN` to the fetches used to build ``latest_lookup``.

    The struct holds the agency, the requested window, and the first and last day for which the fetch is the latest.
    """
    intervals_by_fetch = latest_lookup.table.groupBy(
        F.col("_latest.fetch_id").alias("fetch_id")
    )
    bounds_df = intervals_by_fetch.agg(
        F.min("_from").alias("won_from"), F.max("_to").alias("won_to")
    )
    coverage = F.struct("entityid", *WINDOW, "won_from", "won_to")
    return fetches_df.join(bounds_df, "fetch_id", "left").select(
        *fetches_df.columns, coverage.alias(COVERAGE_COLUMN)
    )


def prefilter_superseded(records_df: DataFrame) -> DataFrame:
    """Drop records identifiable as superseded from their own fetch's :data:`COVERAGE_COLUMN`, without a join.

    If a fetch is not the latest for a day in its window, a later fetch covers that day. The result may
    still contain superseded records.
    """
    coverage = F.col(COVERAGE_COLUMN)
    day = F.col("_day")
    in_fetch_scope = (F.col("entityid") == coverage["entityid"]) & day.between(
        *(coverage[bound] for bound in WINDOW)
    )
    in_latest_range = day.between(coverage["won_from"], coverage["won_to"])
    return records_df.filter(~in_fetch_scope.eqNullSafe(True) | in_latest_range).drop(
        COVERAGE_COLUMN
    )


def mark_superseded(
    existing_df: DataFrame, records_df: DataFrame, fetches_df: DataFrame
) -> DataFrame:
    """Union existing rows with fetched records and add a ``_superseded`` flag based on the usable fetches."""
    candidates_df = existing_df.unionByName(records_df, allowMissingColumns=True)
    with_day_df = candidates_df.withColumn("_day", get_coverage_day(candidates_df))
    return add_superseded_flag(
        with_day_df, build_latest_fetch_lookup(fetches_df), existing_df
    ).drop("_day")


def merge_fetches(
    existing_df: DataFrame, records_df: DataFrame, fetches_df: DataFrame
) -> DataFrame:
    """Return the existing rows and fetched records that are not superseded by a later fetch."""
    return (
        mark_superseded(existing_df, records_df, fetches_df)
        .filter(~F.col("_superseded"))
        .drop("_superseded")
    )


def diff_contracts(
    existing_df: DataFrame, records_df: DataFrame, fetches_df: DataFrame
) -> DataFrame:
    """Return the contracts whose row count, amount or cancellation status :func:`merge_fetches` would change.

    Each row is flagged as present before and/or after the merge, so both states take one pass and one shuffle.
    """
    flagged_df = mark_superseded(
        existing_df.withColumn("was_stored", F.lit(True)), records_df, fetches_df
    )
    exists_before = F.col("was_stored").isNotNull()
    exists_after = ~F.col("_superseded")
    amount = F.col("amounttopay")
    is_cancelled = F.col("is_cancelled")
    contracts_df = (
        flagged_df.filter(F.col("contractid").isNotNull())
        .withColumn("is_cancelled", parse_timestamp("cancellationdate").isNotNull())
        .groupBy("contractid")
        .agg(
            F.count_if(exists_before).alias("rows_before"),
            F.count_if(exists_after).alias("rows_after"),
            money_sum(F.when(exists_before, amount)).alias("amount_before"),
            money_sum(F.when(exists_after, amount)).alias("amount_after"),
            F.bool_or(exists_before & is_cancelled).alias("cancelled_before"),
            F.bool_or(exists_after & is_cancelled).alias("cancelled_after"),
        )
    )
    changed_df = contracts_df.filter(
        "rows_before <> rows_after OR amount_before <> amount_after OR cancelled_before <> cancelled_after"
    )
    change_kind = (
        F.when(F.col("rows_before") == 0, "added")
        .when(F.col("rows_after") == 0, "removed")
        .otherwise("changed")
    )
    return changed_df.select(
        "contractid", change_kind.alias("change_kind"), *contracts_df.columns[1:]
    )


def compute_fetch_retention(status_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Compute each fetch's page count and the number of its rows and days not superseded by a later fetch.

    ``status_df`` comes from ``get_fetch_status`` and ``records_df`` from the usable fetches. A usable fetch is
    ``retired`` if all of its rows and days are superseded, and ``live`` otherwise.
    """
    usable_df = status_df.filter("usable")
    record_dates_df = stash(records_df.select(*FETCH_SCOPE, *PRECEDENCE, "dateofgrant"))
    live_rows_df = (
        merge_fetches(record_dates_df, record_dates_df.limit(0), usable_df)
        .groupBy("fetch_id")
        .agg(F.count("*").alias("live_rows"))
    )
    day_count = F.sum(F.datediff("day_to", "day_from") + 1).cast("int")
    live_days_df = (
        get_latest_fetch_by_interval(usable_df)
        .groupBy("latest.fetch_id")
        .agg(day_count.alias("live_days"))
    )
    counts_df = (
        status_df.join(live_rows_df, "fetch_id", "left")
        .join(live_days_df, "fetch_id", "left")
        .fillna(0, ["live_rows", "live_days"])
    )
    is_live = F.col("live_rows") + F.col("live_days") > 0
    return counts_df.select(
        "fetch_id",
        F.when(~F.col("usable"), "unusable")
        .when(is_live, "live")
        .otherwise("retired")
        .alias("status"),
        (F.col("received_pages") + F.col("bad_pages")).alias("page_count"),
        "live_rows",
        "live_days",
    )
