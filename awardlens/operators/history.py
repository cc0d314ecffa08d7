"""Build each contract's version history (SCD Type 2) from successive fetches.

Snapshots are never materialized. A row is valid from its own fetch until the next one that covers its
date, so it contributes two deltas to its contract's measures. Running sums of the deltas give every version.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from awardlens.functions.dates import parse_timestamp
from awardlens.functions.numbers import money_sum
from awardlens.operators.fetches import FETCH_SCOPE, PRECEDENCE, WINDOW
from awardlens.schema import MONEY_SUM
from awardlens.skew.joins import as_lookup, join_lookup
from awardlens.sources.scratch import stash

_DAY_KEY = (*FETCH_SCOPE, "day")
_MEASURE_COLUMNS = ("row_count", "amount", "cancellations")


def build_contract_versions(
    baseline: DataFrame, records: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return one row per contract and state in which its row count, amount or cancellation status changed.

    ``baseline`` is the initial state; each of the usable ``fetches`` then overwrites the dates it covers
    with its ``records``. A version is valid from its fetch's start time until that of the next version.
    """
    contract_window = Window.partitionBy("contractid").orderBy("state")
    running_totals = {
        name: F.sum(name).over(contract_window) for name in _MEASURE_COLUMNS
    }
    measures = F.struct(
        running_totals["row_count"].alias("row_count"),
        running_totals["amount"].cast(MONEY_SUM).alias("amount"),
        (running_totals["cancellations"] > 0).alias("cancelled"),
    )
    states = _compute_state_deltas(baseline, records, fetches).select(
        "contractid", "state", measures.alias("now")
    )
    versions = states.withColumn("before", F.lag("now").over(contract_window)).filter(
        ~F.col("now").eqNullSafe(F.col("before"))
    )
    change_kind = (
        F.when(F.col("state").isNull(), "stored")
        .when(F.coalesce("before.row_count", F.lit(0)) == 0, "added")
        .when(F.col("now.row_count") == 0, "removed")
        .otherwise("changed")
    )
    return versions.select(
        "contractid",
        F.row_number().over(contract_window).alias("version_no"),
        change_kind.alias("change_kind"),
        "state.fetch_id",
        F.col("state.started_at").alias("valid_from"),
        F.lead("state.started_at").over(contract_window).alias("valid_to"),
        "now.*",
    )


def _compute_state_deltas(
    baseline: DataFrame, records: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Compute the net change in each contract's measures per ``state`` (a fetch, or null for the baseline)."""
    day = parse_timestamp("dateofgrant").cast("date").alias("day")
    state = F.when(F.col("fetch_id").isNotNull(), F.struct(*PRECEDENCE)).alias("state")
    subtotals = stash(
        baseline.unionByName(records, allowMissingColumns=True)
        .filter(F.col("contractid").isNotNull())
        .groupBy("contractid", F.struct(*FETCH_SCOPE, day, state).alias("origin"))
        .agg(
            F.count("*").alias("row_count"),
            money_sum("amounttopay").alias("amount"),
            F.count(parse_timestamp("cancellationdate")).alias("cancellations"),
        )
    )
    next_fetches = as_lookup(
        _find_next_covering_fetch(subtotals.select("origin.*").distinct(), fetches)
    )
    signed_states = F.stack(
        F.lit(2), F.col("origin.state"), F.lit(1), F.col("ended_by"), F.lit(-1)
    )
    deltas = join_lookup(subtotals, next_fetches, ["origin"], "left").select(
        "*", signed_states.alias("state", "sign")
    )
    effective_deltas = deltas.filter((F.col("sign") > 0) | F.col("state").isNotNull())
    sums = (F.sum(F.col(name) * F.col("sign")).alias(name) for name in _MEASURE_COLUMNS)
    return effective_deltas.groupBy("contractid", "state").agg(*sums)


def _find_next_covering_fetch(origins: DataFrame, fetches: DataFrame) -> DataFrame:
    """For each agency, year, day and state, find the next fetch that covers that day, if any."""
    days = F.explode(F.sequence(*WINDOW)).alias("day")
    fetch_days = fetches.select(
        *FETCH_SCOPE, days, F.struct(*PRECEDENCE).alias("state")
    )
    # Sort newest first, with each origin ahead of its own fetch, so its frame contains only later fetches.
    desc_window = Window.partitionBy(*_DAY_KEY).orderBy(
        F.desc("state"), F.col("cover").isNotNull()
    )
    next_fetch = F.last("cover", ignorenulls=True).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = origins.dropna(subset=_DAY_KEY).unionByName(
        fetch_days.withColumn("cover", F.col("state")), allowMissingColumns=True
    )
    superseded = timeline.withColumn("ended_by", next_fetch).filter(
        F.col("cover").isNull() & F.col("ended_by").isNotNull()
    )
    return superseded.select(F.struct(*origins.columns).alias("origin"), "ended_by")
