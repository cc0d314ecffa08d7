"""Iterative outlier detection: remove flagged rows and rescore to find outliers masked by larger ones.

A contractor's iteration history consists of the median and MAD of each iteration that removed
rows. A row is removed in the first of those iterations that flags it.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlens.functions.binding import let, drop_row_if_empty
from awardlens.operators.outliers import (
    BY_CONTRACTOR,
    DEFAULT_OUTLIER_CONFIG,
    OutlierConfig,
    robust_z,
)
from awardlens.skew.joins import as_lookup, join_lookup, split_large_groups
from awardlens.skew.medians import (
    amount_weights,
    median_abs_deviation,
    collect_sorted_amounts,
    sorted_median,
    weighted_median_and_mad,
)
from awardlens.sources.scratch import stash


def find_outliers_iteratively(
    df: DataFrame, config: OutlierConfig = DEFAULT_OUTLIER_CONFIG
) -> DataFrame:
    """Return each outlier with its score and the number, median and MAD of the iteration that removed it."""
    amounts_df = config.contractor_amounts(df, "contractid", "amounttopay")
    small_groups_df, large_groups_df = split_large_groups(
        amounts_df.select("contractor", "amount"), BY_CONTRACTOR, config.group_limit
    )
    histories_df = _iterate_in_memory(small_groups_df, config)
    if large_groups_df is not None:
        histories_df = histories_df.unionByName(
            _iterate_with_histograms(large_groups_df, config)
        )
    amount = F.col("amount")
    outlier_iterations = F.filter(
        "passes",
        lambda stats: config.is_outlier(amount, stats["median_amount"], stats["mad"]),
    )
    return (
        join_lookup(amounts_df, as_lookup(histories_df), BY_CONTRACTOR)
        .select(
            "contractor",
            "contractid",
            "amounttopay",
            "amount",
            F.inline(F.slice(outlier_iterations, 1, 1)),
        )
        .withColumn("robust_z", robust_z(amount, F.col("median_amount"), F.col("mad")))
        .drop("amount")
    )


def _build_iteration_stats(iteration: Column, median: Column, mad: Column) -> Column:
    return F.struct(
        iteration.alias("round_no"), median.alias("median_amount"), mad.alias("mad")
    )


def _iterate_in_memory(df: DataFrame, config: OutlierConfig) -> DataFrame:
    """Run all iterations for small contractor groups on sorted amount arrays, using a single shuffle."""

    def build_state(remaining: Column, history: Column) -> Column:
        return F.struct(remaining.alias("left"), history.alias("passes"))

    def remove_outliers(
        remaining: Column, history: Column, median: Column, mad: Column
    ) -> Column:
        def update_state(inliers: Column) -> Column:
            next_state = build_state(
                inliers,
                F.array_append(
                    history, _build_iteration_stats(F.size(history) + 1, median, mad)
                ),
            )
            # Spark copies the state at every step, so clear the amounts once a contractor has converged.
            return F.when(F.size(inliers) < F.size(remaining), next_state).otherwise(
                build_state(F.array(), history)
            )

        return let(
            F.filter(remaining, lambda amount: ~config.is_outlier(amount, median, mad)),
            update_state,
        )

    def run_iteration(state: Column, _: Column) -> Column:
        remaining = state["left"]
        history = state["passes"]
        next_state = let(
            sorted_median(remaining),
            lambda median: let(
                median_abs_deviation(remaining, median),
                lambda mad: remove_outliers(remaining, history, median, mad),
            ),
        )
        return F.when(F.size(remaining) < config.min_rows, state).otherwise(next_state)

    empty_history = F.array().cast(
        "array<struct<round_no:int,median_amount:double,mad:double>>"
    )
    initial_state = build_state(F.col("amounts"), empty_history)
    # Each iteration before convergence removes at least one amount, so one step per amount is always enough.
    history = F.aggregate("amounts", initial_state, run_iteration)["passes"]
    return collect_sorted_amounts(df, BY_CONTRACTOR).select(
        "contractor", drop_row_if_empty(history).alias("passes")
    )


def _iterate_with_histograms(df: DataFrame, config: OutlierConfig) -> DataFrame:
    """Run one distributed iteration at a time for large contractor groups, skipping those that have converged."""
    median, mad = F.col("median_amount"), F.col("mad")
    is_outlier = config.is_outlier(F.col("amount"), median, mad)
    weights_df = amount_weights(df, BY_CONTRACTOR)
    iteration_dfs = []
    for iteration in count(1):
        stats_df = weighted_median_and_mad(
            weights_df, BY_CONTRACTOR, config.group_limit
        )
        bounds_df = weights_df.groupBy("contractor").agg(
            F.min("amount").alias("low"), F.max("amount").alias("high")
        )
        has_outliers = config.is_outlier(F.col("low"), median, mad) | config.is_outlier(
            F.col("high"), median, mad
        )
        active_lookup = as_lookup(
            stats_df.join(bounds_df, "contractor").filter(
                (F.col("n_obs") >= config.min_rows) & has_outliers
            )
        )
        iteration_dfs.append(
            active_lookup.table.select(
                "contractor",
                _build_iteration_stats(F.lit(iteration), median, mad).alias("one"),
            )
        )
        if not active_lookup.size:
            break
        weights_df = stash(
            join_lookup(weights_df, active_lookup, BY_CONTRACTOR)
            .filter(~is_outlier)
            .select(*weights_df.columns)
        )
    all_iterations_df = reduce(DataFrame.unionByName, iteration_dfs)
    return all_iterations_df.groupBy("contractor").agg(
        F.sort_array(F.collect_list("one")).alias("passes")
    )
