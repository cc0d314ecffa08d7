"""Exact medians and median absolute deviations (MAD) for groups of any size.

Spark's ``median`` holds a whole group in one task. Here only groups within a size limit are
collected; the median of a larger group is located with a histogram.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlens.functions.binding import let
from awardlens.skew.joins import GROUP_LIMIT, as_lookup, join_lookup, split_large_groups
from awardlens.skew.ranks import magnitude_bucket, values_at_ranks
from awardlens.sources.scratch import stash


def median_and_mad(
    df: DataFrame, keys: Sequence[str], limit: int = GROUP_LIMIT
) -> DataFrame:
    """Compute ``n_obs``, ``median_amount`` and ``mad`` of the double column ``amount`` for each group.

    Neither the keys nor the amounts may be null.
    """
    small_groups, large_groups = split_large_groups(
        df.select(*keys, "amount"), keys, limit
    )
    amounts = F.col("amounts")
    stats = (
        collect_sorted_amounts(small_groups, keys)
        .withColumns(
            {
                "n_obs": F.size(amounts).cast("long"),
                "median_amount": sorted_median(amounts),
            }
        )
        .withColumn("mad", median_abs_deviation(amounts, F.col("median_amount")))
        .drop("amounts")
    )
    if large_groups is None:
        return stats
    return stats.unionByName(
        weighted_median_and_mad(amount_weights(large_groups, keys), keys, limit)
    )


def collect_sorted_amounts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each group's ``amounts`` into a sorted array. Only safe for groups whose size has been checked."""
    return df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("amount")).alias("amounts")
    )


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, averaging the two middle values if its length is even."""
    count = F.size(values)
    return (
        F.get(values, F.shiftright(count - 1, 1))
        + F.get(values, F.shiftright(count, 1))
    ) / 2


def median_abs_deviation(values: Column, centre: Column) -> Column:
    """Return the median absolute deviation of an array's values from ``centre``."""
    return let(
        F.sort_array(F.transform(values, lambda value: F.abs(value - centre))),
        sorted_median,
    )


def amount_weights(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize each group's distinct amounts with their row count as ``weight``."""
    return stash(df.groupBy(*keys, "amount").agg(F.count("*").alias("weight")))


def weighted_median_and_mad(
    weights: DataFrame, keys: Sequence[str], limit: int = GROUP_LIMIT
) -> DataFrame:
    """Compute :func:`median_and_mad` from the output of :func:`amount_weights`, without collecting any group."""
    medians = as_lookup(_weighted_median(weights, keys, "median_amount", limit))
    deviations = join_lookup(weights, medians, keys).withColumn(
        "amount", F.abs(F.col("amount") - F.col("median_amount"))
    )
    return _weighted_median(deviations, [*keys, "median_amount"], "mad", limit)


def _weighted_median(
    weights: DataFrame, keys: Sequence[str], output_column: str, limit: int
) -> DataFrame:
    def contains_midpoint(start: Column, end: Column, total: Column) -> Column:
        return (start * 2 <= total) & (total <= end * 2)

    middle_values = values_at_ranks(
        weights, keys, ["amount"], magnitude_bucket("amount"), contains_midpoint, limit
    )
    median = (F.min("amount") + F.max("amount")) / 2
    return middle_values.groupBy(*keys).agg(
        F.max("total").alias("n_obs"), median.alias(output_column)
    )
