"""Incrementally update canonical spellings from removed and added rows, without rescanning unchanged rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlens.functions.keys import match_key
from awardlens.functions.numbers import weighted_mode, count_sum
from awardlens.operators.spellings import losers, unpivot_spellings
from awardlens.schema import YEAR
from awardlens.skew.joins import bitmap_prefilter

NAME_KEY = ("column_name", YEAR, "norm_value")


def compute_frequency_deltas(removed_df: DataFrame, added_df: DataFrame) -> DataFrame:
    """Compute each spelling's removed occurrences (``lost``) and signed frequency delta (``freq``)."""
    decrements_df, increments_df = (
        unpivot_spellings(df).withColumn("freq", F.lit(sign))
        for df, sign in ((removed_df, -1), (added_df, 1))
    )
    deltas_df = decrements_df.union(increments_df).withColumn(
        "norm_value", F.coalesce("norm_value", match_key("raw_value"))
    )
    grouped = deltas_df.groupBy(*NAME_KEY, "raw_value")
    return grouped.agg(
        F.count_if(F.col("freq") < 0).alias("lost"), F.sum("freq").alias("freq")
    )


def recompute_canonical_spellings(
    frequencies_df: DataFrame, deltas_df: DataFrame
) -> DataFrame:
    """Return each affected key's canonical spelling before and after applying the materialized ``deltas_df``.

    ``frequencies_df`` holds the previous counts; a spelling's signed ``freq`` may span several rows.
    ``respelled_rows`` counts retained rows whose canonical spelling changes, and ``is_shifted`` is false if
    a key's removals and additions cancel out. ``freq`` and ``variants`` reflect the updated counts.
    """
    affected_df = bitmap_prefilter(frequencies_df, deltas_df, NAME_KEY)
    spellings_df = (
        affected_df.withColumn("before", F.col("freq"))
        .unionByName(deltas_df, allowMissingColumns=True)
        .groupBy(*NAME_KEY, "raw_value")
        .agg(
            count_sum("before").alias("before"),
            F.sum("freq").alias("after"),
            F.sum("lost").alias("lost"),
        )
    )

    def get_canonical(freq_col: str) -> Column:
        return F.when(F.sum(freq_col) > 0, weighted_mode("raw_value", freq_col))

    canonical_changed = (F.col("norm_value") != "") & (
        get_canonical("before") != get_canonical("after")
    )
    result_df = spellings_df.groupBy(*NAME_KEY).agg(
        *(
            get_canonical(freq_col).alias(f"canonical_{freq_col}")
            for freq_col in ("before", "after")
        ),
        *(
            F.sum(freq_col).alias(f"rows_{freq_col}")
            for freq_col in ("before", "after")
        ),
        F.when(canonical_changed, F.sum("before") - F.sum("lost"))
        .otherwise(0)
        .alias("respelled_rows"),
        F.bool_or(F.col("before") != F.col("after")).alias("is_shifted"),
        F.max("after").alias("freq"),
        F.count_if(F.col("after") > 0).alias("variants"),
        losers(get_canonical("after")),
        F.count("lost").alias("shifts"),
    )
    return result_df.filter(F.col("shifts") > 0).drop("shifts")
