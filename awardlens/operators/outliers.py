"""Detect outlier amounts within each group using the median and median absolute deviation (MAD)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlens.operators.spellings import get_match_key
from awardlens.schema import YEAR
from awardlens.skew.joins import GROUP_LIMIT, Lookup, as_lookup, join_lookup
from awardlens.skew.medians import median_and_mad, weighted_median_and_mad
from awardlens.sources.scratch import stash

# Scales a MAD to the standard deviation of normally distributed amounts.
MAD_SCALE = 1.4826

BY_CONTRACTOR = ("contractor",)
SCORE_COLUMNS = (
    "amount",
    "median_amount",
    "mad",
    "mad_scaled",
    "abs_dev",
    "robust_z",
    "n_obs",
)


def robust_z(amount: Column, median: Column, mad: Column) -> Column:
    """Return the absolute deviation from the median in scaled MADs, or null if the MAD is 0."""
    return F.try_divide(F.abs(amount - median), mad * MAD_SCALE)


@dataclass(frozen=True)
class OutlierConfig:
    """Outlier detection settings, including the minimum amount, minimum group size and z-score threshold."""

    floor: int = 10_000
    min_rows: int = 3
    threshold: float = 3.5
    group_limit: int = GROUP_LIMIT

    def eligible(self, df: DataFrame, amount_col: str = "amounttopay") -> DataFrame:
        """Filter to rows at or above ``floor`` and add ``amount`` as a double."""
        return df.filter(F.col(amount_col) >= self.floor).withColumn(
            "amount", F.col(amount_col).cast("double")
        )

    def contractor_amounts(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the ``contractor`` key, ``amount`` and ``extra_cols`` from the eligible rows.

        The result is materialized because both the statistics and scoring steps read it.
        """
        keyed_df = self.eligible(df).withColumn(
            "contractor", get_match_key(df, "contractors")
        )
        return stash(keyed_df.select("contractor", "amount", *extra_cols))

    def stats(
        self, amounts_df: DataFrame, keys: Sequence[str] = BY_CONTRACTOR
    ) -> DataFrame:
        """Compute the count, exact median, MAD and scaled MAD of each group with at least ``min_rows`` rows."""
        return self._with_enough_rows(
            median_and_mad(amounts_df, keys, self.group_limit), keys
        )

    def weighted_stats(
        self, amounts_df: DataFrame, keys: Sequence[str] = BY_CONTRACTOR
    ) -> DataFrame:
        """Compute :meth:`stats` from materialized amounts that each represent ``weight`` rows."""
        weights_df = amounts_df.select(*keys, "amount", "weight")
        return self._with_enough_rows(
            weighted_median_and_mad(weights_df, keys, self.group_limit), keys
        )

    def approximate_stats(
        self,
        amounts_df: DataFrame,
        keys: Sequence[str] = BY_CONTRACTOR,
        accuracy: int = 1000,
    ) -> DataFrame:
        """Approximate :meth:`stats` using fixed-size quantile sketches, with rank error up to ``1 / accuracy``."""
        medians_df = amounts_df.groupBy(*keys).agg(
            F.count("*").alias("n_obs"),
            F.percentile_approx("amount", 0.5, accuracy).alias("median_amount"),
        )
        joined_df = join_lookup(
            amounts_df,
            as_lookup(medians_df.filter(F.col("n_obs") >= self.min_rows)),
            keys,
        )
        mad = F.percentile_approx(
            F.abs(F.col("amount") - F.col("median_amount")), 0.5, accuracy
        )
        return self._with_enough_rows(
            joined_df.groupBy(*medians_df.columns).agg(mad.alias("mad")), keys
        )

    def _with_enough_rows(self, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
        return stats.filter(F.col("n_obs") >= self.min_rows).select(
            *keys,
            "n_obs",
            "median_amount",
            "mad",
            (F.col("mad") * MAD_SCALE).alias("mad_scaled"),
        )

    def is_outlier(self, amount: Column, median: Column, mad: Column) -> Column:
        """Return whether the robust z-score exceeds the threshold; false if the score is null."""
        return F.coalesce(robust_z(amount, median, mad) > self.threshold, F.lit(False))

    def flag(
        self,
        amounts_df: DataFrame,
        keys: Sequence[str] = BY_CONTRACTOR,
        stats: Lookup | None = None,
    ) -> DataFrame:
        """Return the outlier rows with their scores. By default, ``stats`` is computed from ``amounts_df``."""
        amount = F.col("amount")
        median = F.col("median_amount")
        mad = F.col("mad")
        return (
            join_lookup(
                amounts_df, stats or as_lookup(self.stats(amounts_df, keys)), keys
            )
            .filter(self.is_outlier(amount, median, mad))
            .withColumns(
                {
                    "abs_dev": F.abs(amount - median),
                    "robust_z": robust_z(amount, median, mad),
                }
            )
        )


DEFAULT_OUTLIER_CONFIG = OutlierConfig()


def format_outlier_report(outliers_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Project outliers to the published report schema, casting the contract id to a string."""
    contract_id = F.col("contractid").cast("string").alias("contract_id")
    return outliers_df.select("contractor", contract_id, *SCORE_COLUMNS, *extra_cols)


def find_service_outliers(
    df: DataFrame, config: OutlierConfig = DEFAULT_OUTLIER_CONFIG
) -> DataFrame:
    """Find outlier amounts per service and year. This also covers contractors with few rows."""
    keys = ["service_key", YEAR]
    output_cols = [*keys, "contractid", "contractors", "amounttopay"]
    amounts_df = stash(
        config.eligible(df)
        .withColumn("service_key", get_match_key(df, "service"))
        .select(*output_cols, "amount")
    )
    return config.flag(amounts_df, keys).select(
        *output_cols, "n_obs", "median_amount", "mad", "robust_z"
    )


def find_flat_fee_outliers(
    df: DataFrame, config: OutlierConfig = DEFAULT_OUTLIER_CONFIG
) -> DataFrame:
    """Find amounts that differ from a contractor's majority fee, where a MAD of 0 leaves the z-score undefined."""
    amounts_df = config.contractor_amounts(df, "contractid", "amounttopay")
    flat_fees_df = (
        amounts_df.groupBy("contractor", "amounttopay")
        .agg(F.count("*").alias("rows"))
        .groupBy("contractor")
        .agg(
            F.max_by("amounttopay", "rows").alias("usual_amount"),
            F.sum("rows").alias("n_obs"),
            F.max("rows").alias("usual_rows"),
        )
        .filter(
            (F.col("n_obs") >= config.min_rows)
            & (F.col("usual_rows") * 2 > F.col("n_obs"))
        )
    )
    ratio = F.try_divide("amount", F.col("usual_amount").cast("double"))
    return (
        join_lookup(amounts_df, as_lookup(flat_fees_df), BY_CONTRACTOR)
        .filter(F.col("amounttopay") != F.col("usual_amount"))
        .select(
            "contractor",
            "contractid",
            "amounttopay",
            "usual_amount",
            "n_obs",
            ratio.alias("ratio"),
        )
    )


def compute_amount_quantiles(
    df: DataFrame, config: OutlierConfig = DEFAULT_OUTLIER_CONFIG, accuracy: int = 5000
) -> DataFrame:
    """Compute approximate p50, p90 and p99 and the count of amounts below ``floor`` per year and service group."""
    amount = F.col("amounttopay")
    grouped = df.filter(amount.isNotNull()).groupBy(
        YEAR, get_match_key(df, "servicegroup").alias("group_key")
    )
    quantiles = F.percentile_approx(amount.cast("double"), [0.5, 0.9, 0.99], accuracy)
    return grouped.agg(
        F.count("*").alias("n_obs"),
        F.count_if(amount < config.floor).alias("below_floor"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ),
    )
