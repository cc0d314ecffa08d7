"""Triage of detected outliers for manual review against the signed contracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.operators.outliers import (
    BY_CONTRACTOR,
    DEFAULT_OUTLIER_CONFIG,
    OutlierConfig,
    format_outlier_report,
)
from awardlens.operators.reviews import (
    DECISION_JOIN_KEY,
    filter_matchable_decisions,
    compute_review_outcomes,
)
from awardlens.schema import MONEY
from awardlens.skew.joins import Lookup, as_lookup, join_lookup
from awardlens.sources.scratch import stash


def build_review_queue(
    df: DataFrame,
    decisions_df: DataFrame,
    config: OutlierConfig = DEFAULT_OUTLIER_CONFIG,
) -> DataFrame:
    """Return flagged rows awaiting review: not dropped, and not confirmed or fixed at their current amount."""
    display_columns = [
        "contractid",
        "contractnumber",
        "entityname",
        "dateofgrant",
        "amounttopay",
    ]
    flagged_df = config.flag(config.contractor_amounts(df, *display_columns))
    decision_lookup = as_lookup(
        filter_matchable_decisions(decisions_df)
        .filter(F.col("verdict").isin("ok", "fix", "drop"))
        .select(
            *DECISION_JOIN_KEY,
            "amounttopay",
            (F.col("verdict") == "drop").alias("is_drop"),
        )
        .distinct()
    )
    drop_lookup = Lookup(
        decision_lookup.table.filter("is_drop").select(*DECISION_JOIN_KEY).distinct(),
        decision_lookup.size,
    )
    retained_df = join_lookup(flagged_df, drop_lookup, DECISION_JOIN_KEY, "left_anti")
    pending_df = join_lookup(
        retained_df,
        decision_lookup,
        [*DECISION_JOIN_KEY, "amounttopay"],
        "left_anti",
        keys=flagged_df,
    )
    return pending_df.select(
        "contractor", *display_columns, "median_amount", "robust_z"
    )


def propose_thousandfold_fixes(
    df: DataFrame, config: OutlierConfig = DEFAULT_OUTLIER_CONFIG
) -> DataFrame:
    """Propose fixes for flagged amounts that are within a factor of 10 of the median when divided by 1,000."""
    flagged_df = config.flag(config.contractor_amounts(df, "contractid", "amounttopay"))
    # The median of amounts in cents is a multiple of half a cent, so these bounds are exact.
    median = F.col("median_amount").cast("decimal(20,3)")
    amount = F.col("amounttopay")
    candidates_df = flagged_df.filter(
        F.col("contractid").isNotNull()
        & (F.col("contractor") != "")
        & amount.between(median * 100, median * 10_000)
    )
    return candidates_df.groupBy(
        F.col("contractor").alias("normalized_contractors"),
        "contractid",
        "amounttopay",
        (amount / 1000).cast(MONEY).alias("amounttopay_new"),
        "median_amount",
    ).agg(F.count("*").alias("row_count"))


def outliers_after_review(
    df: DataFrame,
    decisions_df: DataFrame,
    config: OutlierConfig = DEFAULT_OUTLIER_CONFIG,
) -> DataFrame:
    """Detect outliers in the corrected amounts. ``flagged_before`` marks rows that were also outliers before review."""
    outcomes_df = stash(
        compute_review_outcomes(df, decisions_df)
        .filter(F.greatest("amounttopay", "reviewed_amount") >= config.floor)
        .select("contractor", "contractid", "amounttopay", "reviewed_amount", "dropped")
    )
    flagged_df = config.flag(
        config.eligible(outcomes_df.filter(~F.col("dropped")), "reviewed_amount")
    )
    old_stats_df = config.stats(config.eligible(outcomes_df)).select(
        "contractor",
        F.col("median_amount").alias("old_median"),
        F.col("mad").alias("old_mad"),
    )
    old_amount = F.col("amounttopay")
    was_flagged = config.is_outlier(
        F.when(old_amount >= config.floor, old_amount.cast("double")),
        F.col("old_median"),
        F.col("old_mad"),
    )
    joined_df = join_lookup(flagged_df, as_lookup(old_stats_df), BY_CONTRACTOR, "left")
    return format_outlier_report(joined_df, was_flagged.alias("flagged_before"))
