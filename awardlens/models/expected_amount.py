"""Predict a contract's expected amount using median polish (Tukey, 1977) on log amounts.

The log amount is an intercept plus one effect each for the service, contractor and agency. Each
effect is the median residual after the previous factors, so it is robust to amounts mistyped a
thousand times too large. The model is a table of effects, and scoring takes one join per factor.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlens.models.holdout import Evaluation, is_held_out
from awardlens.operators.spellings import get_match_key
from awardlens.plans.outcome import report_run
from awardlens.skew.joins import join_lookup, lookup_from_materialized
from awardlens.sources.scratch import stash

FACTORS = ("service_level", "contractor_level", "agency_level")
# Residuals beyond a factor of 100 are treated as data entry errors and excluded from the fit.
_TYPO_RESIDUAL = math.log(100)
# Added to each level's row count to shrink the effects of rare levels toward 0.
_SHRINKAGE = 1.0


def _binned_median(value: Column, decimals: int = 2) -> Column:
    """Compute the median of binned log values. Uses one counter per bin, regardless of row count."""
    return F.median(F.floor(value * 10**decimals + 0.5)) / 10**decimals


def _add_factor_levels(rows: DataFrame) -> DataFrame:
    levels = (
        get_match_key(rows, "service"),
        get_match_key(rows, "contractors"),
        F.col("entityid"),
    )
    return rows.withColumns(dict(zip(FACTORS, levels)))


def _add_intercept(rows: DataFrame, path: str) -> DataFrame:
    (intercept,) = rows.sparkSession.read.parquet(f"{path}/base").first()
    return rows.withColumn("fitted", F.lit(intercept).cast("double"))


def _add_factor_effect(rows: DataFrame, factor: str, path: str) -> DataFrame:
    joined = join_lookup(
        rows,
        lookup_from_materialized(rows.sparkSession.read.parquet(f"{path}/{factor}")),
        [factor],
        "left",
    )
    return joined.withColumn(
        "fitted", F.col("fitted") + F.coalesce("effect", F.lit(0.0))
    ).drop("effect")


def train(rows: DataFrame, path: str) -> None:
    """Fit the model on rows with a positive amount and save it."""
    positive_df = _add_factor_levels(rows.filter(F.col("amounttopay") > 0))
    train_df = stash(positive_df.select(*FACTORS, F.log("amounttopay").alias("actual")))
    train_df.agg(_binned_median(F.col("actual")).alias("base")).write.mode(
        "overwrite"
    ).parquet(f"{path}/base")
    train_df = _add_intercept(train_df, path)
    residual = F.col("actual") - F.col("fitted")
    for index, factor in enumerate(FACTORS):
        # Services legitimately differ by orders of magnitude, so skip outlier filtering for the first factor.
        inliers = (
            train_df.filter(F.abs(residual) < _TYPO_RESIDUAL) if index else train_df
        )
        effect = _binned_median(residual) * F.count("*") / (F.count("*") + _SHRINKAGE)
        inliers.groupBy(factor).agg(effect.alias("effect")).write.mode(
            "overwrite"
        ).parquet(f"{path}/{factor}")
        if factor != FACTORS[-1]:
            train_df = _add_factor_effect(train_df, factor, path)


def predict(rows: DataFrame, path: str) -> DataFrame:
    """Add ``expected_amount`` using the saved model. Unseen factor levels have an effect of 0."""
    fitted = _add_intercept(_add_factor_levels(rows), path)
    for factor in FACTORS:
        fitted = _add_factor_effect(fitted, factor, path)
    return fitted.select(*rows.columns, F.exp("fitted").alias("expected_amount"))


def evaluate(rows: DataFrame, path: str) -> Evaluation:
    """Fit on the training split and predict the holdout set. The metric is the median of ``|ln(expected / actual)|``."""
    train(rows.filter(~is_held_out()), path)
    predicted = predict(rows.filter(is_held_out() & (F.col("amounttopay") > 0)), path)
    predictions = stash(
        predicted.select(
            "contractid", "contractors", "service", "amounttopay", "expected_amount"
        )
    )
    (median_error,) = predictions.agg(
        _binned_median(F.abs(F.log("expected_amount") - F.log("amounttopay")), 3)
    ).first()
    report_run(rows.sparkSession, path, {"held_out_median_error": median_error})
    return Evaluation(predictions, median_error)
