"""Predict the probability that a review ends in a fix or a drop, using logistic regression on past decisions."""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlens.models.holdout import Evaluation, is_held_out
from awardlens.operators.spellings import get_match_key
from awardlens.parallel import run_concurrently
from awardlens.plans.outcome import report_run
from awardlens.skew.joins import as_lookup, join_lookup
from awardlens.sources.scratch import stash, materialize_with_metrics


def _build_features() -> dict[str, Column]:
    """Build feature expressions that indicate a suspicious amount. :func:`add_features` fills nulls with 0."""
    amount = F.col("amounttopay")
    features = {
        "is_positive": amount > 0,
        "is_whole_thousands": (amount > 0) & (amount % 1000 == 0),
        "is_not_on_file": amount.isNotNull() & F.col("rows_at_amount").isNull(),
        "is_on_file_twice": F.col("rows_at_amount") > 1,
        "is_amended": F.col("contract_rows") > 1,
    }
    for peer_group in ("contractor", "service"):
        log_deviation = F.abs(F.log10(amount) - F.col(f"{peer_group}_digits"))
        features[f"{peer_group}_gap"] = F.when(log_deviation > 3, 3.0).otherwise(
            log_deviation
        )
        features[f"is_far_from_{peer_group}"] = log_deviation > 1.75
    return features


def add_features(cases: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add feature columns to review cases with ``contractid``, ``normalized_contractors`` and ``amounttopay``."""
    # Rounding log amounts to two decimals leaves under 2000 distinct values, which bounds the median's memory use.
    facts = stash(
        contracts.select(
            "contractid",
            "amounttopay",
            get_match_key(contracts, "contractors").alias("contractor"),
            get_match_key(contracts, "service").alias("service"),
            F.round(F.log10("amounttopay"), 2).alias("digits"),
        )
    )

    matched_facts = join_lookup(
        facts,
        as_lookup(cases.select("contractid").distinct()),
        ["contractid"],
        "left_semi",
    )
    summaries = {
        ("contractid",): matched_facts.groupBy("contractid").agg(
            F.count("*").alias("contract_rows"), F.max("service").alias("service")
        ),
        ("contractid", "amounttopay"): matched_facts.groupBy(
            "contractid", "amounttopay"
        ).agg(F.count("*").alias("rows_at_amount")),
        ("contractor",): facts.groupBy("contractor").agg(
            F.median("digits").alias("contractor_digits")
        ),
        ("service",): facts.groupBy("service").agg(
            F.median("digits").alias("service_digits")
        ),
    }
    lookups = run_concurrently(
        contracts.sparkSession,
        *(partial(as_lookup, summary) for summary in summaries.values()),
    )
    enriched = cases.withColumn("contractor", F.col("normalized_contractors"))
    for join_keys, lookup in zip(summaries, lookups):
        enriched = join_lookup(enriched, lookup, join_keys, "left")
    features = (
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
        for name, value in _build_features().items()
    )
    return enriched.select(*cases.columns, *features)


def train(features_df: DataFrame, path: str) -> None:
    """Fit the model on cases with feature columns and a ``needs_correction`` label, and save it.

    One all-zero example per class is added as a prior, so training succeeds even if the decision
    log is empty or contains only one class.
    """
    feature_names = list(_build_features())
    train_df = features_df.select(
        F.col("needs_correction").cast("double").alias("label"), *feature_names
    )
    classes = features_df.sparkSession.range(2, numPartitions=1)
    prior = classes.select(
        F.col("id").cast("double"), *(F.lit(0.0) for _ in feature_names)
    )
    regression = LogisticRegression(
        family="binomial", regParam=0.005, maxIter=30, tol=1e-4
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_names, outputCol="features"),
            regression,
        ]
    )
    pipeline.fit(train_df.union(prior)).write().overwrite().save(path)


def score(features_df: DataFrame, path: str) -> DataFrame:
    """Add a ``risk`` column to the output of :func:`add_features` using the saved model."""
    scored = PipelineModel.load(path).transform(features_df)
    return scored.select(
        *features_df.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def evaluate(decisions: DataFrame, contracts: DataFrame, path: str) -> Evaluation:
    """Fit on the training split and score the holdout set. The metric is the area under the ROC curve."""
    labelled = decisions.filter(
        F.col("contractid").isNotNull() & F.col("verdict").isin("ok", "fix", "drop")
    )
    needs_correction = (F.col("verdict") != "ok").alias("needs_correction")
    cases = labelled.select(
        "review_id",
        "contractid",
        "normalized_contractors",
        "amounttopay",
        needs_correction,
    )
    features_df = stash(add_features(cases, contracts))
    train(features_df.filter(~is_held_out()), path)
    predictions = score(features_df.filter(is_held_out()), path).select(
        "review_id", "contractid", "needs_correction", "risk"
    )
    predictions, metrics = materialize_with_metrics(
        predictions, outcomes=F.collect_set("needs_correction")
    )
    auc = None
    if len(metrics["outcomes"]) == 2:
        eval_df = predictions.withColumn(
            "label", F.col("needs_correction").cast("double")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(eval_df)
    report_run(contracts.sparkSession, path, {"held_out_area_under_roc": auc})
    return Evaluation(predictions, auc)
