"""Prediction queries. Each trains a model on most of the contract data and scores the holdout set."""

from pyspark.sql import DataFrame, SparkSession

from awardlens.models import expected_amount, review_risk, service_group
from awardlens.queries import inputs
from awardlens.sources.scratch import new_scratch_path


def predict_review_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a fix or drop verdict for each held-out review."""
    contracts_df = inputs.contracts(spark, data_dir)
    decisions_df = inputs.decisions(spark, data_dir)
    return review_risk.evaluate(
        decisions_df, contracts_df, new_scratch_path(spark, "model")
    ).predictions


def predict_service_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the service group for unlabelled and held-out contracts."""
    return service_group.evaluate(
        inputs.contracts(spark, data_dir), new_scratch_path(spark, "model")
    ).predictions


def expected_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the amount of each held-out row from its service, contractor and agency."""
    return expected_amount.evaluate(
        inputs.contracts(spark, data_dir), new_scratch_path(spark, "model")
    ).predictions
