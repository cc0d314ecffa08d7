"""Predict a contract's service group with a decision list (Yarowsky, ACL 1994).

A row's features are its contractor, the words in the contractor's name, its agency and its amount
bucket. Training records each feature's most frequent group and a confidence score; prediction
picks the group of the row's highest-confidence feature. The model grows with the number of
contractors, so it is stored as a table and scored with a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlens.functions.keys import lower_case, match_key
from awardlens.models.holdout import Evaluation, is_held_out
from awardlens.plans.outcome import report_run
from awardlens.skew.joins import join_lookup, lookup_from_materialized
from awardlens.sources.scratch import stash, materialize_with_metrics

# Smoothing term added to a feature's row count, so rare features score lower than frequent ones.
_DOUBT = 1.0


def _build_feature_tokens() -> Column:
    words = F.array_distinct(
        F.regexp_extract_all(lower_case("contractors"), F.lit(r"\p{L}{4,}"), 0)
    )
    return F.concat(
        F.array(
            F.lit("any"),
            F.concat(F.lit("contractor:"), match_key("contractors")),
            F.concat_ws(":", F.lit("agency"), "entityid"),
            F.concat_ws(":", F.lit("amount"), F.floor(F.log2("amounttopay"))),
        ),
        F.coalesce(
            F.transform(words, lambda word: F.concat(F.lit("word:"), word)), F.array()
        ),
    )


def train(labelled_df: DataFrame, path: str) -> None:
    """Train on rows labelled with a ``group_key`` and save the model."""
    counts = (
        labelled_df.select(
            "group_key", F.explode(_build_feature_tokens()).alias("clue")
        )
        .groupBy("clue", "group_key")
        .count()
    )
    model = counts.groupBy("clue").agg(
        (F.max("count") / (F.sum("count") + _DOUBT)).alias("reliability"),
        F.max(F.struct("count", "group_key"))["group_key"].alias("predicted_key"),
    )
    model.write.mode("overwrite").parquet(path)


def predict(rows: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_key`` from the saved model, using ``contractors``, ``entityid`` and ``amounttopay``."""
    indexed = stash(rows.withColumn("row_no", F.monotonically_increasing_id()))
    model = lookup_from_materialized(rows.sparkSession.read.parquet(path))
    scored_features = join_lookup(
        indexed.select("row_no", F.explode(_build_feature_tokens()).alias("clue")),
        model,
        ["clue"],
    )
    top_prediction = F.max(F.struct("reliability", "predicted_key"))[
        "predicted_key"
    ].alias("predicted_key")
    return indexed.join(
        scored_features.groupBy("row_no").agg(top_prediction), "row_no", "left"
    ).drop("row_no")


def evaluate(rows: DataFrame, path: str) -> Evaluation:
    """Fit on the training split, predict the held-out and unlabelled rows, and report held-out accuracy."""
    group_key = match_key("servicegroup").alias("group_key")
    dataset = rows.select(
        "contractid", "contractors", "entityid", "amounttopay", group_key
    )
    has_group = F.col("group_key") != ""
    is_training_row = has_group & ~is_held_out()
    train(dataset.filter(is_training_row), path)
    is_correct = F.when(
        has_group, F.col("predicted_key").eqNullSafe(F.col("group_key"))
    )
    predictions, metrics = materialize_with_metrics(
        predict(dataset.filter(~is_training_row), path).drop("entityid"),
        accuracy=F.avg(is_correct.cast("int")),
    )
    report_run(rows.sparkSession, path, {"held_out_accuracy": metrics["accuracy"]})
    return Evaluation(predictions, metrics["accuracy"])
