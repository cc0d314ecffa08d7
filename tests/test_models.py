"""Test model quality on the holdout set and check that holdout data does not leak into training."""

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from awardlens.models import expected_amount, review_risk, service_group
from awardlens.models.holdout import is_held_out
from awardlens.queries import predictions as queries
from awardlens.queries.common_sql import key
from awardlens.queries.inputs import contracts, decisions
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples, values


def replace_holdout_values(df, **replacements):
    return df.withColumns(
        {
            name: F.when(is_held_out(), value).otherwise(F.col(name))
            for name, value in replacements.items()
        }
    )


def test_review_risk_ranks_rows_needing_correction_higher(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.1"
    risks, reported_auc = review_risk.evaluate(
        decisions(spark, data_dir), contracts(spark, data_dir), str(tmp_path / "model")
    )
    positive_scores = values(risks.filter("needs_correction"), "risk")
    negative_scores = values(risks.filter("NOT needs_correction"), "risk")
    pairwise_auc = statistics.mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert pairwise_auc > 0.78
    assert reported_auc == pytest.approx(pairwise_auc, abs=0.01)


def test_review_risk_ignores_holdout_verdicts(spark, data_root, tmp_path):
    decisions_df = decisions(spark, f"{data_root}/sf0.01")
    contracts_df = contracts(spark, f"{data_root}/sf0.01")
    original, perturbed = (
        collect_sorted_tuples(
            review_risk.evaluate(
                input_df, contracts_df, str(tmp_path / "model")
            ).predictions,
            "review_id",
            "risk",
        )
        for input_df in (
            decisions_df,
            replace_holdout_values(
                decisions_df, verdict=F.nvl2("verdict", F.lit("fix"), "verdict")
            ),
        )
    )
    assert_same_rows(original, perturbed)


@pytest.mark.parametrize("training", ["false", "verdict = 'ok'", "true"])
def test_review_risk_is_valid_probability_for_any_training_set(
    spark, awkward, tmp_path, training
):
    decisions_df = decisions(spark, awkward).withColumn(
        "contractid", F.col("contractid") - 1
    )
    decisions_df = decisions_df.filter(is_held_out() | F.expr(training))
    risks = values(
        review_risk.evaluate(
            decisions_df, contracts(spark, awkward), str(tmp_path / "model")
        ).predictions,
        "risk",
    )
    assert risks and all(0 < risk < 1 for risk in risks)


def test_service_group_model_beats_majority_class_baseline(spark, data_root, tmp_path):
    predictions, accuracy = service_group.evaluate(
        contracts(spark, f"{data_root}/sf0.01"), str(tmp_path)
    )
    holdout_rows = collect_sorted_tuples(
        predictions.filter("group_key <> ''"), "group_key", "predicted_key"
    )
    baseline_accuracy = max(
        Counter(actual for actual, _ in holdout_rows).values()
    ) / len(holdout_rows)
    assert accuracy == pytest.approx(
        statistics.mean(actual == predicted for actual, predicted in holdout_rows)
    )
    assert accuracy > baseline_accuracy + 0.5


def test_service_group_model_ignores_holdout_service_columns(spark, awkward, tmp_path):
    contracts_df = contracts(spark, awkward)
    original, perturbed = (
        collect_sorted_tuples(
            service_group.evaluate(input_df, str(tmp_path)).predictions.drop(
                "group_key"
            )
        )
        for input_df in (
            contracts_df,
            replace_holdout_values(
                contracts_df, service=F.lit("x"), servicegroup=F.lit("y")
            ),
        )
    )
    assert original == perturbed and {row[-1] for row in original} <= {"grupo", "otro"}


def test_expected_amount_model_beats_median_baseline(spark, data_root, tmp_path):
    contracts_df = contracts(spark, f"{data_root}/sf0.01")
    predictions, reported_error = expected_amount.evaluate(contracts_df, str(tmp_path))
    training_median = statistics.median(
        values(
            contracts_df.filter(~is_held_out() & (F.col("amounttopay") > 0)),
            "amounttopay",
        )
    )
    holdout_rows = collect_sorted_tuples(predictions, "amounttopay", "expected_amount")
    error = statistics.median(
        abs(math.log(predicted / float(actual))) for actual, predicted in holdout_rows
    )
    assert reported_error == pytest.approx(error, abs=0.001)
    assert error < 0.7 * statistics.median(
        abs(math.log(training_median / actual)) for actual, _ in holdout_rows
    )


def test_expected_amount_model_ignores_holdout_amounts(spark, awkward, tmp_path):
    contracts_df = contracts(spark, awkward)
    original, perturbed = (
        collect_sorted_tuples(
            expected_amount.evaluate(input_df, str(tmp_path)).predictions.drop(
                "amounttopay"
            )
        )
        for input_df in (
            contracts_df,
            replace_holdout_values(contracts_df, amounttopay=F.col("amounttopay") * 9),
        )
    )
    assert original == perturbed and all(0 < row[-1] < math.inf for row in original)


@pytest.mark.parametrize("model", [service_group, expected_amount])
def test_predictions_are_null_without_training_rows(spark, awkward, tmp_path, model):
    predictions, _ = model.evaluate(
        contracts(spark, awkward).filter(is_held_out()), str(tmp_path)
    )
    assert {row[-1] for row in collect_sorted_tuples(predictions)} == {None}


_GROUP_KEY = key("servicegroup")
PREDICTED_ROWS = {
    "predict_review_verdict": """SELECT review_id, contractid, verdict <> 'ok' FROM review_decisions
        WHERE contractid % 5 = 0 AND verdict IN ('ok', 'fix', 'drop')""",
    "predict_service_group": f"""SELECT contractid, contractors, amounttopay, {_GROUP_KEY} FROM contract_rows
        WHERE contractid % 5 = 0 OR {_GROUP_KEY} = ''""",
    "expected_amount_model": """SELECT contractid, contractors, service, amounttopay FROM contract_rows
        WHERE contractid % 5 = 0 AND amounttopay > 0""",
}


@pytest.mark.parametrize("register", ["awkward", "empty"])
@pytest.mark.parametrize("name", PREDICTED_ROWS)
def test_predictions_cover_exactly_the_non_training_rows(
    request, spark, name, register
):
    data_dir = request.getfixturevalue(register)
    rows = collect_sorted_tuples(getattr(queries, name)(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in rows], run_sql(data_dir, PREDICTED_ROWS[name])[1]
    )
    assert all(row[-1] is not None for row in rows)
