"""Test toxicity classification with positive-unlabelled (PU) learning. The insults are synthetic nonsense words."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from awardlens.llm import pu_learning, toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, values

INSULTS = ("grobnik", "Vexwit!", "zugface", "blargh,")


def make_text(seed: int) -> str:
    """Generate a text, appending insults when the seed is a multiple of 8."""
    insults = f" {INSULTS[seed // 8 % 4]} {INSULTS[seed // 32 % 4]}" * (seed % 8 == 0)
    return generate_text(seed, 30 + seed % 150, 2000) + insults


def labels(spark, rows):
    return frame(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    docs_df = documents(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(1600)),
            (None, None),
            (0, ""),
            (8, make_text(8)),
        ],
    )
    labels_df = labels(
        spark,
        [
            *((doc_id, int(doc_id % 8 == 0)) for doc_id in range(640)),
            (None, 1),
            (700, None),
        ],
    )
    return toxicity.train_from_labels(
        with_conflicting_columns(docs_df),
        labels_df,
        max_positives=70,
        max_unlabelled=1200,
    )


def test_classifies_held_out_texts(spark, model):
    holdout_df = documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(2000, 2400)]
    )
    assert values(toxicity.drop_toxic(holdout_df, model), "doc_id") == [
        doc_id for doc_id in range(2000, 2400) if doc_id % 8
    ]


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, make_text(1)),
        (7, make_text(1)),
        (7, make_text(1)),
        (8, generate_text(0, 200_000, 2000)),
    ]
    toxic_rows = [
        (9, generate_text(0, 20_000, 2000) + " GROBNIK zugface"),
        (None, make_text(0)),
    ]
    result_rows = toxicity.drop_toxic(
        with_conflicting_columns(documents(spark, clean_rows + toxic_rows)), model
    ).collect()
    assert_conflicting_columns_preserved(result_rows)
    assert_same_rows([row[:2] for row in result_rows], clean_rows)
    assert toxicity.add_toxicity_score(documents(spark, []), model).collect() == []


def test_detects_toxic_passage_at_any_position_in_long_text(model):
    words = generate_text(1, 10_000, 2000).split()
    texts = [
        " ".join([*words[:offset], make_text(8 * offset), *words[offset:]])
        for offset in range(0, 10_001, 125)
    ]
    assert (
        model.scores(pa.array(texts)).min()
        >= toxicity.THRESHOLD
        > model.scores(pa.array([" ".join(words)]))[0]
    )


def test_score_matches_brute_force_max_over_windows():
    weights = {"kalo": 0.9, "mine*": 0.4, "*soti": 0.2, "pu": 0.7}
    texts = [
        generate_text(length, length, 4096)
        for length in (0, 1, 49, 50, 51, 99, 100, 101, 150, 777, 5000)
    ]

    def compute_logit(window: list[str]) -> float:
        feature_counts = Counter(
            feature
            for word in window
            for feature in (word, f"{word[:4]}*", f"*{word[-4:]}")
        )
        return (
            sum(
                weight * np.log1p(feature_counts[feature])
                for feature, weight in weights.items()
            )
            - 1
        )

    max_logits = [
        max(
            compute_logit(text.split()[max(start, 0) : start + 100])
            for start in range(-50, 5001, 50)
        )
        for text in texts
    ]
    scores = toxicity.ToxicityModel(
        tuple(weights), np.array(list(weights.values())), -1
    ).scores(pa.array(texts))
    assert (
        scores == pytest.approx(pu_learning.sigmoid(np.array(max_logits)))
        and len(set(max_logits)) > 2
    )


def test_trains_with_only_positive_labels(spark):
    docs_df = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(800)])
    model = toxicity.train_from_labels(
        docs_df, labels(spark, [(doc_id, 1) for doc_id in range(0, 480, 8)])
    )
    assert values(toxicity.drop_toxic(docs_df, model), "doc_id") == [
        doc_id for doc_id in range(800) if doc_id % 8
    ]


@pytest.mark.parametrize("prior", [0.02, 0.3])
def test_estimated_prior_is_close_to_true_prior(prior):
    rng = np.random.default_rng(0)
    positive_mask = np.arange(50_000) < 5000
    scores = rng.normal(5 * (positive_mask | (rng.random(len(positive_mask)) < prior)))
    assert (
        0.95 * prior < pu_learning.estimate_prior(scores, positive_mask) < 1.2 * prior
    )


@pytest.mark.parametrize(
    ("rows", "known", "prior", "score"),
    [
        ([], [], None, 1e-4),
        ([(1, "a")], [(1, 1)], None, 1e-4),
        ([(1, "a")], [(1, 0), (2, 1)], 0.5, 0.5),
    ],
)
def test_score_falls_back_to_prior_without_informative_examples(
    spark, rows, known, prior, score
):
    model = toxicity.train_from_labels(
        documents(spark, rows), labels(spark, known), prior
    )
    assert values(
        toxicity.add_toxicity_score(documents(spark, [(1, None)]), model), "score"
    ) == [pytest.approx(score)]


@pytest.mark.parametrize(("prior", "is_negative"), [(0.1, False), (0.95, True)])
def test_risk_gradient_matches_dense_finite_differences(prior, is_negative):
    rng = np.random.default_rng(0)
    positive_mask = np.arange(60) < 20
    dense = rng.random((60, 5)) * (
        rng.random((60, 5)) < 0.3 + 0.6 * positive_mask[:, None]
    )
    parameters = np.append(2 * rng.random(5), -1)

    def compute_risks(theta: np.ndarray) -> tuple[float, float]:
        scores = 1 / (1 + np.exp(-dense @ theta[:-1] - theta[-1]))
        return (
            -prior * np.log(scores[:20]).mean(),
            scores[20:].mean() - prior * scores[:20].mean(),
        )

    def compute_objective(theta: np.ndarray) -> float:
        return -compute_risks(theta)[1] if is_negative else sum(compute_risks(theta))

    numerical_gradient = [
        (compute_objective(parameters + step) - compute_objective(parameters - step))
        / 2e-6
        for step in 1e-6 * np.eye(6)
    ]
    sparse = pu_learning.SparseRows(*dense.nonzero(), dense[dense > 0], 60)
    assert (compute_risks(parameters)[1] < 0) == is_negative
    assert pu_learning.risk_gradient(
        sparse, positive_mask, prior, parameters
    ) == pytest.approx(numerical_gradient, abs=1e-7)


def test_non_negative_risk_correction_prevents_overfitting_positives():
    positive_mask = np.arange(400) < 100
    one_hot_features = pu_learning.SparseRows(
        np.arange(100), np.arange(100), np.ones(100), 400
    )
    weights, bias = pu_learning.fit(one_hot_features, positive_mask, 0.2, np.zeros(100))
    scores = pu_learning.sigmoid(one_hot_features.times(weights) + bias)
    assert pu_learning.negative_risk(scores, positive_mask, 0.2) > -0.01
    assert pu_learning.negative_risk(
        1.0 * positive_mask, positive_mask, 0.2
    ) == pytest.approx(-0.2)
