"""A toxicity classifier trained on confirmed toxic documents and the unlabelled corpus.

Moderation yields toxic examples but rarely a representative sample of negatives, so the model uses
positive-unlabelled (PU) learning. The class prior can be estimated from the same two inputs.
Features are words and their prefixes and suffixes, which generalize to unseen word forms. A text's
score is the maximum over its windows, so length neither dilutes nor inflates the evidence.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.llm import pu_learning, tasks
from awardlens.llm.frames import nest_row, unnest_row
from awardlens.llm.pu_learning import SparseRows
from awardlens.llm.tasks import Batches, map_batches
from awardlens.llm.words import Words
from awardlens.sources.scratch import scope, materialize_with_metrics

THRESHOLD = 0.3
# Training sample size limits. The features of one window per text are collected to the driver.
MAX_POSITIVES = 4_000
MAX_UNLABELLED = 16_000
# Windows overlap by 50%, so any passage of up to half this length fits within a single window.
WINDOW_WORDS = 100

_AFFIX_LENGTH = 4
# The minimum log-likelihood ratio for selecting a feature as toxic, and the regularization strength.
_MIN_LOG_LIKELIHOOD_RATIO = 3.0
_REG_PARAM = 0.01
_PRIOR_RANGE = (1e-4, 1 - 1e-4)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over word, prefix and suffix features such as ``word``, ``begi*`` and ``*ding``."""

    features: tuple[str, ...]
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        top_windows = (
            _vectorize_top_windows(texts[span], self.features, self.weights)
            for span in tasks.slice_texts(texts)
        )
        return pu_learning.sigmoid(
            np.concatenate([[], *(rows.times(self.weights) for rows in top_windows)])
            + self.bias
        )


def train(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Fit a model on the ``text`` of toxic and unlabelled rows; ``prior`` is the toxic fraction of the latter.

    By default the prior is estimated from the texts. Each input is deduplicated and sampled by text
    hash, so the model does not depend on row order. If either input is empty or no feature is
    discriminative, every text scores the prior, or nearly 0 if none was given.
    """
    sample = _sample(positives, max_positives, True).union(
        _sample(unlabelled, max_unlabelled, False)
    )
    with scope():
        sample, sizes = materialize_with_metrics(
            sample, toxic=F.count_if("positive"), other=F.count_if(~F.col("positive"))
        )
        if not (
            evidence := all(sizes.values())
            and _select_features(sample, sizes["toxic"], sizes["other"])
        ):
            prior = np.clip(prior or 0, *_PRIOR_RANGE)
            return ToxicityModel((), np.zeros(0), float(np.log(prior / (1 - prior))))
        schema = "key long, positive boolean, columns array<int>, values array<float>"
        return _fit(
            map_batches(sample, _vectorize, schema, evidence).toArrow(), evidence, prior
        )


def _fit(
    table: pa.Table, evidence: dict[str, float], prior: float | None
) -> ToxicityModel:
    table = table.sort_by([("positive", "ascending"), ("key", "ascending")])
    coo_arrays = (
        pc.list_parent_indices(table["columns"]),
        *(pc.list_flatten(table[name]) for name in ("columns", "values")),
    )
    examples = SparseRows(*(column.to_numpy() for column in coo_arrays), len(table))
    is_positive = table["positive"].to_numpy()
    initial_weights = _compute_initial_weights(evidence)
    prior = (
        pu_learning.estimate_prior(examples.times(initial_weights), is_positive)
        if prior is None
        else prior
    )
    fitted = pu_learning.fit(
        examples,
        is_positive,
        float(np.clip(prior, *_PRIOR_RANGE)),
        _REG_PARAM / initial_weights,
    )
    return ToxicityModel(tuple(evidence), *fitted)


def _compute_initial_weights(evidence: dict[str, float]) -> np.ndarray:
    """Square the log-likelihood ratios so that, before fitting, one strong feature outweighs many weak ones."""
    return np.array(list(evidence.values())) ** 2


def train_from_labels(
    docs: DataFrame, labels: DataFrame, prior: float | None = None, **limits: int
) -> ToxicityModel:
    """Run :func:`train` with documents labelled ``toxic = 1`` as positives and all documents as unlabelled.

    No other label is used, so it does not matter whether or how clean documents were labelled.
    """
    toxic_ids = labels.filter(F.col("toxic") == 1).select("doc_id").distinct()
    sampled_ids = toxic_ids.orderBy(F.xxhash64("doc_id")).limit(
        limits.get("max_positives", MAX_POSITIVES)
    )
    return train(
        docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi"),
        docs,
        prior,
        **limits,
    )


def add_toxicity_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1: the maximum toxicity over all windows of each text.

    A null or empty text scores the same as one with no matching features. Rows are scored independently,
    so duplicates are preserved and empty input stays empty. An existing ``score`` column is replaced.
    """
    tasks.ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return docs.withColumn("score", score("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return unnest_row(
        add_toxicity_score(nest_row(docs, "text"), model).filter(
            F.col("score") < threshold
        )
    )


def _sample(df: DataFrame, limit: int, is_positive: bool) -> DataFrame:
    """Sample the ``limit`` distinct texts with the lowest hashes. Only hashes are ranked, so no task collects texts."""
    keyed = df.select(
        F.xxhash64("text").alias("key"),
        F.lit(is_positive).alias("positive"),
        F.col("text").alias("text"),
    )
    (max_key,) = (
        keyed.select("key")
        .distinct()
        .orderBy("key")
        .limit(limit)
        .agg(F.max("key"))
        .first()
    )
    return keyed.filter(F.col("key") <= F.lit(max_key)).distinct()


def _extract_features(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each feature type, yield the feature names and every word's text index and feature name index."""
    words = Words.of(texts)
    encoded = words.values.dictionary_encode()
    text_ids = np.repeat(np.arange(len(texts)), words.counts)
    indices = encoded.indices.to_numpy()
    normalized = pc.utf8_lower(
        pc.utf8_trim(
            encoded.dictionary.cast(pa.string()), string.punctuation + "¡¿«»‘’“”…"
        )
    )
    yield normalized, text_ids, indices
    yield pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(normalized, 0, _AFFIX_LENGTH), "*", ""
    ), text_ids, indices
    yield pc.binary_join_element_wise(
        "*", pc.utf8_slice_codeunits(normalized, -_AFFIX_LENGTH), ""
    ), text_ids, indices


def _vectorize_top_windows(
    texts: pa.Array, features: Sequence[str], weights: np.ndarray
) -> SparseRows:
    """Return log-scaled feature counts for each text's highest-scoring window, taking the first on ties."""
    flat_indices = []
    width = len(features) + 1
    vocabulary = pa.array(features, pa.string())
    for names, text_ids, indices in _extract_features(texts):
        lengths = np.bincount(text_ids, minlength=len(texts))
        # Each half window is the end of one window and the start of the next.
        window_offsets = tasks.lengths_to_offsets(lengths * 2 // WINDOW_WORDS + 2)
        columns = pc.index_in(names, vocabulary).fill_null(-1).to_numpy()[indices]
        hits = np.flatnonzero(columns >= 0)
        half_window_ids = (
            window_offsets[text_ids[hits]]
            + (hits - tasks.lengths_to_offsets(lengths)[text_ids[hits]])
            * 2
            // WINDOW_WORDS
        )
        flat_indices += [
            (half_window_ids + step) * width + columns[hits] for step in (0, 1)
        ]
    nonzero_indices, counts = np.unique(
        np.concatenate(flat_indices), return_counts=True
    )
    windows = SparseRows(
        *np.divmod(nonzero_indices, width), np.log1p(counts), window_offsets[-1]
    )
    window_to_text = np.repeat(np.arange(len(texts)), np.diff(window_offsets))
    top_windows = np.lexsort((-windows.times(weights), window_to_text))[
        window_offsets[:-1]
    ]
    is_top = np.isin(windows.rows, top_windows)
    return SparseRows(
        window_to_text[windows.rows[is_top]],
        windows.columns[is_top],
        windows.values[is_top],
        len(texts),
    )


def _select_features(sample: DataFrame, n_toxic: int, n_other: int) -> dict[str, float]:
    """Return the log-likelihood ratio of every feature that is significantly more frequent in toxic texts."""
    counts = map_batches(
        sample, _count_features, "feature string, toxic long, other long"
    ).groupBy("feature")
    toxic = F.col("toxic")
    other = F.col("other")
    toxic_rate = n_toxic / (n_toxic + n_other)
    evidence = toxic * F.log(toxic / (toxic + other) / toxic_rate) + F.when(
        other > 0, other * F.log(other / (toxic + other) / (1 - toxic_rate))
    ).otherwise(0)
    selected = (
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .filter((toxic > 1) & (toxic > toxic_rate * (toxic + other)))
        .select("feature", evidence.alias("evidence"))
        .filter(F.col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    return dict(sorted(selected.collect()))


def _count_features(batches: Batches) -> Batches:
    """Yield each feature's document frequency in the toxic and unlabelled texts of each chunk."""
    for chunk in tasks.chunk_text_batches(batches):
        is_positive = chunk["positive"].to_numpy(zero_copy_only=False)
        for names, text_ids, indices in _extract_features(chunk["text"]):
            encoded = names.dictionary_encode()
            flat_indices = np.sort(
                encoded.indices.to_numpy().astype(np.int64)[indices] * len(chunk)
                + text_ids
            )
            feature_ids, matched_text_ids = np.divmod(
                flat_indices[tasks.find_run_offsets(flat_indices)[:-1]], len(chunk)
            )
            counts = np.bincount(
                2 * feature_ids + is_positive[matched_text_ids],
                minlength=2 * len(encoded.dictionary),
            )
            yield pa.record_batch(
                {
                    "feature": encoded.dictionary,
                    "toxic": counts[1::2],
                    "other": counts[::2],
                }
            )


def _vectorize(batches: Batches, evidence: dict[str, float]) -> Batches:
    """Vectorize each training text using its highest-scoring window under the initial weights."""
    for chunk in tasks.chunk_text_batches(batches):
        vectors = _vectorize_top_windows(
            chunk["text"], list(evidence), _compute_initial_weights(evidence)
        )
        offsets = np.searchsorted(vectors.rows, np.arange(len(chunk) + 1)).astype(
            np.int32
        )
        columns = pa.ListArray.from_arrays(offsets, vectors.columns.astype(np.int32))
        values = pa.ListArray.from_arrays(offsets, vectors.values.astype(np.float32))
        yield chunk.select(["key", "positive"]).append_column(
            "columns", columns
        ).append_column("values", values)
