"""Find shingle sets that may match across components, using prefix and positional filtering (Xiao et al., 2008).

Each set is sorted by ascending shingle frequency, and ``rest`` is the length of the suffix starting at
a given shingle. The overlap of two sets is at most the smaller ``rest`` at their first shared shingle.
Shingles unique to one component sort first and produce no edges, so most documents that share only
boilerplate are pruned. Sets are compared against per-shingle aggregates, never pairwise.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.llm import tasks
from awardlens.llm.tasks import Batches, map_batches
from awardlens.llm.words import expand_counts
from awardlens.skew.joins import as_lookup, join_lookup

# Size limit for the broadcast ranking of the most frequent shingles. Unranked shingles sort before them, by hash.
MAX_RANKED_SHINGLES = 1_000_000


def compute_prefixes(
    shingle_sets: DataFrame, threshold: Fraction, max_ranked: int = MAX_RANKED_SHINGLES
) -> DataFrame:
    """Expand rows of ``doc_id``, ``component`` and ``shingles`` into one row per prefix shingle.

    A prefix shingle is one that could be the first shingle shared with a similar set.
    """
    partial_counts = map_batches(
        shingle_sets,
        _count_shingles,
        "shingle long, sets long, lowest long, highest long",
    ).groupBy("shingle")
    shingle_stats = partial_counts.agg(
        F.sum("sets").alias("sets"),
        (F.min("lowest") < F.max("highest")).alias("bridges"),
    )
    ranked_shingles = (
        shingle_stats.filter("bridges")
        .orderBy(F.desc("sets"), "shingle")
        .limit(max_ranked)
        .toArrow()["shingle"]
    )
    order = shingle_sets.sparkSession.sparkContext.broadcast(ranked_shingles.to_numpy())
    schema = "doc_id long, component long, size long, shingle long, rest long"
    return map_batches(
        shingle_sets,
        _extract_prefixes,
        schema,
        order,
        len(ranked_shingles) < max_ranked,
        threshold,
    )


def find_candidate_documents(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``doc_id`` and ``component`` of sets that may match a set in another component.

    ``prefixes`` is the output of :func:`compute_prefixes`.
    """
    # Size of the largest set that this set can still match, scaled by the threshold's numerator.
    slack = (
        F.col("rest") * (threshold.numerator + threshold.denominator)
        - F.col("size") * threshold.numerator
    )
    shingle_stats = prefixes.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("bridges"),
        F.min("size").alias("least_size"),
        F.max(slack).alias("most_slack"),
    )
    may_match = (slack >= threshold.numerator * F.col("least_size")) & (
        F.col("most_slack") >= threshold.numerator * F.col("size")
    )
    candidates = join_lookup(
        prefixes,
        as_lookup(shingle_stats.filter("bridges")),
        ["shingle"],
        condition=may_match,
    )
    return candidates.select("doc_id", "component").distinct()


def _iter_chunks(batches: Batches) -> Batches:
    for batch in tasks.coalesce_batches(batches, tasks.CHUNK_BYTES):
        sizes = pc.list_value_length(batch["shingles"]).to_numpy()
        yield from (
            batch[span] for span in tasks.slice_by_size(sizes, tasks.CHUNK_BYTES)
        )


def _count_shingles(batches: Batches) -> Batches:
    """Pre-aggregate each chunk by shingle, yielding its document frequency and its min and max component ids."""
    for chunk in _iter_chunks(batches):
        components = chunk["component"].take(pc.list_parent_indices(chunk["shingles"]))
        exploded = pa.table({"shingle": chunk["shingles"].flatten(), "of": components})
        partial_counts = exploded.group_by("shingle", use_threads=False).aggregate(
            [("of", "count"), ("of", "min"), ("of", "max")]
        )
        yield from partial_counts.rename_columns(
            ["shingle", "sets", "lowest", "highest"]
        ).to_batches()


def _extract_prefixes(
    batches: Batches, order: Broadcast, ranks_all_shared: bool, threshold: Fraction
) -> Batches:
    for chunk in _iter_chunks(batches):
        shingles = chunk["shingles"].flatten()
        sizes = pc.list_value_length(chunk["shingles"]).to_numpy()
        ranks = (
            pc.index_in(shingles, pa.array(order.value))
            .fill_null(len(order.value))
            .to_numpy()
        )
        doc_indices, positions = expand_counts(sizes := sizes.astype(np.int64))
        rank_order = np.lexsort((ranks, doc_indices))
        in_prefix = (positions + 1) * threshold.denominator >= sizes[
            doc_indices
        ] * threshold.numerator
        prefix_indices = np.flatnonzero(
            in_prefix
            & ((ranks[rank_order] < len(order.value)) | (not ranks_all_shared))
        )
        prefix_columns = {
            "size": sizes[doc_indices[prefix_indices]],
            "shingle": shingles.take(rank_order[prefix_indices]),
            "rest": positions[prefix_indices] + 1,
        }
        yield pa.record_batch(
            {
                name: chunk[name].take(doc_indices[prefix_indices])
                for name in ("doc_id", "component")
            }
            | prefix_columns
        )
