"""LSH forest (Bawa, Condie and Ganesan, 2005) implemented as a single distributed sort.

Each tree labels a document with a separate slice of its MinHash signature. When sorted by label,
a subtree is a run of rows with a common prefix, called a region here. A document's candidates are
its neighbours in the shallowest enclosing region that is within the size limit, so dense parts of
the corpus are searched deeper and oversized regions are never expanded into all pairs. Range
partitioning spreads a region evenly across tasks, even if it contains most of the corpus.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from awardlens.llm import tasks
from awardlens.llm.shingles import SIGNATURE_DTYPE
from awardlens.llm.tasks import Batches, map_batches
from awardlens.llm.words import hash_strings
from awardlens.sources.scratch import stash

_CANDIDATE_SCHEMA = pa.schema(
    {"a": pa.int64(), "b": pa.int64(), "depth": pa.int64(), "region": pa.int64()}
)
_ROWS_PER_BATCH = 200_000


@dataclass(frozen=True)
class Forest:
    """LSH forest parameters. Regions start at ``min_depth`` and are oversized above ``region_size`` rows."""

    trees: int
    min_depth: int = 5
    max_depth: int = 10
    region_size: int = 16

    @classmethod
    def for_threshold(
        cls, threshold: float, false_negative_rate: float = 1e-6
    ) -> "Forest":
        """Size a forest so a pair at the threshold shares no region with probability at most ``false_negative_rate``."""
        depth = max(
            (depth for depth in range(1, 9) if threshold**depth >= 0.3), default=1
        )
        num_trees = math.ceil(
            math.log(false_negative_rate) / math.log1p(-min(threshold**depth, 0.9))
        )
        return cls(num_trees, depth, depth + 5)

    @property
    def digits(self) -> int:
        return self.trees * self.max_depth


def search(
    sketches_df: DataFrame, forest: Forest, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs and the members of regions that those pairs may not fully cover.

    A candidate is a pair ``a < b`` that passes the size filter for the threshold. Its ``closeness`` is
    the common prefix length summed over the trees. A member is a ``doc_id`` with its ``region`` at the
    minimum depth, emitted if that region is oversized or may continue in another batch or task.
    """
    slice_bytes = forest.max_depth * SIGNATURE_DTYPE.itemsize
    tree_prefix = F.unhex(F.lpad(F.hex("tree"), 2 * SIGNATURE_DTYPE.itemsize, "0"))
    label = F.concat(
        tree_prefix,
        F.substring("signature", F.col("tree") * slice_bytes + 1, slice_bytes),
    )
    exploded_df = sketches_df.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1)))
    )
    labels_df = exploded_df.select(label.alias("label"), "doc_id", "size")
    sorted_df = labels_df.repartitionByRange("label", "doc_id").sortWithinPartitions(
        "label", "doc_id"
    )
    results_df = stash(
        map_batches(
            sorted_df,
            _search_forest,
            from_arrow_schema(_CANDIDATE_SCHEMA),
            forest,
            threshold,
        )
    )
    candidates_df = (
        results_df.where(F.col("b").isNotNull())
        .groupBy("a", "b")
        .agg(F.sum("depth").alias("closeness"))
    )
    return stash(candidates_df), results_df.where(F.col("b").isNull()).select(
        F.col("a").alias("doc_id"), "region"
    )


def _search_forest(batches: Batches, forest: Forest, threshold: Fraction) -> Batches:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_BATCH:
            yield from _find_neighbours(pa.concat_batches(buffer), forest, threshold)
            buffer = []
    if buffer:
        yield from _find_neighbours(pa.concat_batches(buffer), forest, threshold)


def _find_neighbours(
    batch: pa.RecordBatch, forest: Forest, threshold: Fraction
) -> Batches:
    labels = tasks.from_binary(batch["label"], SIGNATURE_DTYPE)[0].reshape(
        len(batch), -1
    )
    ids = batch["doc_id"].to_numpy()
    sizes = batch["size"].to_numpy()
    window_size = forest.region_size
    # Longest common prefix (LCP) length of adjacent rows. It excludes the leading tree ID, so it is -1 between trees.
    adjacent_lcp = (
        np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(
            axis=1, dtype=np.int8
        )
        - 1
    )
    # A row's region is oversized down to the longest prefix shared by any run of window_size + 1 rows containing it.
    window_lcp = sliding_window_view(
        np.pad(adjacent_lcp, window_size, constant_values=-1), window_size
    ).min(axis=1)
    depth = np.maximum(
        sliding_window_view(window_lcp, window_size + 1).max(axis=1) + 1,
        forest.min_depth,
    )

    pair_lcp = adjacent_lcp
    for distance in range(1, min(max(window_size, 2), len(batch))):
        pair_lcp = np.minimum(
            pair_lcp[: len(batch) - distance], adjacent_lcp[distance - 1 :]
        )
        # Adjacent rows only need to match to min_depth, which connects the subregions of an oversized region.
        left_indices = np.flatnonzero(
            pair_lcp >= (forest.min_depth if distance == 1 else depth[:-distance])
        )
        a, b = np.sort([ids[left_indices], ids[left_indices + distance]], axis=0)
        min_size, max_size = np.sort(
            [sizes[left_indices], sizes[left_indices + distance]], axis=0
        )
        pairs = pa.record_batch(
            [
                a,
                b,
                pair_lcp[left_indices].astype(np.int64),
                pa.nulls(len(a), pa.int64()),
            ],
            schema=_CANDIDATE_SCHEMA,
        )
        yield pairs.filter(
            (min_size * threshold.denominator >= max_size * threshold.numerator)
            & (a != b)
        )

    regions = tasks.lengths_to_offsets(adjacent_lcp < forest.min_depth)
    incomplete_indices = np.flatnonzero(
        (depth > forest.min_depth) | (regions == 0) | (regions == regions[-1])
    )
    prefixes = labels[incomplete_indices, : forest.min_depth + 1]
    region_hashes = hash_strings(
        tasks.to_binary(prefixes, np.arange(len(prefixes) + 1) * prefixes.shape[1])
    )
    nulls = pa.nulls(len(region_hashes), pa.int64())
    yield pa.record_batch(
        [ids[incomplete_indices], nulls, nulls, region_hashes.view(np.int64)],
        schema=_CANDIDATE_SCHEMA,
    )
