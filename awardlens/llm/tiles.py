"""Find exact similarity edges within families of similar sets, such as pages generated from one template.

No filter on individual shingles can separate such sets, so they are compared inside tasks and
candidate pairs are never materialized as rows. Each family is hash-partitioned into blocks of
bounded size, and a task processes one pair of blocks, a tile, at a time. A matrix product gives
lower bounds on the distances in the tile, the few remaining candidates are verified against their
full sets, and only edges that merge two components are emitted.

A set is shuffled once for each block it is compared with. Blocks of a family's largest component
are never compared with each other, so a huge cluster of near-duplicates with a few similar sets
outside it takes linear time.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlens.llm import tasks
from awardlens.llm.shingles import meets_jaccard_threshold
from awardlens.llm.tasks import Batches, map_batches
from awardlens.skew.joins import as_lookup, join_lookup

# Average number of shingles per block. A task holds two blocks in memory, at about 50 bytes per shingle.
BLOCK_SHINGLES = 1 << 20

# Minimum weight of a set when sizing blocks, since even a small set occupies a full matrix row.
_MIN_SET_WEIGHT = 256
_BITS_PER_SHINGLE = 2
_ROWS_PER_BATCH = 256
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def find_spanning_edges(
    sets: DataFrame, threshold: Fraction, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return enough similar pairs ``a``, ``b`` to connect the same components of a family as all similar pairs would.

    ``sets`` is a materialized table of ``doc_id``, ``family``, ``component``, ``shingles`` and their ``size``.
    """
    tiled = (
        assign_tiles(sets, block_shingles)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return map_batches(tiled, _compute_tile_edges, "a long, b long", threshold)


def assign_tiles(sets: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Replicate each set to every ``tile`` it belongs to, flagged as ``is_row``, ``is_column`` or both."""

    def count_blocks(weight: Column) -> Column:
        return F.ceil(weight / block_shingles)

    weights = sets.groupBy("family", "component").agg(
        F.sum(F.greatest("size", F.lit(_MIN_SET_WEIGHT))).alias("weight")
    )
    families = weights.groupBy("family").agg(
        F.max_by("component", "weight").alias("largest"),
        count_blocks(F.max("weight")).alias("closed"),
        count_blocks(F.sum("weight") - F.max("weight")).alias("open"),
    )
    in_largest = F.col("component") == F.col("largest")
    set_hash = F.xxhash64("doc_id", "shingles")
    block = F.when(in_largest, F.col("open") + F.pmod(set_hash, "closed")).otherwise(
        F.pmod(set_hash, "open")
    )
    num_tiles = F.col("open") + F.when(in_largest, 0).otherwise(F.col("closed"))
    return (
        join_lookup(sets, as_lookup(families.filter(F.col("open") > 0)), ["family"])
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .select(
            F.xxhash64(
                "family", F.least("block", "other"), F.greatest("block", "other")
            ).alias("tile"),
            (F.col("block") <= F.col("other")).alias("is_row"),
            (F.col("block") >= F.col("other")).alias("is_column"),
            "doc_id",
            "component",
            "shingles",
        )
    )


def _compute_tile_edges(batches: Batches, threshold: Fraction) -> Batches:
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(tasks.find_run_offsets(batch["tile"].to_numpy()))
    )
    for _, tile_chunks in groupby(
        filter(len, chunks), lambda chunk: chunk["tile"][0].as_py()
    ):
        tile = pa.concat_batches(list(tile_chunks))
        if edges := list(_iter_spanning_edges(tile, threshold)):
            yield pa.record_batch(
                [tile["doc_id"].take(list(indices)) for indices in zip(*edges)],
                schema=_EDGE_SCHEMA,
            )


def _iter_spanning_edges(
    tile: pa.RecordBatch, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of similar sets in the tile, each merging two previously disconnected components."""
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    shingle_ids = pc.dictionary_encode(tile["shingles"].flatten()).indices.to_numpy()
    sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    components = tile["component"].to_numpy().copy()
    in_probe = np.zeros(shingle_ids.max() + 1, bool)
    for probe, candidates in _iter_candidates(tile, shingle_ids, sizes, threshold):
        in_probe[sets[probe]] = True
        candidates = candidates[components[candidates] != components[probe]]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            size_sum = sizes[probe] + sizes[candidate]
            if meets_jaccard_threshold(
                size_sum - 2 * np.count_nonzero(in_probe[sets[candidate]]),
                size_sum,
                threshold,
            ):
                components[components == components[candidate]] = components[probe]
                candidates = candidates[components[candidates] != components[probe]]
                yield probe, candidate
        in_probe[sets[probe]] = False


def _iter_candidates(
    tile: pa.RecordBatch,
    shingle_ids: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tile row with the candidate columns left after pruning by a lower bound on their distance."""
    is_row, is_column = (
        tile[name].to_numpy(zero_copy_only=False) for name in ("is_row", "is_column")
    )
    rows = np.flatnonzero(is_row)
    columns = np.flatnonzero(is_column)
    bits, weights = _compute_parity_signatures(shingle_ids, sizes)
    column_bits = bits[columns].T
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        batch = rows[start : start + _ROWS_PER_BATCH]
        lower_bounds = (
            weights[batch, None]
            + weights[columns]
            - 2 * (bits[batch] @ column_bits).astype(np.int64)
        )
        is_candidate = meets_jaccard_threshold(
            lower_bounds, sizes[batch, None] + sizes[columns], threshold
        )
        # A block compared with itself contains each pair twice, so keep only the upper triangle.
        is_candidate &= (batch[:, None] < columns) | ~is_row[columns]
        yield from (
            (batch[i], columns[is_candidate[i]])
            for i in np.flatnonzero(is_candidate.any(axis=1))
        )


def _compute_parity_signatures(
    shingle_ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's parity signature over shared shingles, and its popcount plus its unshared shingle count.

    Two sets differ in at least one shingle for each signature bit in which they differ. Shingles
    common to all sets are not assigned a bit, so the bound is often exact.
    """
    set_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    counts = np.bincount(shingle_ids)
    is_informative = (counts > 1) & (counts < len(sizes))
    width = int(
        np.clip(
            is_informative.sum(),
            1,
            _BITS_PER_SHINGLE * max(sizes.mean(), _MIN_SET_WEIGHT),
        )
    )
    bit_indices = (np.cumsum(is_informative) % width).astype(np.int32)
    in_signature = is_informative[shingle_ids]
    bits = np.zeros((len(sizes), width), np.uint8)
    np.bitwise_xor.at(
        bits, (set_ids[in_signature], bit_indices[shingle_ids[in_signature]]), 1
    )
    num_unshared = np.bincount(
        set_ids[(counts == 1)[shingle_ids]], minlength=len(sizes)
    )
    return bits.astype(np.float32), bits.sum(axis=1, dtype=np.int64) + num_unshared
