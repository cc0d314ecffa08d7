"""Assign node ids in a trie that is too large for a single task.

In sorted order, each prefix of a word is either shared with the previous word or new. The words are
therefore range-partitioned, and each task assigns ids to the new nodes in its range. Only the nodes
of a range's first word can belong to an earlier range; these few ids are remapped afterwards.
The cost is linear in the number of characters because prefixes are never materialized.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.llm import tasks
from awardlens.llm.tasks import Batches, map_batches
from awardlens.llm.words import expand_counts
from awardlens.sources.scratch import stash

# A node id holds the range id in its high bits and a per-range counter in this many low bits.
_COUNTER_BITS = 40
# Bytes of words that a task processes per chunk. Each byte needs on the order of 100 bytes of arrays.
WORD_BYTES = 256 * 1024


@dataclass(frozen=True)
class Trie:
    """Rows annotated with the trie path of their ``key``, which tasks decode with :func:`paths`.

    ``terminal`` is the id of the key's last node; these ids increase in key order. Nodes deeper than
    ``shared`` characters are unique to that key's path.
    """

    rows: DataFrame
    inherited: Broadcast


def build_trie(df: DataFrame) -> Trie:
    """Build a trie from a materialized table of distinct, non-empty ``key`` strings, preserving other columns.

    The first and last key of each shuffle partition are collected to the driver.
    """
    sorted_df = df.repartitionByRange("key").sortWithinPartitions("key")
    schema = f"{df.schema.toDDL()}, path binary, terminal long, shared int, is_border boolean"
    paths_df = stash(map_batches(sorted_df, _assign_node_ids, schema))
    boundaries = (
        paths_df.filter("is_border").select("terminal", "key", "path").collect()
    )
    inherited: dict[int, np.ndarray] = {}
    for (last_node, last_key, last_path), (first_node, first_key, _) in pairwise(
        sorted(boundaries)
    ):
        if _get_range_id(first_node) != _get_range_id(last_node):
            prefix_nodes = np.frombuffer(last_path, np.int64)[
                : len(commonprefix([last_key, first_key]))
            ]
            inherited[_get_range_id(first_node)] = _remap_inherited_nodes(
                prefix_nodes, _get_range_id(last_node), inherited
            )
    return Trie(
        paths_df.drop(F.col("is_border")),
        df.sparkSession.sparkContext.broadcast(inherited),
    )


def paths(batch: pa.RecordBatch, inherited: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Return the node id for each character of the keys in a batch of :attr:`Trie.rows`, and the key offsets."""
    nodes, offsets = tasks.from_binary(batch["path"], np.int64)
    for range_id in np.unique(_get_range_id(batch["terminal"].to_numpy())).tolist():
        nodes = _remap_inherited_nodes(nodes, range_id, inherited.value)
    return nodes, offsets


def to_code_points(words: pa.Array) -> np.ndarray:
    """Return the concatenated Unicode code points of all words."""
    data, _ = tasks.from_binary(words, np.uint8)
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")


def _get_range_id(node):
    return node >> _COUNTER_BITS


def _remap_inherited_nodes(
    nodes: np.ndarray, range_id: int, inherited: dict[int, np.ndarray]
) -> np.ndarray:
    """Replace a range's lowest ids, which cover its first key's shared prefix, with the ids from earlier ranges."""
    inherited_nodes = inherited.get(range_id, np.zeros(0, np.int64))
    local_ids = nodes - (range_id << _COUNTER_BITS)
    is_inherited = (local_ids >= 0) & (local_ids < len(inherited_nodes))
    nodes = nodes.copy()
    nodes[is_inherited] = inherited_nodes[local_ids[is_inherited]]
    return nodes


def _assign_node_ids(batches: Batches) -> Batches:
    first_node = next_node = TaskContext.get().partitionId() << _COUNTER_BITS
    previous_key = ""
    previous_path = np.zeros(0, np.int64)
    for chunk, is_last in _flag_last_chunk(
        tasks.chunk_text_batches(batches, "key", WORD_BYTES)
    ):
        keys = pa.concat_arrays(
            [pa.array([previous_key], chunk["key"].type), chunk["key"]]
        )
        lengths = pc.utf8_length(keys).to_numpy()
        nodes, lcp = _build_node_paths(
            to_code_points(keys), lengths, previous_path, next_node
        )
        offsets = tasks.lengths_to_offsets(lengths)[1:]
        is_boundary = np.zeros(len(chunk), bool)
        is_boundary[0] = next_node == first_node
        is_boundary[-1] |= is_last
        # Treat the whole path as shared when an adjacent key is in another partition or the next chunk.
        shared_depths = np.where(
            is_boundary,
            lengths[1:],
            np.maximum(lcp[1:], np.append(lcp[2:], lengths[-1])),
        )
        new_columns = {
            "path": tasks.to_binary(nodes, offsets),
            "terminal": nodes[offsets[1:] - 1],
            "shared": shared_depths.astype(np.int32),
            "is_border": is_boundary,
        }
        yield pa.record_batch(
            dict(zip(chunk.schema.names, chunk.columns)) | new_columns
        )
        previous_key = keys[-1].as_py()
        previous_path = nodes[offsets[-2] :]
        next_node = int(nodes[-1]) + 1


def _flag_last_chunk(chunks: Batches) -> Iterator[tuple[pa.RecordBatch, bool]]:
    buffered = next(chunks, None)
    for chunk in chunks:
        yield buffered, False
        buffered = chunk
    if buffered is not None:
        yield buffered, True


def _build_node_paths(
    code_points: np.ndarray, lengths: np.ndarray, first_path: np.ndarray, next_node: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node ids and longest common prefix (LCP) array of sorted keys, given the first key's path."""
    key_indices, depths = expand_counts(lengths)
    positions = np.arange(len(code_points))
    previous_lengths = np.append(0, lengths[:-1])[key_indices]
    is_mismatch = (depths >= previous_lengths) | (
        code_points != code_points[positions - previous_lengths]
    )
    lcp = lengths.astype(np.int64)
    np.minimum.at(lcp, key_indices[is_mismatch], depths[is_mismatch])
    is_new = depths >= lcp[key_indices]
    # Shared characters point to the same depth in the previous key; pointer jumping finds where each node was created.
    origins = np.where(is_new, positions, positions - previous_lengths)
    while not is_new[origins].all():
        origins = origins[origins]
    node_ids = np.cumsum(is_new) + (next_node - len(first_path) - 1)
    node_ids[: len(first_path)] = first_path
    return node_ids[origins], lcp
