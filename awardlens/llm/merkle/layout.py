"""Merkle trees in the van Emde Boas layout (Prokop, 1999).

A tree is split at half its height. The top subtree is stored first, followed by each bottom
subtree, and all of them are laid out recursively. The layout is cache-oblivious: a leaf-to-root
path touches few memory regions for any cache line or page size. No pointers are stored, since a
node's offset is computed from its depth and its index at that depth.
"""

from binascii import hexlify
from hashlib import sha256

import numpy as np

ARITY = 8
DIGEST = np.dtype("V32")


def tree_size(levels: int) -> int:
    """Return the number of nodes in a full tree."""
    return (ARITY**levels - 1) // (ARITY - 1)


def height_for(leaves: int) -> int:
    """Return the tree height needed for the given number of leaves."""
    return 0 if leaves <= 1 else 1 + height_for(-(-leaves // ARITY))


def node_offsets(levels: int, depth: int, indices: np.ndarray) -> np.ndarray:
    """Map node indices at ``depth`` to storage offsets in a full tree. The root has depth 0."""
    if levels == 1:
        return np.zeros_like(indices)
    top_levels = levels // 2
    if depth < top_levels:
        return node_offsets(top_levels, depth, indices)
    subtrees, local_indices = np.divmod(indices, ARITY ** (depth - top_levels))
    return (
        tree_size(top_levels)
        + subtrees * tree_size(levels - top_levels)
        + node_offsets(levels - top_levels, depth - top_levels, local_indices)
    )


def build(leaves: np.ndarray, height: int) -> np.ndarray:
    """Build a tree's node array from its leaf digests. The root comes first, and missing nodes are zero-filled.

    A parent is the SHA-256 of its children's concatenated hex digests, even if it has only one child.
    """
    nodes = np.zeros(tree_size(height + 1), DIGEST)
    count = len(leaves)
    nodes[node_offsets(height + 1, height, np.arange(count))] = leaves
    stride = 2 * DIGEST.itemsize * ARITY
    for depth in range(height, 0, -1):
        level_hex = hexlify(
            nodes[node_offsets(height + 1, depth, np.arange(count))].tobytes()
        )
        parents = b"".join(
            sha256(level_hex[start : start + stride]).digest()
            for start in range(0, len(level_hex), stride)
        )
        count = -(-count // ARITY)
        nodes[node_offsets(height + 1, depth - 1, np.arange(count))] = np.frombuffer(
            parents, DIGEST
        )
    return nodes


def get_sibling_paths(
    nodes: np.ndarray, height: int, leaves: int, leaf_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the siblings along each given leaf's path to the root, level by level and left to right.

    Returns a flat array of sibling digests, and the left and right sibling counts for each leaf and level.
    """
    offsets = np.zeros((len(leaf_indices), height, ARITY), np.int64)
    sibling_mask = np.zeros((len(leaf_indices), height, 2, ARITY), bool)
    for level in range(height):
        path_indices = (leaf_indices // ARITY**level)[:, None]
        siblings = path_indices - path_indices % ARITY + np.arange(ARITY)
        offsets[:, level] = node_offsets(height + 1, height - level, siblings)
        sibling_mask[:, level, 0], sibling_mask[:, level, 1] = (
            siblings < path_indices,
            (siblings > path_indices) & (siblings * ARITY**level < leaves),
        )
    return nodes[offsets[sibling_mask.any(axis=2)]], sibling_mask.sum(axis=3)
