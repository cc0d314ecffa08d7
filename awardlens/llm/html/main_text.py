"""Extract the main text from HTML pages, removing boilerplate such as menus, ads and comments.

Boosted trees predict the log odds that each node contains main text. These predictions may conflict,
so decoding finds the most likely selection in which no retained node has a dropped ancestor.
"""

from collections.abc import Iterable
from difflib import SequenceMatcher
from functools import cache
from itertools import chain, compress, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.llm import tasks
from awardlens.llm.html import boosting, dom, layouts
from awardlens.llm.html.boosting import BoostedTrees
from awardlens.llm.html.features import TreeBatch, compute_node_features
from awardlens.llm.tasks import Batches, map_batches

# Maximum training sample size. About 300 bytes per node are collected to the driver.
MAX_NODES = 300_000
GENERATED_PAGES = 2_000


def with_main_text(pages_df: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add a ``text`` column with each page's main text, one block per line in document order.

    Character references are decoded, and whitespace within a block, including line breaks, collapses
    to one space. Null or empty ``html`` and pages without an article produce an empty string.
    Malformed markup is repaired much as in a browser, and pages are never truncated by length or
    depth. Rows are processed independently, so duplicates are preserved and empty input stays empty.
    """
    model = model or default_model()
    tasks.ship_package(pages_df.sparkSession)

    @F.arrow_udf("string")
    def extract_main_text(html: pa.Array) -> pa.Array:
        chunks = (
            extract(html[span].to_pylist(), model) for span in tasks.slice_texts(html)
        )
        return pa.array([text for chunk in chunks for text in chunk], pa.string())

    return pages_df.withColumn("text", extract_main_text("html"))


@cache
def default_model() -> BoostedTrees:
    """Fit and cache a model on synthetic pages in common web layouts. The first call takes a few seconds."""
    return boosting.fit(*examples(layouts.generate_labelled_pages(GENERATED_PAGES)))


def train(labelled_df: DataFrame, max_nodes: int = MAX_NODES) -> BoostedTrees:
    """Fit a model on up to ``max_nodes`` nodes from pages with ``html`` and ground-truth main ``text``.

    Nulls are treated as empty strings. Raises ``ValueError`` if the DataFrame is empty.
    """
    nodes_df = map_batches(
        labelled_df.select("html", "text"),
        _build_example_batches,
        "features array<float>, label boolean",
    )
    sample = nodes_df.orderBy(F.xxhash64("features")).limit(max_nodes).toArrow()
    if not len(sample):
        raise ValueError("There are no labelled pages to learn from")
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
        .T
    )
    return boosting.fit(np.ascontiguousarray(features), sample["label"].to_numpy())


def extract(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """Return the main text of each page."""
    trees = TreeBatch([dom.parse(html or "") for html in pages])
    keep_mask = decode(trees, model.log_odds(compute_node_features(trees))).tolist()
    return [
        "\n".join(
            dom.get_block_texts(compress(trees.nodes[start:end], keep_mask[start:end]))
        )
        for start, end in pairwise(trees.offsets)
    ]


def decode(trees: TreeBatch, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log odds while including the parent of every selected node."""
    gains = log_odds.copy()
    for level in reversed(trees.levels):
        np.add.at(gains, trees.parents[level], np.maximum(gains[level], 0))
    return trees.downward(gains > 0, np.logical_and)


def examples(
    labelled_pages: Iterable[tuple[str | None, str | None]],
) -> tuple[np.ndarray, np.ndarray]:
    """Build features and labels for all nodes. A node is positive if it contains a block matching a main text line."""
    pages, labels = [], []
    for html, text in labelled_pages:
        pages.append(dom.parse(html or ""))
        labels.append(_label_main_leaves(pages[-1], (text or "").split("\n")))
    trees = TreeBatch(pages)
    return compute_node_features(trees), trees.upward(
        np.concatenate(labels), np.logical_or
    )


def _label_main_leaves(nodes: list[dom.Node], lines: list[str]) -> np.ndarray:
    """Return a mask of the leaves that make up ``lines``. Each block is matched in full, or else without its insets."""
    leaf_indices = (index for index, node in enumerate(nodes) if node.text)
    target_lines = set(lines)
    blocks = []
    for _, group in groupby(leaf_indices, lambda index: nodes[index].block):
        block_leaves = list(group)
        outermost_parent = min(nodes[index].parent for index in block_leaves)
        is_full_match = (
            dom.get_block_texts(nodes[index] for index in block_leaves)[0]
            in target_lines
        )
        blocks.append(
            block_leaves
            if is_full_match
            else [
                index
                for index in block_leaves
                if nodes[index].parent == outermost_parent
            ]
        )
    texts = dom.get_block_texts(nodes[index] for index in chain(*blocks))
    is_main = np.zeros(len(nodes), bool)
    for start, _, length in SequenceMatcher(
        None, texts, lines, False
    ).get_matching_blocks():
        is_main[list(chain(*blocks[start : start + length]))] = True
    return is_main


def _build_example_batches(batches: Batches) -> Batches:
    for chunk in tasks.chunk_text_batches(batches, "html"):
        features, labels = examples(
            zip(chunk["html"].to_pylist(), chunk["text"].to_pylist())
        )
        offsets = np.arange(len(labels) + 1, dtype=np.int32) * len(features)
        yield pa.record_batch(
            {
                "features": pa.ListArray.from_arrays(offsets, features.T.ravel()),
                "label": labels,
            }
        )
