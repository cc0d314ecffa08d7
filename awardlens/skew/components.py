"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every node with the lowest-hash node reachable within a chunk of edges, and
drops the resulting self-loops. A task traverses a whole chunk instead of a single hop, so few
iterations are needed, and a node with millions of edges is simply spread over many chunks.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlens.skew.joins import Lookup, as_lookup, join_lookup
from awardlens.sources.scratch import materialize_with_metrics

# Number of edges that one task holds in memory at a time.
CHUNK_EDGES = 500_000


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_EDGES) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the undirected edges in columns ``a`` and ``b``.

    Each component is labelled with an arbitrary one of its nodes.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    edges, metrics = materialize_with_metrics(
        edges.select("a", "b"), edges=F.count("*")
    )
    label_history: list[Lookup] = []
    for seed in count():
        # Full chunks contract far more edges than many small ones, and a single chunk contracts them all.
        num_chunks = metrics["edges"] // chunk_size + 1
        hashed = edges.coalesce(num_chunks).withColumns(
            {f"{col}_hash": F.xxhash64(col, F.lit(seed)) for col in "ab"}
        )
        chunk_labels = hashed.mapInPandas(
            _make_chunk_components_fn(chunk_size),
            f"node {node_type}, component {node_type}, hash long",
        )
        labels = as_lookup(
            chunk_labels.groupBy("node").agg(
                F.min_by("component", "hash").alias("component")
            )
        )
        label_history.append(labels)
        if num_chunks == 1:
            break
        relabelled = _relabel_nodes(_relabel_nodes(edges, "a", labels), "b", labels)
        remaining_edges = relabelled.where(F.col("a") != F.col("b")).distinct()
        edges, metrics = materialize_with_metrics(remaining_edges, edges=F.count("*"))
        if not metrics["edges"]:
            break
    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        labels = as_lookup(_relabel_nodes(previous_labels.table, "component", labels))
    return labels.table.select("node", "component")


def with_component_aggregates(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Add per-``component`` aggregates to each member row. Safe for components of any size."""
    return join_lookup(
        members, as_lookup(members.groupBy("component").agg(*aggregates)), ["component"]
    )


def _relabel_nodes(df: DataFrame, column: str, labels: Lookup) -> DataFrame:
    mapping = labels.table.select(
        F.col("node").alias(column), F.col("component").alias("renamed")
    )
    joined = join_lookup(df, Lookup(mapping, labels.size), [column], "left")
    return joined.withColumn(column, F.coalesce("renamed", column)).drop("renamed")


def _make_chunk_components_fn(
    chunk_size: int,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the ``mapInPandas`` function. It is a closure, so executors do not need this package installed."""

    def find_components(edges: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.DataFrame(
            {
                "node": pd.concat([edges["a"], edges["b"]]),
                "hash": pd.concat([edges["a_hash"], edges["b_hash"]]),
            }
        )
        nodes = endpoints.drop_duplicates("node").sort_values(
            ["hash", "node"], ignore_index=True
        )
        a, b = (pd.Index(nodes["node"]).get_indexer(edges[col]) for col in "ab")
        parent = np.arange(len(nodes))
        # Union-find: link each edge's higher root to its lower root, then apply full path compression.
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        roots = nodes.iloc[parent].reset_index(drop=True)
        return pd.DataFrame(
            {"node": nodes["node"], "component": roots["node"], "hash": roots["hash"]}
        )

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer: list[pd.DataFrame] = []
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                buffer.append(batch.iloc[start : start + chunk_size])
                if sum(map(len, buffer)) >= chunk_size:
                    yield find_components(pd.concat(buffer))
                    buffer = []
        if buffer:
            yield find_components(pd.concat(buffer))

    return process_partition
