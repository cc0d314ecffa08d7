"""A forest of arbitrarily large Merkle trees, stored as a table of blocks.

A block is an aligned subtree of bounded height, serialized as described in :mod:`layout`. Tier 0
holds the leaves. The block roots of one tier become the leaves of the next, until every tree has a
single block; a tree that reaches that point early propagates its root unchanged. A task holds only
a few blocks in memory, regardless of tree size.
"""

from binascii import hexlify
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlens.llm import tasks
from awardlens.llm.merkle import layout
from awardlens.llm.tasks import Batches, map_batches
from awardlens.skew.joins import as_lookup, join_lookup
from awardlens.sources.scratch import observe_metrics, stash

# One step per level, holding the hex-encoded sibling digests to the left and right of the path.
PROOF_SCHEMA = "array<struct<left:string,right:string>>"

_BLOCK_SCHEMA = "tree string, block long, blocks long, height int, leaves int, root binary, nodes binary"
_BLOCK_KEY_COLUMNS = ["tree", "block"]
# Keep row groups small: blocks are wide rows, and a reader loads a whole row group at a time.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(16 * 1024 * 1024)}
_PROOFS_PER_BATCH = 512


def with_tree_positions(df: DataFrame, *order_cols: str) -> DataFrame:
    """Add each row's zero-based ``position`` in its ``tree``, and the tree's ``size``, to a materialized DataFrame.

    A single range-partitioned sort spreads a large tree over many tasks; only per-partition counts are combined.
    """
    sorted_df = df.repartitionByRange("tree", *order_cols).sortWithinPartitions(
        "tree", *order_cols
    )
    sorted_df = stash(
        sorted_df.withColumns(
            {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    tree_window = Window.partitionBy("tree")
    partition_stats = sorted_df.groupBy("tree", "part").agg(
        F.count("*").alias("rows"), F.min("serial").alias("first")
    )
    offset = (
        F.sum("rows").over(tree_window.orderBy("part")) - F.col("rows") - F.col("first")
    )
    offsets = as_lookup(
        partition_stats.select(
            "tree",
            "part",
            offset.alias("shift"),
            F.sum("rows").over(tree_window).alias("size"),
        )
    )
    position = (F.col("serial") + F.col("shift")).alias("position")
    return join_lookup(sorted_df, offsets, ["tree", "part"]).select(
        *df.columns, position, "size"
    )


@dataclass(frozen=True)
class Forest:
    """Merkle tree blocks stored under a directory, with one Parquet table per tier."""

    spark: SparkSession
    folder: str
    block_height: int
    tiers: int

    @classmethod
    def write(cls, leaves: DataFrame, folder: str, block_height: int) -> "Forest":
        """Build and write the trees over the ``digest`` column of the output of :func:`with_tree_positions`."""
        spark = leaves.sparkSession
        capacity = layout.ARITY**block_height
        for tier in count():
            sorted_digests = F.sort_array(
                F.collect_list(F.struct("position", "digest"))
            )["digest"].alias("digests")
            block_leaves = leaves.groupBy("tree", _block_index(capacity), "size").agg(
                sorted_digests
            )
            blocks, observation = observe_metrics(
                map_batches(block_leaves, _build_blocks, _BLOCK_SCHEMA, block_height),
                most=F.max("blocks"),
            )
            blocks.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
                f"{folder}/tier={tier}"
            )
            forest = cls(spark, folder, block_height, tier + 1)
            if observation.get["most"] in (None, 1):
                return forest
            leaves = forest.tier(tier).selectExpr(
                "tree", "block AS position", "blocks AS size", "root AS digest"
            )

    def tier(self, index: int) -> DataFrame:
        """Read the blocks of one tier."""
        return self.spark.read.schema(_BLOCK_SCHEMA).parquet(
            f"{self.folder}/tier={index}"
        )

    def roots(self) -> DataFrame:
        """Return each ``tree`` with its root ``digest``."""
        return self.tier(self.tiers - 1).select("tree", F.col("root").alias("digest"))

    def prove(
        self, requests: DataFrame, upper_proofs: DataFrame | None = None, tier: int = 0
    ) -> DataFrame:
        """Add the stored ``digest`` and Merkle ``proof`` of the leaf at each request's ``tree`` and ``position``.

        ``requests`` must be materialized. ``upper_proofs`` optionally extends the ``proof`` of each ``tree``.
        Requests are shuffled to their blocks, and each block fetches the rest of the proof once from
        the tier above, so per-leaf proofs are never shuffled.
        """
        capacity = layout.ARITY**self.block_height
        keyed_requests = requests.select(
            "tree", _block_index(capacity), F.struct("*").alias("request")
        )
        salt_counts = as_lookup(
            keyed_requests.groupBy(*_BLOCK_KEY_COLUMNS).agg(
                F.ceil(F.count("*") / capacity).alias("lots")
            )
        )
        # Salt hot blocks: split the requests into several buckets when they exceed the block's leaf capacity.
        salt = F.pmod(F.xxhash64("request"), "lots").alias("lot")
        grouped_requests = join_lookup(
            keyed_requests, salt_counts, _BLOCK_KEY_COLUMNS
        ).groupBy(*_BLOCK_KEY_COLUMNS, salt)
        grouped_requests = grouped_requests.agg(
            F.collect_list("request").alias("requests")
        )
        if tier + 1 < self.tiers:
            parent_proofs = self.prove(
                salt_counts.table.select("tree", F.col("block").alias("position")),
                upper_proofs,
                tier + 1,
            )
            upper_proofs = parent_proofs.select(
                "tree", F.col("position").alias("block"), "proof"
            )
        blocks = self.tier(tier).select(
            *_BLOCK_KEY_COLUMNS, "height", "leaves", "nodes"
        )
        if upper_proofs is None:
            blocks = blocks.withColumn("proof", F.array().cast(PROOF_SCHEMA))
        else:
            blocks = join_lookup(
                blocks, as_lookup(upper_proofs), upper_proofs.drop("proof").columns
            )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("lots") - 1))
        replicated_blocks = join_lookup(
            blocks, salt_counts, _BLOCK_KEY_COLUMNS
        ).withColumn("lot", all_salts)
        # Force a sort-merge join: blocks are far smaller on disk than in memory, so Spark could wrongly broadcast them.
        joined = grouped_requests.join(
            replicated_blocks.hint("merge"), [*_BLOCK_KEY_COLUMNS, "lot"]
        )
        return map_batches(
            joined,
            _generate_proofs,
            f"{requests.schema.toDDL()}, digest binary, proof {PROOF_SCHEMA}",
            capacity,
        )


def _block_index(capacity: int) -> Column:
    return F.expr(f"position div {capacity}").alias("block")


def _build_blocks(batches: Batches, block_height: int) -> Batches:
    for batch in batches:
        sizes = batch["size"].to_numpy()
        heights = [
            min(layout.height_for(size), block_height) for size in sizes.tolist()
        ]
        leaves = [
            tasks.from_binary(digests.values, layout.DIGEST)[0]
            for digests in batch["digests"]
        ]
        trees = list(map(layout.build, leaves, heights))
        yield pa.record_batch(
            {
                "tree": batch["tree"],
                "block": batch["block"],
                "blocks": -(-sizes // layout.ARITY**block_height),
                "height": pa.array(heights, pa.int32()),
                "leaves": pa.array(map(len, leaves), pa.int32()),
                "root": pa.array((nodes[0].tobytes() for nodes in trees), pa.binary()),
                "nodes": pa.array((nodes.tobytes() for nodes in trees), pa.binary()),
            }
        )


def _generate_proofs(batches: Batches, capacity: int) -> Batches:
    for batch in batches:
        for block in batch.to_struct_array():
            nodes = np.frombuffer(block["nodes"].as_buffer(), layout.DIGEST)
            height = block["height"].as_py()
            num_leaves = block["leaves"].as_py()
            for start in range(0, len(block["requests"]), _PROOFS_PER_BATCH):
                requests = pa.RecordBatch.from_struct_array(
                    block["requests"].values.slice(start, _PROOFS_PER_BATCH)
                )
                leaf_indices = requests["position"].to_numpy() % capacity
                leaf_digests = tasks.to_binary(
                    nodes[layout.node_offsets(height + 1, height, leaf_indices)],
                    np.arange(len(leaf_indices) + 1),
                )
                proofs = _to_proof_array(
                    *layout.get_sibling_paths(nodes, height, num_leaves, leaf_indices),
                    block["proof"].values,
                )
                yield requests.append_column("digest", leaf_digests).append_column(
                    "proof", proofs
                )


def _to_proof_array(
    digests: np.ndarray, sibling_counts: np.ndarray, upper_steps: pa.StructArray
) -> pa.ListArray:
    """Build each leaf's proof from its steps within the block, followed by the shared ``upper_steps``."""
    num_paths, height, _ = sibling_counts.shape
    hex_digests = np.frombuffer(
        hexlify(digests.tobytes()), f"V{2 * layout.DIGEST.itemsize}"
    )
    siblings = tasks.to_binary(
        hex_digests, tasks.lengths_to_offsets(sibling_counts.reshape(-1))
    ).cast(upper_steps.type[0].type)
    block_steps = pa.StructArray.from_arrays(
        [siblings[::2], siblings[1::2]], fields=list(upper_steps.type)
    )
    upper_indices = np.tile(
        len(block_steps) + np.arange(len(upper_steps)), (num_paths, 1)
    )
    step_indices = np.hstack(
        [np.arange(len(block_steps)).reshape(num_paths, height), upper_indices]
    )
    offsets = np.arange(num_paths + 1, dtype=np.int32) * step_indices.shape[1]
    return pa.ListArray.from_arrays(
        offsets,
        pa.concat_arrays([block_steps, upper_steps]).take(step_indices.reshape(-1)),
    )
