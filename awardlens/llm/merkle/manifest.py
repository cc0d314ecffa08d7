"""Write a Merkle commitment for a corpus, and verify full or partial copies against it.

Each language has one tree whose leaves are its documents, sorted by ascending id. The root of that
tree is the language's *subroot*. The subroots, sorted by language with nulls first, are the leaves
of the top-level tree, which produces the *root*. A manifest is a directory::

    entries/     each document's id and leaf digest, with its tree and position
    languages/   each tree's subroot and position
    trees/, crown/   the blocks of the per-language trees and of the top-level tree
    manifest.json    the root; written last as the commit marker, so a manifest is incomplete without it
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.llm.frames import short_lived_shuffles
from awardlens.llm.merkle.forest import Forest, with_tree_positions
from awardlens.skew.joins import as_lookup, join_lookup
from awardlens.sources import files
from awardlens.sources.scratch import scope, stash

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# 4,096 leaves per block, or about 150 kB.
BLOCK_HEIGHT = 4

_ENTRY_SCHEMA = "tree string, doc_id long, digest binary, position long, size long"
_LANGUAGE_SCHEMA = (
    "tree string, language_tree string, digest binary, position long, size long"
)


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the hex SHA-256 of a row's fields, each encoded as ``<bytes>:<value>``, or as ``-`` if null."""

    def encode_field(name: str) -> list[Column]:
        value = F.col(name).cast("string")
        length_prefix = F.concat(F.octet_length(value).cast("string"), F.lit(":"))
        return [F.coalesce(length_prefix, F.lit("-")), value]

    return F.sha2(
        F.concat_ws("", *(part for name in fields for part in encode_field(name))), 256
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf and its proof, without reading the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of all sibling digests in a proof, concatenated bottom-up and left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
        ),
        256,
    )


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. The ``root`` of an empty corpus is ``None``."""

    root: str | None
    fields: Sequence[str]
    entries: DataFrame
    languages: DataFrame
    trees: Forest
    crown: Forest


def write_manifest(
    docs: DataFrame,
    folder: str,
    fields: Sequence[str] = FIELDS,
    block_height: int = BLOCK_HEIGHT,
) -> Manifest:
    """Write the documents' manifest to a new directory. Digests are shuffled instead of full documents.

    Every row becomes a leaf, including duplicates. Null ids sort first, and ties on id are broken
    by leaf digest. Null and empty fields hash differently, texts are never truncated, and other
    columns are ignored. Empty input produces a manifest without a root.
    ``block_height`` affects only the storage layout, not the digests.
    """
    if block_height < 1:
        raise ValueError("A block must have a height of at least 1")
    spark = docs.sparkSession
    # A non-null key for each language that preserves the language sort order.
    tree_key = F.coalesce(F.concat(F.lit("+"), "lang"), F.lit("")).alias("tree")
    with scope(), short_lived_shuffles(spark):
        leaves = stash(
            docs.select(
                tree_key, _doc_id(), F.unhex(leaf_digest(fields)).alias("digest")
            )
        )
        with_tree_positions(leaves, "doc_id", "digest").write.parquet(
            f"{folder}/entries"
        )
        trees = Forest.write(
            spark.read.schema(_ENTRY_SCHEMA).parquet(f"{folder}/entries"),
            f"{folder}/trees",
            block_height,
        )
        subroots = trees.roots().select(
            F.lit("").alias("tree"), F.col("tree").alias("language_tree"), "digest"
        )
        with_tree_positions(subroots, "language_tree").write.parquet(
            f"{folder}/languages"
        )
        languages = spark.read.schema(_LANGUAGE_SCHEMA).parquet(f"{folder}/languages")
        top_tree = Forest.write(languages, f"{folder}/crown", block_height)
    root_row = top_tree.roots().first()
    metadata = {
        "root": root_row and root_row["digest"].hex(),
        "fields": list(fields),
        "block_height": block_height,
    }
    files.write_note(
        spark,
        f"{folder}/manifest.json",
        metadata | {"trees": trees.tiers, "crown": top_tree.tiers},
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load a manifest, raising ``FileNotFoundError`` if it is missing or only partially written."""
    if not (metadata := files.read_json_sidecar(spark, f"{folder}/manifest.json")):
        raise FileNotFoundError(f"{folder} holds no complete manifest")
    return Manifest(
        metadata["root"],
        metadata["fields"],
        spark.read.schema(_ENTRY_SCHEMA).parquet(f"{folder}/entries"),
        spark.read.schema(_LANGUAGE_SCHEMA).parquet(f"{folder}/languages"),
        *(
            Forest(spark, f"{folder}/{name}", metadata["block_height"], metadata[name])
            for name in ("trees", "crown")
        ),
    )


def verify(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify a full or partial corpus against the manifest entries, matching on ``doc_id``.

    ``leaf``, ``subroot``, ``root`` and ``proof`` come from the manifest. ``folded_root`` is recomputed
    from the input document and that proof, and ``verified`` is true if it equals ``root``.

    Duplicate rows are collapsed and counted in ``copies``. Id matching is null-safe. If several
    entries share an id, a row matches one with the same digest, falling back to the first. A row
    with no entry, as with an empty manifest, has no proof and is not verified. Other columns are
    ignored, and empty input returns no rows.
    """
    claims = docs.groupBy(
        _doc_id(), F.unhex(leaf_digest(manifest.fields)).alias("claimed")
    )
    with short_lived_shuffles(docs.sparkSession):
        located_claims = _locate_entries(
            claims.agg(F.count("*").alias("copies")), manifest.entries
        )
        subroot_proofs = manifest.crown.prove(
            manifest.languages.select("tree", "position", "language_tree")
        )
        subroot_proofs = stash(
            subroot_proofs.select(
                F.col("language_tree").alias("tree"),
                _hex("digest").alias("subroot"),
                "proof",
            )
        )
        leaf_proofs = manifest.trees.prove(
            located_claims.filter(F.col("tree").isNotNull()),
            subroot_proofs.drop("subroot"),
        )
        leaf_proofs = join_lookup(
            leaf_proofs,
            as_lookup(subroot_proofs.drop("proof")),
            ["tree"],
            keys=located_claims,
        )
    root = F.lit(manifest.root).cast("string")
    results = leaf_proofs.unionByName(
        located_claims.filter(F.col("tree").isNull()), allowMissingColumns=True
    ).select(
        "doc_id",
        _hex("digest").alias("leaf"),
        "subroot",
        root.alias("root"),
        "proof",
        compute_root_from_proof(_hex("claimed"), "proof").alias("folded_root"),
        "copies",
    )
    return results.withColumn(
        "verified", F.coalesce(F.col("folded_root") == root, F.lit(False))
    )


def find_missing_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return each ``doc_id`` in the manifest that is missing from ``docs``. Id matching is null-safe."""
    expected_ids, actual_ids = (
        df.select(F.struct(_doc_id()).alias("id")).distinct()
        for df in (manifest.entries, docs)
    )
    return expected_ids.join(actual_ids, "id", "left_anti").select("id.doc_id")


def _doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def _hex(digest_col: str) -> Column:
    return F.lower(F.hex(digest_col))


def _locate_entries(claims: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the ``tree`` and ``position`` of each claimed digest's manifest entry, or nulls if there is none."""
    # Wrap the id in a struct to make the join key null-safe.
    id_key = F.struct("doc_id").alias("id")
    first_location = F.min(F.struct("tree", "position")).alias("place")
    locations_by_digest = entries.groupBy(id_key, F.col("digest").alias("claimed")).agg(
        first_location
    )
    joined = stash(
        claims.select("*", id_key).join(locations_by_digest, ["id", "claimed"], "left")
    )
    unmatched = joined.filter(F.col("place").isNull()).drop("place")
    locations_by_id = as_lookup(
        entries.groupBy(id_key)
        .agg(first_location)
        .join(unmatched.select("id").distinct(), "id", "left_semi")
    )
    located_claims = joined.filter(F.col("place").isNotNull()).unionByName(
        stash(join_lookup(unmatched, locations_by_id, ["id"], "left"))
    )
    return located_claims.select(*claims.columns, "place.*")
