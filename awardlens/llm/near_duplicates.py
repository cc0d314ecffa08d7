"""Near-duplicate detection using MinHash, an LSH forest, and verification on the full shingle sets.

Candidate pairs are verified in passes, and each pass skips pairs that are already connected.
A group of any size therefore costs about one comparison per member:

1. Link documents with identical shingle sets up front, and index only one of them in the forest.
2. Compare each document with its closest candidate.
3. Compare the remaining candidate pairs that span different components, prefiltering with small bitmaps.
4. In dense regions that still contain several components, use prefix filtering to select the documents
   that could still match, then compare them in tiles to find every remaining edge without enumerating pairs.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from awardlens.llm import lsh_forest, prefix_filter, shingles, tiles
from awardlens.llm.frames import (
    nest_row,
    prefilter_by_bitmap,
    short_lived_shuffles,
    unnest_row,
)
from awardlens.llm.lsh_forest import Forest
from awardlens.skew.components import connected_components, with_component_aggregates
from awardlens.skew.joins import (
    Lookup,
    as_lookup,
    join_lookup,
    lookup_from_materialized,
)
from awardlens.sources.scratch import stash, materialize_with_metrics


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: Forest | None = None,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag per row.

    Two documents share an edge if the Jaccard similarity of their word shingle sets, after ASCII
    lowercasing, is at least ``threshold``. Each group is a connected component, identified by its
    smallest id. There are no false positives, and the default forest misses an edge exactly at the
    threshold with a probability of one in a million.

    A text shorter than ``shingle_words`` forms a single shingle. A null or blank text has no shingles
    and matches nothing. Texts are never truncated. Rows that share an id count as one document, with
    the edges of all its texts. A row with a null id matches nothing, has no component and is kept.
    Other columns are ignored, and empty input returns no rows.
    """
    forest = forest or Forest.for_threshold(threshold)
    texts = docs.select(F.col("doc_id").cast("long"), "text").toDF("doc_id", "text")
    with short_lived_shuffles(docs.sparkSession):
        sketches = stash(
            shingles.compute_minhash_sketches(texts, shingle_words, forest.digits)
        )
        graph = _link(
            texts,
            sketches,
            shingle_words,
            Fraction(threshold).limit_denominator(10_000),
            forest,
        )
        groups = with_component_aggregates(
            graph.components, F.min("node").alias("smallest")
        )
    component_id = F.coalesce("smallest", "doc_id")
    return sketches.join(
        groups.hint("merge"), F.col("doc_id") == F.col("node"), "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per group from :func:`group_near_duplicates`, plus all rows with a null id.

    If several rows share the group's smallest id, the one whose text sorts first is kept.
    """
    groups = group_near_duplicates(docs, shingle_words, threshold)
    rows = nest_row(docs, F.col("doc_id").cast("long").alias("doc_id"))
    has_id = F.col("doc_id").isNotNull()
    representatives = rows.filter(has_id).join(
        groups.filter(~F.col("kept")).hint("merge"), "doc_id", "left_anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    )
    deduplicated = (
        representatives.withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
        .drop("copy")
    )
    return unnest_row(deduplicated.unionByName(rows.filter(~has_id)))


class _SimilarityGraph:
    """The similarity edges verified so far, with lazily computed connected components."""

    def __init__(self, edges: DataFrame):
        self._links = stash(edges)
        self._components: DataFrame | None = None

    def add(self, edges: DataFrame) -> None:
        if (new_edges := as_lookup(edges)).size:
            self._links, self._components = (
                self._links.unionByName(new_edges.table),
                None,
            )

    @property
    def components(self) -> DataFrame:
        if self._components is None:
            self._components = connected_components(self._links)
        return self._components

    def with_component(
        self, df: DataFrame, node_col: str, output_col: str = "component"
    ) -> DataFrame:
        """Add each node's component id as ``output_col``.

        The join needs no salting, since rows per document are bounded by the forest's shape or the document's length.
        """
        node_components = self.components.toDF(node_col, output_col).hint("merge")
        return df.join(node_components, node_col, "left").withColumn(
            output_col, F.coalesce(output_col, node_col)
        )

    def unconnected(self, pairs: DataFrame) -> DataFrame:
        labelled_pairs = self.with_component(
            self.with_component(pairs, "a", "of_a"), "b", "of_b"
        )
        return labelled_pairs.filter(F.col("of_a") != F.col("of_b")).select("a", "b")


def _link(
    texts: DataFrame,
    sketches: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    forest: Forest,
) -> _SimilarityGraph:
    unique_sketches, duplicate_edges = _deduplicate_sketches(
        sketches.filter(F.col("doc_id").isNotNull() & (F.col("size") > 0))
    )
    graph = _SimilarityGraph(duplicate_edges)
    candidate_pairs, dense_members = lsh_forest.search(
        unique_sketches, forest, threshold
    )
    required_ids = candidate_pairs.select(
        F.explode(F.array("a", "b")).alias("doc_id")
    ).union(dense_members.select("doc_id"))
    shingle_sets = _materialize_shingle_sets(
        texts, stash(required_ids.distinct()), shingle_words
    )

    def verify_pairs(pairs: DataFrame) -> bool:
        """Add edges for the pairs that meet the threshold, and return whether any pairs were compared."""
        if (pair_lookup := as_lookup(pairs)).size:
            joined = pair_lookup.table
            for side in "ab":
                side_sets = shingle_sets.table.select("doc_id", "shingles").toDF(
                    side, f"{side}_shingles"
                )
                side_lookup = Lookup(
                    prefilter_by_bitmap(side_sets, pair_lookup.table, side),
                    shingle_sets.size,
                )
                joined = join_lookup(
                    joined, side_lookup, [side], keys=pair_lookup.table
                )
            graph.add(shingles.filter_pairs_by_jaccard(joined, threshold))
        return pair_lookup.size > 0

    if verify_pairs(
        candidate_pairs.groupBy("b").agg(F.max_by("a", "closeness").alias("a"))
    ):
        verify_pairs(
            _prefilter_pairs(
                graph.unconnected(candidate_pairs), shingle_sets.table, threshold
            )
        )
    if (shared_members := _find_shared_region_members(dense_members, graph)).size:
        member_sets = _get_member_sets(shared_members.table, shingle_sets.table).drop(
            "size"
        )
        candidate_docs = as_lookup(
            prefix_filter.find_candidate_documents(
                stash(prefix_filter.compute_prefixes(member_sets, threshold)), threshold
            )
        )
        if (
            candidate_docs.size
            and (
                family_members := _group_candidate_components(
                    dense_members, candidate_docs.table
                )
            ).size
        ):
            graph.add(
                tiles.find_spanning_edges(
                    stash(_get_member_sets(family_members.table, shingle_sets.table)),
                    threshold,
                )
            )
    return graph


def _prefilter_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Prune pairs by bitmap before fetching their full shingle sets. The forest's shape bounds the pairs per document."""
    for side in "ba":
        bitmaps = shingle_sets.select("doc_id", "bitmap", "size").toDF(
            side, f"{side}_bitmap", f"{side}_size"
        )
        pairs = pairs.join(bitmaps.hint("merge"), side)
    return shingles.filter_pairs_by_bitmap(pairs, threshold).distinct()


def _get_member_sets(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    return prefilter_by_bitmap(shingle_sets.drop("bitmap"), members).join(
        members.hint("merge"), "doc_id"
    )


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the sketch of the lowest-id document per shingle set, and edges from that document to its duplicates."""
    id_ranges = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_digests = as_lookup(
        id_ranges.filter(F.col("first") < F.col("last")).drop("last")
    )
    joined = join_lookup(sketches, duplicate_digests, ["digest"], "left")
    is_duplicate = F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False))
    return joined.filter(~is_duplicate), joined.filter(is_duplicate).select(
        "first", "doc_id"
    ).toDF("a", "b")


def _materialize_shingle_sets(
    texts: DataFrame, doc_ids: DataFrame, shingle_words: int
) -> Lookup:
    required_texts = prefilter_by_bitmap(texts, doc_ids).join(
        doc_ids.hint("merge"), "doc_id", "left_semi"
    )
    shingle_sets = shingles.build_shingle_sets(
        required_texts.distinct(), shingle_words
    ).withColumn("size", F.size("shingles").cast("long"))
    table, metrics = materialize_with_metrics(
        shingle_sets, size=F.sum(8 * F.col("size") + 32)
    )
    return Lookup(table, metrics["size"] or 0)


def _find_shared_region_members(members: DataFrame, graph: _SimilarityGraph) -> Lookup:
    """Return the ``doc_id`` and ``component`` of documents that share a region with another component."""
    regions = graph.with_component(members, "doc_id").groupBy("region")
    shared_regions = regions.agg(
        (F.min("component") < F.max("component")).alias("divided")
    ).filter("divided")
    shared_members = join_lookup(
        members, as_lookup(shared_regions.select("region")), ["region"], "left_semi"
    )
    return as_lookup(
        graph.with_component(shared_members.select("doc_id").distinct(), "doc_id")
    )


def _group_candidate_components(
    members: DataFrame, candidate_docs: DataFrame
) -> Lookup:
    """Label each candidate with its ``family``, a group of components transitively connected by shared regions.

    Candidates whose component is connected to no other are dropped.
    """
    region_components = stash(
        members.join(candidate_docs.hint("merge"), "doc_id")
        .select("region", "component")
        .distinct()
    )
    min_components = as_lookup(
        region_components.groupBy("region").agg(F.min("component").alias("lowest"))
    )
    edges = (
        join_lookup(region_components, min_components, ["region"])
        .select("lowest", "component")
        .toDF("a", "b")
    )
    families = connected_components(
        edges.filter(F.col("a") < F.col("b")).distinct()
    ).toDF("component", "family")
    return as_lookup(
        join_lookup(candidate_docs, lookup_from_materialized(families), ["component"])
    )
