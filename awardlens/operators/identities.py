"""Entity resolution for contractor names that refer to the same firm but have different match keys.

Each name generates blocking keys that similar names must share, and is compared only within those blocks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from awardlens.functions.firm_names import (
    firm_key,
    split_firm_names,
    is_valid_firm_key,
    key_without_misspelled_suffix,
)
from awardlens.functions.keys import PARTY_SEPARATOR, match_key
from awardlens.functions.numbers import weighted_mode
from awardlens.skew.components import connected_components, with_component_aggregates
from awardlens.skew.edits import MAX_EDITS, edit_distance_join
from awardlens.skew.joins import as_lookup, join_lookup
from awardlens.sources.scratch import stash

# Shorter keys are too likely to be one edit apart by chance.
MIN_KEY_LENGTH = 10
# Allow one typo per this many characters of a name.
CHARACTERS_PER_TYPO = 5
# Treat a name as a distinct firm, not a typo, once it has this many rows and this fraction of its match's rows.
ESTABLISHED_ROW_THRESHOLD = 5
ESTABLISHED_SHARE_THRESHOLD = 0.25
# The same typo rarely recurs, so a link from a name that reaches this row count and fraction is ambiguous.
AMBIGUOUS_ROW_THRESHOLD = 3
AMBIGUOUS_SHARE_THRESHOLD = 0.05


def find_near_duplicates(
    rows: DataFrame, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Cluster match keys connected by single insertions, deletions or substitutions, with no false negatives.

    Two keys are one edit apart if and only if substituting or inserting a wildcard makes them equal.
    Patterns are shuffled as 128-bit hashes, so shuffle size is linear in key length.
    """
    keys = stash(
        rows.filter(~F.col("contractors").contains(PARTY_SEPARATOR))
        .groupBy(match_key("contractors").alias("contractor"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("node", F.monotonically_increasing_id())
        .filter(F.length("contractor") >= min_length)
    )
    pattern = _splice(F.col("contractor"), F.col("at"), F.col("width"), "*")
    patterns = (
        _repartition_names(keys)
        .withColumn("width", F.explode(F.lit([0, 1])))
        .withColumn(
            "at",
            F.explode(F.sequence(F.lit(0), F.length("contractor") - F.col("width"))),
        )
        .select(
            "node",
            F.xxhash64(pattern).alias("high"),
            F.xxhash64("at", pattern).alias("low"),
        )
    )
    groups = with_component_aggregates(
        keys.join(connected_components(_link_to_max_node(patterns)), "node"),
        weighted_mode("contractor", "row_count").alias("representative"),
        F.count("*").alias("group_size"),
    )
    return groups.select("contractor", "representative", "group_size", "row_count")


def _link_to_max_node(signatures: DataFrame) -> DataFrame:
    """Build an edge from each ``node`` (``a``) to the highest node (``b``) that matches on all other columns."""
    max_node = F.max("node").over(Window.partitionBy(*signatures.drop("node").columns))
    return signatures.select(F.col("node").alias("a"), max_node.alias("b")).filter(
        F.col("a") < F.col("b")
    )


def _splice(
    text: Column, offset: Column, width: Column | int, replacement: str = ""
) -> Column:
    """Replace ``width`` characters of ``text`` at the zero-based ``offset`` with ``replacement``."""
    return F.concat(
        F.substring(text, 1, offset),
        F.lit(replacement),
        F.substr(text, offset + width + 1),
    )


def _repartition_names(names: DataFrame) -> DataFrame:
    """Repartition names evenly by row count rather than file size, since they are small but compute-heavy."""
    return names.repartition(
        int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node"
    )


def link_identities(
    rows: DataFrame,
    max_typos: int = MAX_EDITS,
    characters_per_typo: int = CHARACTERS_PER_TYPO,
) -> DataFrame:
    """Return one row per distinct contractor label, with the ``identity`` it shares with its variants.

    Matching ignores differences in escapes, accents, ``&`` versus ``y`` and legal suffixes, even misspelled
    ones. It also allows one typo per ``characters_per_typo`` characters of a name, up to ``max_typos``.

    The identity of a joint label is the set of its partners' identities, so their order does not
    matter. ``identity_name`` uses the most frequent spellings. ``distance`` is the largest edit
    distance at which any of the label's names was linked. ``is_doubtful`` flags the label for review
    because a linked name is too frequent to be a likely typo. Labels with no firm name are excluded.
    """
    label_counts = rows.groupBy("contractors").agg(F.count("*").alias("row_count"))
    exploded_names = label_counts.withColumn(
        "name", F.explode(split_firm_names(F.col("contractors")))
    )
    mentions = stash(exploded_names.withColumn("key", firm_key(F.col("name")))).filter(
        is_valid_firm_key(F.col("key"))
    )
    names = _rank_names(mentions)
    edges = stash(_build_typo_edges(names, max_typos, characters_per_typo))
    linked = names.join(
        edges.select(F.col("a").alias("node"), "distance", "is_doubtful"),
        "node",
        "left",
    )
    clustered = linked.join(connected_components(edges), "node", "left").fillna(
        {"distance": 0, "is_doubtful": False}
    )
    firms = with_component_aggregates(
        clustered.withColumn("component", F.coalesce("component", "node")),
        F.max_by(F.struct("key", "name"), "node").alias("firm"),
    )
    return (
        join_lookup(
            mentions,
            as_lookup(firms.select("key", "firm", "distance", "is_doubtful")),
            ["key"],
        )
        .groupBy("contractors", "row_count")
        .agg(
            F.sort_array(F.collect_set("firm")).alias("firms"),
            F.max("distance").alias("distance"),
            F.bool_or("is_doubtful").alias("is_doubtful"),
        )
        .select(
            "contractors",
            match_key("contractors").alias("normalized_contractors"),
            F.array_join("firms.key", "+").alias("identity"),
            F.array_join("firms.name", PARTY_SEPARATOR).alias("identity_name"),
            "row_count",
            "distance",
            "is_doubtful",
        )
    )


def _rank_names(mentions: DataFrame) -> DataFrame:
    """Return each firm key with its row count and most frequent spelling.

    Keys that are more likely to be correct get a higher ``node`` id.
    """
    return stash(
        mentions.groupBy("key", F.trim("name").alias("name"))
        .agg(F.sum("row_count").alias("rows"))
        .groupBy("key")
        .agg(F.sum("rows").alias("rows"), weighted_mode("name", "rows").alias("name"))
        .orderBy("rows", F.length("key"), "key")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _build_typo_edges(
    names: DataFrame, max_typos: int, characters_per_typo: int
) -> DataFrame:
    """Link each firm key ``a`` to its most frequent fuzzy match ``b``, unless ``a`` qualifies as a distinct firm.

    Keys match if they are within the allowed edit distance and have the same digits. Each key has at
    most one outgoing edge, so a typo similar to two real firms cannot merge them.
    """
    key_variants = F.array_distinct(
        F.array("key", key_without_misspelled_suffix(F.col("name")))
    )
    digits_hash = F.xxhash64(F.regexp_replace("key", r"\D+", ""))
    keyed = stash(
        _repartition_names(names).select(
            "node", "key", digits_hash.alias("group"), key_variants.alias("readings")
        )
    )
    pairs = edit_distance_join(
        keyed.select("node", "group", F.explode("readings").alias("text")),
        keyed.select("node", "group", F.col("key").alias("text")),
        max_typos,
    )

    def meets_thresholds(rows: int, share: float) -> Column:
        return (F.col("own") >= rows) & (F.col("own") >= F.col("other") * share)

    targets = names.select(
        F.col("node").alias("target"),
        F.col("rows").alias("other"),
        F.length("key").alias("length"),
    )
    best_matches = (
        pairs.filter(F.col("probe") < F.col("target"))
        .join(targets, "target")
        .filter(F.col("distance") * characters_per_typo <= F.col("length"))
        .groupBy(F.col("probe").alias("a"))
        .agg(
            F.max("target").alias("b"),
            *(F.max_by(name, "target").alias(name) for name in ("other", "distance"))
        )
        .join(names.select("node", "rows").toDF("a", "own"), "a")
    )
    flagged = best_matches.withColumn(
        "is_doubtful",
        meets_thresholds(AMBIGUOUS_ROW_THRESHOLD, AMBIGUOUS_SHARE_THRESHOLD),
    )
    return flagged.filter(
        ~meets_thresholds(ESTABLISHED_ROW_THRESHOLD, ESTABLISHED_SHARE_THRESHOLD)
    )
