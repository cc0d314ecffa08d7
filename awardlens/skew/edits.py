"""Edit distance join by recursive segment matching (based on Li et al., Pass-Join, 2011).

Each string is split into ``max_edits + 1`` segments, so any match contains one of them at nearly the
same position. Strings that share a segment form a bucket. Small buckets yield candidate pairs directly.
In oversized buckets the shared segment is removed, which preserves the distance, and the remainder is
split again. Each string thus has a few signatures per level regardless of length, and no match is missed.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.skew.joins import as_lookup, join_lookup
from awardlens.sources.scratch import stash

MAX_EDITS = 2
# Maximum number of targets that a probe is compared with per signature.
BUCKET_TARGETS = 32


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    max_edits: int = MAX_EDITS,
    max_bucket_size: int = BUCKET_TARGETS,
) -> DataFrame:
    """Return the ``probe`` and ``target`` pairs within ``max_edits``, with their Levenshtein ``distance``.

    Inputs have ``node``, ``text`` and ``group`` columns. Only rows with the same ``group``, a 64-bit hash, are paired.
    """
    lengths = F.sequence(
        F.greatest(F.length("text") - max_edits, F.lit(0)), F.length("text") + max_edits
    )
    probes = probes.withColumn("length", F.explode(lengths)).withColumn(
        "rest", F.col("text")
    )
    targets = targets.withColumns({"length": F.length("text"), "rest": F.col("text")})
    candidates = []
    while True:
        probes = _split(probes, max_edits, moved=True)
        targets = stash(_split(targets, max_edits, moved=False))
        # A very short remainder cannot be split further, but the alphabet size then bounds its bucket size.
        bucket_sizes = (
            targets.filter(F.col("length") > max_edits).groupBy("group").count()
        )
        large_buckets = as_lookup(
            bucket_sizes.filter(F.col("count") > max_bucket_size).select("group")
        )
        in_small_buckets = join_lookup(
            targets, large_buckets, ["group"], "left_anti"
        ).select("group", "node", "text")
        pairs = probes.join(in_small_buckets.toDF("group", "target", "other"), "group")
        candidates.append(
            pairs.select(F.col("node").alias("probe"), "target", "text", "other")
        )
        if not large_buckets.size:
            break
        probes = stash(
            join_lookup(probes, large_buckets, ["group"], "left_semi").distinct()
        )
        targets = join_lookup(targets, large_buckets, ["group"], "left_semi")
    scored = reduce(DataFrame.union, candidates).withColumn(
        "distance", F.levenshtein("text", "other", max_edits)
    )
    return (
        scored.filter(F.col("distance") >= 0)
        .groupBy("probe", "target")
        .agg(F.min("distance").alias("distance"))
    )


def _split(df: DataFrame, max_edits: int, moved: bool) -> DataFrame:
    """Hash each segment of a target of the given ``length`` into ``group``, and remove it from ``rest``.

    If ``moved`` is true, shifted positions are also tried. At least one intact segment has no more edits
    than segments on either side of it, which bounds its shift from both the start and the end.
    """
    num_segments = max_edits + 1
    positions = [
        (i, shift)
        for i in range(num_segments)
        for shift in (range(-i, i + 1) if moved else [0])
    ]
    structs = [
        F.struct(F.lit(segment).alias("segment"), F.lit(shift).alias("shift"))
        for segment, shift in positions
    ]
    base_start, base_end = (
        F.floor((F.col("segment") + i) * F.col("length") / num_segments).cast("int")
        for i in range(2)
    )
    start = base_start + F.col("shift")
    size = base_end - base_start
    shift_from_end = F.length("rest") - F.col("length") - F.col("shift")
    return (
        df.select("*", F.inline(F.array(*structs)))
        .filter(F.abs(shift_from_end) <= max_edits - F.col("segment"))
        .filter((start >= 0) & (start + size <= F.length("rest")))
        .select(
            "node",
            "text",
            F.xxhash64(
                "group", "length", "segment", F.substring("rest", start + 1, size)
            ).alias("group"),
            (F.col("length") - size).alias("length"),
            F.overlay("rest", F.lit(""), start + 1, size).alias("rest"),
        )
    )
