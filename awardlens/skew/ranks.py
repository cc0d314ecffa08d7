"""Find the values at given ranks in each group without sorting the whole group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from awardlens.skew.joins import GROUP_LIMIT, Lookup, join_lookup, estimate_row_bytes
from awardlens.sources.scratch import stash, materialize_with_metrics

RankPredicate = Callable[[Column, Column, Column], Column]


def magnitude_bucket(value: Column | str) -> Column:
    """Map a number to an order-preserving, log-scale bucket about 1.6% wide."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * 64)


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    rank_predicate: RankPredicate,
    limit: int = GROUP_LIMIT,
    scan_filter: Callable[[list], Column] | None = None,
) -> DataFrame:
    """Return the distinct values of ``order_by`` at the selected ranks of each group.

    With a group sorted ascending, nulls last, each row spans a cumulative weight range whose length is
    its ``weight`` column. ``rank_predicate(start, end, total)`` tests whether the range from ``start``
    to ``end`` contains a rank of interest. The result has the keys, which must not be null, the
    ``order_by`` columns, their summed ``weight``, its ``start`` offset and the group's ``total``.

    ``bucket`` is a coarse, non-null, order-preserving expression with bounded cardinality. A
    histogram over it, partially aggregated before the shuffle, identifies the few buckets that need sorting.
    ``scan_filter(buckets)``, if given, returns a pushdown predicate that all rows in those buckets must satisfy.
    """
    bucketed = df.select(*keys, *order_by, "weight", bucket.alias("band"))
    bucket_keys = [*keys, "band"]
    histogram = bucketed.groupBy(*bucket_keys).agg(
        F.sum("weight").alias("weight"), F.count("*").alias("rows")
    )
    group_window = Window.partitionBy(*keys)
    contains_rank = rank_predicate(
        F.col("start"), F.col("start") + F.col("weight"), F.col("total")
    )
    buckets = (
        histogram.withColumn("start", _preceding_weight(group_window.orderBy("band")))
        .withColumn("total", F.sum("weight").over(group_window))
        .filter(contains_rank)
        .drop("weight")
    )
    buckets, metrics = materialize_with_metrics(
        buckets,
        size=F.sum(estimate_row_bytes(buckets)),
        largest=F.max("rows"),
        chosen=F.sort_array(F.collect_set("band")),
    )
    if scan_filter:
        bucketed = df.filter(scan_filter(metrics["chosen"])).select(
            *keys, *order_by, "weight", bucket.alias("band")
        )

    candidates = join_lookup(
        bucketed, Lookup(buckets.drop("rows"), metrics["size"] or 0), bucket_keys
    )
    values = candidates.groupBy(*bucket_keys, "start", "total", *order_by).agg(
        F.sum("weight").alias("weight")
    )
    sort_order = [F.asc_nulls_last(column) for column in order_by]
    if (metrics["largest"] or 0) > limit:
        values = _split_large_buckets(values, bucket_keys, sort_order)
        bucket_keys = [*bucket_keys, "slice"]
    start = F.col("start") + _preceding_weight(
        Window.partitionBy(*bucket_keys).orderBy(*sort_order)
    )
    return (
        values.withColumn("start", start)
        .filter(contains_rank)
        .select(*keys, *order_by, "weight", "start", "total")
    )


def _preceding_weight(window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum("weight").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )


def _split_large_buckets(
    values: DataFrame, bucket_keys: list[str], sort_order: list[Column]
) -> DataFrame:
    """Range-partition large buckets into evenly sized slices, and set ``start`` to each slice's starting offset."""
    partitioned = values.repartitionByRange(*bucket_keys, *sort_order)
    sliced = stash(partitioned.withColumn("slice", F.spark_partition_id()))
    weights = sliced.groupBy(*bucket_keys, "slice").agg(F.sum("weight").alias("weight"))
    offset = _preceding_weight(Window.partitionBy(*bucket_keys).orderBy("slice"))
    offsets = weights.select(*bucket_keys, "slice", offset.alias("offset"))
    joined = sliced.join(offsets, [*bucket_keys, "slice"])
    return joined.withColumn("start", F.col("start") + F.col("offset")).drop("offset")
