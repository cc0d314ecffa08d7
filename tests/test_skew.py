"""Test skew-handling utilities against brute-force results, using low thresholds to cover every code path."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from awardlens.skew.components import connected_components
from awardlens.skew.joins import as_lookup, broadcast_limit, join_lookup, join_selective
from awardlens.skew.medians import median_and_mad
from awardlens.skew.ranks import values_at_ranks
from tests.support import frame, get_physical_plan, collect_sorted_tuples


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_without_broadcast, how):
    spark = spark_without_broadcast
    join_key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 3 == 1, F.col("id") % 50
    )
    skewed_df = spark.range(3000).select(
        join_key.alias("key"), (F.col("id") % 2).alias("value")
    )
    lookup_df = frame(
        spark,
        "key long, label string",
        [(7, "hot"), (7, "again"), (8, "cold"), (None, "never")],
    )
    assert collect_sorted_tuples(
        join_lookup(skewed_df, as_lookup(lookup_df), ["key"], how)
    ) == collect_sorted_tuples(skewed_df.join(lookup_df, "key", how))


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    duplicates_df = spark.range(0, 32_000, numPartitions=32).select(
        (F.col("id") / 10**6).cast("long").alias("key")
    )
    joined_df = join_lookup(
        duplicates_df,
        as_lookup(frame(spark, "key long, label string", [(0, "hot")])),
        ["key"],
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 32_000 and max(partition_sizes) <= 10_000


def test_salted_join_does_not_overpartition_dominant_key_with_few_rows(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    small_df = spark.range(0, 500, numPartitions=32).select(
        (F.col("id") / 10**6).cast("long").alias("key")
    )
    joined_df = join_lookup(
        small_df,
        as_lookup(frame(spark, "key long, label string", [(0, "only")])),
        ["key"],
    )
    partition_ids = collect_sorted_tuples(joined_df.select(F.spark_partition_id()))
    assert len(partition_ids) == 500 and len(set(partition_ids)) <= 12


def test_broadcast_limit_reads_session_config(spark):
    spark = spark.newSession()
    for setting, expected_limit in {
        "64MB": 64 * 2**20,
        "2k": 2048,
        "10b": 10,
        "-1": -1,
    }.items():
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
        assert broadcast_limit(spark) == expected_limit


@pytest.mark.parametrize("limit", [1, 40, 100_000])
def test_medians_are_exact_for_groups_of_any_size(spark, limit):
    rng = random.Random(1)
    groups = {
        "single": [5.0],
        "even": [1.0, 2.0, 3.0, 10.0],
        "flat": [7.0] * 90 + [1e9],
        "far apart": [1.0] * 50 + [1e12] * 50,
        "one band": [1e6 + rng.random() for _ in range(500)],
        "signed": [rng.uniform(-1e6, 1e6) for _ in range(301)],
    }
    df = frame(
        spark,
        "name string, amount double",
        [(name, amount) for name, amounts in groups.items() for amount in amounts],
    )
    expected = []
    for name, amounts in sorted(groups.items()):
        median = statistics.median(amounts)
        expected.append(
            (
                name,
                len(amounts),
                median,
                statistics.median(abs(amount - median) for amount in amounts),
            )
        )
    assert collect_sorted_tuples(median_and_mad(df, ["name"], limit)) == expected


@pytest.mark.parametrize("limit", [5, 100_000])
def test_values_at_ranks_returns_requested_rank_range(spark, limit):
    numbers = [*random.Random(2).choices(range(60), k=200), None, None]
    df = frame(
        spark,
        "name string, number int, weight long",
        [("only", number, 1) for number in numbers],
    )
    bucket = F.coalesce(F.floor(F.col("number") / 25), F.lit(99))
    result_df = values_at_ranks(
        df,
        ["name"],
        ["number"],
        bucket,
        lambda start, end, total: end > total - 90,
        limit,
    )
    sorted_numbers = sorted(numbers, key=lambda number: (number is None, number))
    expected = {
        (number, sorted_numbers.count(number), sorted_numbers.index(number), 202)
        for number in sorted_numbers[-90:]
    }
    assert (
        set(collect_sorted_tuples(result_df, "number", "weight", "start", "total"))
        == expected
    )


@pytest.mark.parametrize("chunk_edges", [8, 100_000])
def test_connected_components_handles_long_path_star_and_small_graphs(
    spark, chunk_edges
):
    path_edges = [(node, node + 1) for node in range(120)]
    star_edges = [(1000, leaf) for leaf in range(1001, 1100)]
    edges = [*path_edges, *star_edges, (2000, 2001), (2001, 2000), (3000, 3000)]
    random.Random(3).shuffle(edges)
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_tuples(
        connected_components(frame(spark, "a long, b long", edges), chunk_edges)
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(121)),
        list(range(1000, 1100)),
        [2000, 2001],
        [3000],
    ]


def test_selective_join_prefilters_before_shuffle_without_losing_matches(
    spark_without_broadcast,
):
    spark = spark_without_broadcast
    lookup = as_lookup(
        spark.range(-50, 300, 7).selectExpr("int(id) AS key", "id AS value")
    )
    joined_df = join_selective(
        spark.range(-9000, 9000).selectExpr("nullif(id % 3000, 6) AS key"),
        lookup,
        ["key"],
    )
    assert collect_sorted_tuples(joined_df) == [
        (key, key) for key in range(-50, 300, 7) if key != 6 for _ in range(3)
    ]
    plan = get_physical_plan(joined_df.select("*"))
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin LeftSemi")
