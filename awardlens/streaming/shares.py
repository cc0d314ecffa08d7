"""Incrementally maintained shares per term, at a cost that scales with the batch rather than the history.

Each row is exploded into *facts* (a contract exists, a contract is cancelled), once for its category
and once for the term total. The stream deduplicates these facts, which turns the
distinct counts into plain running counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.functions.numbers import money_sum, percent
from awardlens.operators.shares import validate_dimensions
from awardlens.operators.terms import Term, filter_awards_by_terms, join_term_totals
from awardlens.schema import MONEY_SUM, struct_of
from awardlens.sources.partitioned import empty_frame
from awardlens.sources.scratch import stash
from awardlens.streaming.combining import combine_locally
from awardlens.streaming.runner import run_available_now
from awardlens.streaming.sinks import publish_version, read_latest_version

_MEASURES = ("amount", "contracts", "cancelled")
_GROUP_KEYS = ("term_name", "category")


def track_shares(
    rows: DataFrame, terms: Sequence[Term], dimension: str, path: str, checkpoint: str
) -> DataFrame:
    """Maintain a report of spending, contracts and cancellations per category and return the stored report."""
    (dimension,) = validate_dimensions([dimension])
    awards = filter_awards_by_terms(rows, terms).select(
        "term_name",
        F.col(dimension).alias("category"),
        "contractid",
        F.col("cancellationdate").isNotNull().alias("is_cancellation"),
        F.col("amounttopay").cast(MONEY_SUM).alias("amount"),
    )
    # A null category marks the term total, as in a rollup.
    rollup_categories = F.array_distinct(F.array(F.lit(None), "category"))
    exploded_df = combine_locally(awards, "amount").withColumn(
        "category", F.explode(rollup_categories)
    )
    fact_types = F.array_distinct(F.array(F.lit(False), "is_cancellation"))
    distinct_facts = (
        exploded_df.drop("amount")
        .withColumn("is_cancellation", F.explode(fact_types))
        .dropDuplicates()
    )
    running_totals = (
        distinct_facts.unionByName(
            exploded_df.select(*_GROUP_KEYS, "amount"), allowMissingColumns=True
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            money_sum("amount").alias("amount"),
            F.count_if(~F.col("is_cancellation")).alias("contracts"),
            F.count_if("is_cancellation").alias("cancelled"),
        )
    )

    def write_batch(rollup_df: DataFrame, _: int) -> None:
        publish_version(_compute_shares(stash(rollup_df), terms), path)

    run_available_now(running_totals, checkpoint, write_batch, "complete")
    spark = rows.sparkSession
    return read_latest_version(
        spark,
        path,
        struct_of(
            _compute_shares(empty_frame(spark, running_totals.schema), terms).schema
        ),
    )


def _compute_shares(rollup_df: DataFrame, terms: Sequence[Term]) -> DataFrame:
    is_total = F.col("category").isNull()
    totals = rollup_df.filter(is_total).select(
        "term_name", *(F.col(name).alias(f"all_{name}") for name in _MEASURES)
    )
    columns = [
        column
        for name in _MEASURES
        for column in (name, percent(name, f"all_{name}").alias(f"{name}_pct"))
    ]
    report = join_term_totals(rollup_df.filter(~is_total), totals, terms).select(
        *_GROUP_KEYS, *columns
    )
    return report.withColumn("amount", F.col("amount").cast("double"))
