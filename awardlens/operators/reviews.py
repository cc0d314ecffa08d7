"""Apply the review log: a large, growing table of drop decisions and amount fixes.

Decisions are joined to rows on contract id and contractor key. A drop removes the matching rows. Fixes
are applied in log order, each only to rows whose current amount equals the fix's expected amount.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from awardlens.functions.numbers import money_sum, percent
from awardlens.operators.spellings import get_match_key
from awardlens.operators.terms import Term, filter_awards_by_terms, join_term_totals
from awardlens.skew.joins import (
    GROUP_LIMIT,
    Lookup,
    as_lookup,
    join_lookup,
    split_large_groups,
)
from awardlens.sources.scratch import stash

DECISION_JOIN_KEY = ("contractid", "contractor")
# Maximum number of decisions per join key to collect into an array and attach to each matching row.
HISTORY_LIMIT = 64


def filter_matchable_decisions(decisions_df: DataFrame) -> DataFrame:
    """Return the decisions with a non-null contract id and ``contractor`` key, as only these can match a row."""
    return decisions_df.withColumnRenamed(
        "normalized_contractors", "contractor"
    ).dropna(subset=list(DECISION_JOIN_KEY))


def compute_review_outcomes(
    df: DataFrame, decisions_df: DataFrame, history_limit: int = HISTORY_LIMIT
) -> DataFrame:
    """Add the ``contractor`` key, ``dropped``, ``reviewed_amount`` and ``fixes_applied`` to every row."""
    is_drop = F.col("verdict") == "drop"
    is_fix = (F.col("verdict") == "fix") & F.col("amounttopay").isNotNull()
    small_groups_df, large_groups_df = split_large_groups(
        filter_matchable_decisions(decisions_df).filter(is_drop | is_fix),
        DECISION_JOIN_KEY,
        history_limit,
    )
    if large_groups_df is not None:
        small_groups_df = small_groups_df.unionByName(large_groups_df.filter(is_drop))
    fix = F.when(is_fix, F.struct("review_id", "amounttopay", "amounttopay_new"))
    histories_df = small_groups_df.groupBy(*DECISION_JOIN_KEY).agg(
        F.bool_or(is_drop).alias("dropped"),
        F.sort_array(F.collect_list(fix)).alias("fixes"),
    )

    keyed_df = df.withColumn("contractor", get_match_key(df, "contractors"))
    joined_df = join_lookup(
        keyed_df, as_lookup(histories_df), DECISION_JOIN_KEY, "left"
    )
    initial_outcome = _outcome(F.col("amounttopay"), F.lit(0))
    outcome = F.coalesce(
        F.aggregate("fixes", initial_outcome, _apply_fix), initial_outcome
    )
    if large_groups_df is not None:
        outcome_lookup = _resolve_fix_chains(stash(large_groups_df.filter(is_fix)))
        joined_df = join_lookup(
            joined_df,
            outcome_lookup,
            [*DECISION_JOIN_KEY, "amounttopay"],
            "left",
            keys=keyed_df,
        )
        outcome = F.coalesce("chain_end", outcome)
    return joined_df.withColumn("outcome", outcome).select(
        *keyed_df.columns,
        F.coalesce("dropped", F.lit(False)).alias("dropped"),
        "outcome.*",
    )


def _outcome(amount: Column, fix_count: Column) -> Column:
    return F.struct(amount.alias("reviewed_amount"), fix_count.alias("fixes_applied"))


def _apply_fix(outcome: Column, fix: Column) -> Column:
    updated_outcome = _outcome(fix["amounttopay_new"], outcome["fixes_applied"] + 1)
    return F.when(
        outcome["reviewed_amount"] == fix["amounttopay"], updated_outcome
    ).otherwise(outcome)


def _resolve_fix_chains(fixes_df: DataFrame) -> Lookup:
    """Resolve the outcome per join key and starting amount for histories too large to collect into an array.

    Each fix points to the next fix that expects its new amount. Pointer jumping doubles the
    distance covered in each iteration, so a chain of n fixes is resolved in log2(n) joins.
    """
    chain_lookup = as_lookup(_link_next_fixes(fixes_df).withColumn("steps", F.lit(1)))
    while not chain_lookup.table.filter(F.col("next_id").isNotNull()).isEmpty():
        targets_df = chain_lookup.table.select(
            F.col("review_id").alias("next_id"), F.struct("*").alias("target")
        )
        joined_df = join_lookup(
            chain_lookup.table,
            Lookup(targets_df, chain_lookup.size),
            ["next_id"],
            "left",
        )
        is_resolved = F.col("next_id").isNull()
        chain_lookup = as_lookup(
            joined_df.select(
                "review_id",
                F.when(is_resolved, F.col("amount"))
                .otherwise(F.col("target.amount"))
                .alias("amount"),
                F.col("target.next_id").alias("next_id"),
                (F.col("steps") + F.coalesce("target.steps", F.lit(0))).alias("steps"),
            )
        )
    chain_heads_df = fixes_df.groupBy(*DECISION_JOIN_KEY, "amounttopay").agg(
        F.min("review_id").alias("review_id")
    )
    chain_end = _outcome(F.col("amount"), F.col("steps")).alias("chain_end")
    return as_lookup(
        chain_heads_df.join(chain_lookup.table, "review_id").select(
            *DECISION_JOIN_KEY, "amounttopay", chain_end
        )
    )


def _link_next_fixes(fixes_df: DataFrame) -> DataFrame:
    """Return each fix's new ``amount`` and ``next_id``, the next fix with the same join key that expects that amount.

    The log is split into blocks by ``review_id``, so no window partition holds more than one block of a key's fixes.
    """
    fix_events = F.array(
        F.struct(
            F.col("amounttopay").alias("amount"),
            F.col("review_id").alias("expected_by"),
        ),
        F.struct(
            F.col("amounttopay_new").alias("amount"),
            F.lit(None).cast("long").alias("expected_by"),
        ),
    )
    block = F.floor(F.col("review_id") / GROUP_LIMIT).alias("block")
    events_df = fixes_df.select(
        *DECISION_JOIN_KEY, "review_id", block, F.inline(fix_events)
    )
    amount_key = [*DECISION_JOIN_KEY, "amount"]
    later_blocks_window = (
        Window.partitionBy(*amount_key)
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_block_links_df = (
        events_df.groupBy(*amount_key, "block")
        .agg(F.min("expected_by").alias("first"))
        .select(
            *amount_key,
            "block",
            F.min("first").over(later_blocks_window).alias("beyond"),
        )
    )
    in_block_window = Window.partitionBy(*amount_key, "block").orderBy(
        F.desc("review_id"), F.asc_nulls_first("expected_by")
    )
    return (
        events_df.withColumn("nearby", F.min("expected_by").over(in_block_window))
        .filter(F.col("expected_by").isNull())
        .join(cross_block_links_df, [*amount_key, "block"], "left")
        .select("review_id", "amount", F.coalesce("nearby", "beyond").alias("next_id"))
    )


def apply_decisions(
    df: DataFrame, decisions_df: DataFrame, history_limit: int = HISTORY_LIMIT
) -> DataFrame:
    """Return the rows that were not dropped, with their corrected amount and ``fixes_applied``."""
    retained_df = compute_review_outcomes(df, decisions_df, history_limit).filter(
        ~F.col("dropped")
    )
    return retained_df.withColumn("amounttopay", F.col("reviewed_amount")).select(
        *df.columns, "fixes_applied"
    )


def compute_correction_impact(
    df: DataFrame, decisions_df: DataFrame, terms: Sequence[Term]
) -> DataFrame:
    """Compute each agency's spending and share per term, before and after applying the review log."""
    is_retained = ~F.col("dropped")
    agency_totals_df = stash(
        compute_review_outcomes(filter_awards_by_terms(df, terms), decisions_df)
        .groupBy("term_name", "entityid")
        .agg(
            money_sum("amounttopay").alias("amount_before"),
            money_sum(F.when(is_retained, F.col("reviewed_amount"))).alias(
                "amount_after"
            ),
            F.count_if("dropped").alias("dropped_rows"),
            F.count_if(
                is_retained & ~F.col("reviewed_amount").eqNullSafe(F.col("amounttopay"))
            ).alias("changed_rows"),
        )
    )
    suffixes = ("before", "after")
    term_totals_df = agency_totals_df.groupBy("term_name").agg(
        *(F.sum(f"amount_{suffix}").alias(f"all_{suffix}") for suffix in suffixes)
    )
    return join_term_totals(
        agency_totals_df.filter(F.col("entityid").isNotNull()), term_totals_df, terms
    ).select(
        *agency_totals_df.columns,
        *(
            percent(f"amount_{suffix}", f"all_{suffix}").alias(f"pct_{suffix}")
            for suffix in suffixes
        ),
    )
