"""Spending analysis by term: top contractors, market concentration, joint awards and subtotals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from awardlens.functions.keys import has_match_key, match_key, parties
from awardlens.functions.numbers import money_sum, percent
from awardlens.operators.spellings import select_canonical
from awardlens.operators.terms import (
    Term,
    filter_awards_by_terms,
    get_grant_day,
    get_term_name,
    join_term_totals,
)
from awardlens.schema import YEAR
from awardlens.skew.joins import GROUP_LIMIT, as_lookup, join_lookup
from awardlens.skew.ranks import magnitude_bucket, values_at_ranks
from awardlens.sources.scratch import stash

_MARKET_KEY = ("term_name", "service_key")


def get_top_contractors(
    df: DataFrame, terms: Sequence[Term], top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` contractors by amount for each term and agency.

    Each task applies the per-agency top-N limit locally before the shuffle.
    """
    agency_keys = ["term_name", "entityid"]
    contractor_totals = stash(
        filter_awards_by_terms(df, terms)
        .filter(F.col("entityid").isNotNull() & has_match_key("contractors"))
        .groupBy(*agency_keys, match_key("contractors").alias("contractor"))
        .agg(
            money_sum("amounttopay").alias("amount"),
            F.count_distinct("contractid").alias("contracts"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(*agency_keys).orderBy(F.desc("amount"), "contractor")
    )
    top_contractors = contractor_totals.withColumn("place", rank).filter(
        F.col("place") <= top_n
    )
    agency_totals = contractor_totals.groupBy(*agency_keys).agg(
        F.sum("amount").alias("total")
    )
    return top_contractors.join(agency_totals, agency_keys).select(
        *agency_keys,
        "place",
        "contractor",
        "amount",
        "contracts",
        percent("amount", "total").alias("amount_pct"),
    )


def compute_market_concentration(
    df: DataFrame, terms: Sequence[Term], group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Compute the top share, Herfindahl index and fewest contractors covering half of spending, per term and service.

    To avoid fully sorting a service, first find the contractor total at which the running sum reaches
    half of spending. Counting the larger totals is then a plain aggregation.
    """
    paid = F.col("paid")
    contractor_totals = stash(
        filter_awards_by_terms(df, terms)
        .filter(has_match_key("service") & has_match_key("contractors"))
        .groupBy(
            "term_name",
            match_key("service").alias("service_key"),
            match_key("contractors"),
        )
        .agg(F.sum("amounttopay").alias("paid"))
        .filter(paid > 0)
        .select(*_MARKET_KEY, "paid")
    )
    markets = (
        join_lookup(
            contractor_totals,
            as_lookup(_find_half_spend_thresholds(contractor_totals, group_limit)),
            _MARKET_KEY,
        )
        .groupBy(*_MARKET_KEY)
        .agg(
            F.count("*").alias("contractor_count"),
            money_sum(paid).alias("amount"),
            F.max(paid).alias("largest"),
            F.sum(F.pow(paid * 100, 2)).alias("squares"),
            (F.count_if(paid > F.col("mark")) + F.max("needed_at_mark")).alias(
                "contractors_for_half"
            ),
        )
    )
    return markets.select(
        *_MARKET_KEY,
        "contractor_count",
        "amount",
        percent("largest", "amount").alias("top_pct"),
        F.least(F.col("squares") / F.pow("amount", 2), F.lit(10_000.0)).alias("hhi"),
        "contractors_for_half",
    )


def _find_half_spend_thresholds(
    contractor_totals: DataFrame, group_limit: int
) -> DataFrame:
    """Find the contractor total (``mark``) at which each market's running sum, largest first, reaches half of spending.

    Several contractors may tie at this threshold; ``needed_at_mark`` is how many of them are needed to reach half.
    """

    def crosses_half(start: Column, end: Column, total: Column) -> Column:
        return (start * 2 < total) & (total <= end * 2)

    # Use whole cents to keep the running sums exact: Spark reduces decimal scale when it widens a sum.
    cents = (F.col("paid") * 100).cast("decimal(28,0)")
    weighted_df = contractor_totals.withColumns(
        {"rank": -F.col("paid"), "weight": cents}
    )
    thresholds = values_at_ranks(
        weighted_df,
        _MARKET_KEY,
        ["rank", "paid"],
        magnitude_bucket("rank"),
        crosses_half,
        group_limit,
    )
    doubled_shortfall = F.col("total") - F.col("start") * 2
    doubled_cents = cents * 2
    contractors_needed = F.call_function(
        "div", doubled_shortfall + doubled_cents - 1, doubled_cents
    )
    return thresholds.select(
        *_MARKET_KEY,
        F.col("paid").alias("mark"),
        contractors_needed.alias("needed_at_mark"),
    )


def compute_joint_award_shares(df: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Compute each party's sole and joint award amounts, and its credited total with joint awards split equally."""
    amount = F.col("amounttopay")
    party_count = F.col("party_count")
    awards = filter_awards_by_terms(df, terms).withColumn(
        "parties", parties("contractors")
    )
    return (
        awards.withColumn("party_count", F.size("parties"))
        .withColumn("party", F.explode_outer("parties"))
        .filter(F.col("party").isNotNull())
        .groupBy("term_name", "party")
        .agg(
            money_sum(F.when(party_count == 1, amount)).alias("sole_amount"),
            money_sum(F.when(party_count > 1, amount)).alias("joint_amount"),
            F.coalesce(F.sum(amount / party_count).cast("double"), F.lit(0.0)).alias(
                "credited_amount"
            ),
            F.count_distinct("contractid").alias("contracts"),
        )
    )


def compute_service_subtotals(df: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Roll up spending by service, service group and term; ``'*'`` marks a rolled-up level."""
    awards = filter_awards_by_terms(df, terms)
    levels = ["term_name", "group_key", "service_key"]
    subtotals = (
        awards.withColumns(
            {
                "group_key": match_key("servicegroup"),
                "service_key": match_key("service"),
            }
        )
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            money_sum("amounttopay").alias("amount"),
            F.count_distinct("contractid").alias("contracts"),
        )
    )
    term_totals = awards.groupBy("term_name").agg(F.sum("amounttopay").alias("total"))
    tier = (
        F.when(F.col("group_key").isNull(), "term")
        .when(F.col("service_key").isNull(), "group")
        .otherwise("service")
    )
    return join_term_totals(subtotals, term_totals, terms).select(
        "term_name",
        tier.alias("tier"),
        *(F.coalesce(key, F.lit("*")).alias(key) for key in levels[1:]),
        "amount",
        "contracts",
        percent("amount", "total").alias("amount_pct"),
    )


def find_split_contractors(df: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Find contractors listed more than once in a term's report because their canonical spelling varies by year.

    A contractor has at most one label per grant year, which bounds the size of each label list.
    """
    term_name = F.when(
        F.col("contractid").isNotNull(), get_term_name(get_grant_day(df), terms)
    )
    spellings = stash(
        df.groupBy(
            YEAR, F.col("contractors").alias("raw_value"), term_name.alias("term_name")
        )
        .agg(F.count("*").alias("freq"), money_sum("amounttopay").alias("amount"))
        .withColumn("norm_value", match_key("raw_value"))
    ).filter(F.col("norm_value") != "")
    spelling_counts = spellings.groupBy(YEAR, "norm_value", "raw_value").agg(
        F.sum("freq").alias("freq")
    )
    yearly_totals = (
        spellings.filter(F.col("term_name").isNotNull())
        .groupBy(YEAR, "norm_value", "term_name")
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        yearly_totals.join(
            select_canonical(spelling_counts, [YEAR]), [YEAR, "norm_value"]
        )
        .groupBy("term_name", F.col("norm_value").alias("contractor"), "canonical")
        .agg(F.sum("amount").alias("part"))
        .groupBy("term_name", "contractor")
        .agg(
            F.sort_array(F.collect_list("canonical")).alias("labels"),
            F.sum("part").alias("amount"),
            F.max("part").alias("largest_part"),
        )
        .filter(F.size("labels") > 1)
    )
