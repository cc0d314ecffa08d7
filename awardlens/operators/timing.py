"""Timing of contract awards, payments and cancellations relative to terms of office."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from awardlens.functions.numbers import money_sum, percent
from awardlens.operators.terms import (
    Term,
    filter_awards_by_terms,
    get_grant_day,
    get_term_name,
)


def summarize_cancellations_by_term(df: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Return contract count, total amount and median days to cancellation by award term and cancellation term.

    The exact median keeps one counter per distinct day count, so its state is bounded by the span of the terms.
    """
    contracts_df = (
        df.filter(F.col("contractid").isNotNull())
        .groupBy("contractid")
        .agg(
            F.min(get_grant_day(df)).alias("awarded"),
            F.min(F.col("cancellationdate").cast("date")).alias("cancelled"),
            F.sum("amounttopay").alias("value"),
        )
    )
    return (
        contracts_df.withColumns(
            {
                "award_term": get_term_name(F.col("awarded"), terms),
                "cancel_term": get_term_name(F.col("cancelled"), terms),
            }
        )
        .dropna(subset=["award_term", "cancel_term"])
        .groupBy("award_term", "cancel_term")
        .agg(
            F.count("*").alias("contracts"),
            money_sum("value").alias("amount"),
            F.median(F.datediff("cancelled", "awarded")).alias("median_days"),
        )
    )


def prorate_commitments_by_term(df: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Prorate uncancelled contracts over their effective days and sum by agency, award term and paying term."""
    start_date, end_date = (
        F.col(column).cast("date")
        for column in ("effectivedatefrom", "effectivedateto")
    )

    def get_term_overlap(term: Term) -> Column:
        days = (
            F.datediff(
                F.least(end_date, F.lit(term.date_to)),
                F.greatest(start_date, F.lit(term.date_from)),
            )
            + 1
        )
        return F.struct(F.lit(term.name), days)

    overlaps = F.array(*map(get_term_overlap, terms)).cast(
        "array<struct<paying_term:string,days:int>>"
    )
    prorated_amount = (
        F.col("amounttopay").cast("double")
        * F.col("days")
        / (F.datediff(end_date, start_date) + 1)
    )
    return (
        filter_awards_by_terms(df, terms)
        .filter(F.col("entityid").isNotNull() & F.col("amounttopay").isNotNull())
        .filter(F.col("cancellationdate").isNull() & (start_date <= end_date))
        .select("*", F.inline(overlaps))
        .filter(F.col("days") > 0)
        .groupBy("entityid", F.col("term_name").alias("award_term"), "paying_term")
        .agg(F.count("*").alias("row_count"), F.sum(prorated_amount).alias("amount"))
    )


def compute_monthly_awards(df: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Return monthly awards and running totals by term and agency. Windows run over months, not input rows."""
    agency_window = Window.partitionBy("term_name", "entityid")
    return (
        filter_awards_by_terms(df, terms)
        .filter(F.col("entityid").isNotNull())
        .groupBy(
            "term_name",
            "entityid",
            F.trunc(get_grant_day(df), "month").alias("award_month"),
        )
        .agg(
            money_sum("amounttopay").alias("amount"),
            F.count_distinct("contractid").alias("contracts"),
        )
        .withColumn(
            "running_amount", F.sum("amount").over(agency_window.orderBy("award_month"))
        )
        .withColumn("total", F.sum("amount").over(agency_window))
        .withColumn("running_pct", percent("running_amount", "total"))
        .drop("total")
    )
