"""Shares of spending, contracts and cancellations by contractor, service and agency.

Rows are pre-aggregated by contract, or by id prefix when id lists are needed. This spreads a large
category across many tasks, and the results are partially aggregated by category before the next shuffle.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlens.functions.keys import has_match_key, match_key
from awardlens.functions.numbers import count_sum, money_sum, percent
from awardlens.operators.terms import (
    Term,
    filter_awards_by_terms,
    sort_terms,
    filter_by_terms,
    term_names,
    join_term_totals,
)
from awardlens.schema import DIMENSIONS, MONEY_SUM

CATEGORY_KEY = ("term_name", "dimension", "category")
REPORT_COLUMNS = (
    "all_amount",
    "all_cancelled",
    "all_contracts",
    "amount",
    "amount_pct",
    "cancelled",
    "cancelled_pct",
    "cancelled_ids",
    "contracts",
    "contracts_pct",
    "contract_ids",
)
# An HLL sketch with 2**14 registers estimates a distinct count to within about 0.8%.
_SKETCH_BITS = 14
_ID_PREFIX_DIGITS = 4


def validate_dimensions(dimensions: Iterable[str]) -> list[str]:
    """Lowercase and deduplicate the dimensions. Raise ``ValueError`` if none are given or any is unknown."""
    normalized = list(dict.fromkeys(dimension.lower() for dimension in dimensions))
    if not normalized or set(normalized) - set(DIMENSIONS):
        raise ValueError(
            f"Dimensions must be among {', '.join(DIMENSIONS)}, not {normalized}"
        )
    return normalized


def _explode_dimensions(
    df: DataFrame, dimensions: Iterable[str], *passthrough_columns: str
) -> DataFrame:
    """Unpivot to one row per input row and dimension, dropping rows with a null ``category``."""
    unpivoted_df = df.unpivot(
        ["term_name", *passthrough_columns],
        validate_dimensions(dimensions),
        "dimension",
        "category",
    )
    return unpivoted_df.filter(F.col("category").isNotNull())


def _is_cancelled() -> Column:
    return F.col("cancellationdate").isNotNull()


def _aggregate_by_contract(df: DataFrame, *group_keys: str) -> DataFrame:
    return df.groupBy(*group_keys, "contractid").agg(
        F.count("*").alias("row_count"),
        money_sum("amounttopay").alias("amount"),
        F.bool_or(_is_cancelled()).alias("is_cancelled"),
    )


def _aggregate_by_category_and_contract(
    df: DataFrame, dimensions: Iterable[str]
) -> DataFrame:
    return _aggregate_by_contract(
        _explode_dimensions(
            df, dimensions, "contractid", "amounttopay", "cancellationdate"
        ),
        *CATEGORY_KEY,
    )


def _build_measures(prefix: str = "") -> list[Column]:
    """Build aggregates over the output of :func:`_aggregate_by_contract`, excluding null contract ids."""
    contract_id = F.col("contractid")
    return [
        money_sum(F.when(contract_id.isNotNull(), F.col("amount"))).alias(
            f"{prefix}amount"
        ),
        F.count(contract_id).alias(f"{prefix}contracts"),
        F.count(F.when(F.col("is_cancelled"), contract_id)).alias(f"{prefix}cancelled"),
    ]


def _aggregate_by_category(
    df: DataFrame, measures: Sequence[Column], **id_columns: Column
) -> DataFrame:
    """Aggregate additive measures by category and collect distinct ids into sorted string arrays.

    Ids are collected and sorted per id prefix, across many tasks. The final task for a large
    category only has to concatenate the sorted chunks.
    """
    if not id_columns:
        return df.groupBy(*CATEGORY_KEY).agg(*measures)
    id_prefix = F.left(
        F.col("contractid").cast("string"), F.lit(_ID_PREFIX_DIGITS)
    ).alias("stretch")
    sorted_ids = (
        F.sort_array(F.collect_set(ids).cast("array<string>")).alias(name)
        for name, ids in id_columns.items()
    )
    chunks = df.groupBy(*CATEGORY_KEY, id_prefix).agg(*measures, *sorted_ids)
    sorted_chunks = F.sort_array(F.collect_list(F.struct("stretch", *id_columns)))
    return chunks.groupBy(*CATEGORY_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in chunks.drop(*CATEGORY_KEY, "stretch", *id_columns).columns
        ),
        *(F.flatten(sorted_chunks[name]).alias(name) for name in id_columns),
    )


def _aggregate_measures_and_ids(df: DataFrame, dimensions: Iterable[str]) -> DataFrame:
    """Compute each category's id lists and the same measures as :func:`_build_measures`.

    Counts come from the sizes of the id sets, which avoids a shuffle by contract.
    """
    contract_id = F.col("contractid")
    cancelled_id = F.when(_is_cancelled(), contract_id)
    measures = [
        money_sum(F.when(contract_id.isNotNull(), F.col("amounttopay"))).alias(
            "amount"
        ),
        F.size(F.collect_set(contract_id)).alias("contracts"),
        F.size(F.collect_set(cancelled_id)).alias("cancelled"),
    ]
    unpivoted_df = _explode_dimensions(
        df, dimensions, "contractid", "amounttopay", "cancellationdate"
    )
    return _aggregate_by_category(
        unpivoted_df, measures, contract_ids=contract_id, cancelled_ids=cancelled_id
    )


def _fill_null_measures(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill null measures with zero for rows left unmatched by an outer join."""
    return report.withColumns(
        {
            name: F.coalesce(name, F.lit(0))
            for name in report.columns
            if name not in keys
        }
    )


def build_contract_rollup(df: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Return the row count, total amount and whether any row is cancelled, per term and contract."""
    return _aggregate_by_contract(filter_awards_by_terms(df, terms), "term_name")


def _aggregate_totals(in_term_df: DataFrame) -> DataFrame:
    contracts = _aggregate_by_contract(in_term_df, "term_name")
    return contracts.groupBy("term_name").agg(
        count_sum("row_count").alias("row_count"), *_build_measures("all_")
    )


def compute_term_totals(df: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Compute total rows, spending, contracts and cancellations per term, with zeros for empty terms."""
    totals = join_term_totals(
        term_names(df.sparkSession, terms),
        _aggregate_totals(filter_by_terms(df, terms)),
        terms,
        "left",
    )
    return _fill_null_measures(totals, ["term_name"])


def build_share_report(
    df: DataFrame,
    terms: Sequence[Term],
    dimensions: Iterable[str] = DIMENSIONS,
    with_ids: bool = True,
) -> DataFrame:
    """Build the share report, with one row per term, dimension and category.

    Rows without a category count only toward the totals, and a contract in two categories counts in
    both, so shares may not add up to 100.

    A category's id lists must fit in one row. For categories with many millions of contracts,
    pass ``with_ids=False`` and get the ids from :func:`get_category_contracts` instead.
    """
    in_term_df = filter_by_terms(df, terms)
    if with_ids:
        categories = _aggregate_measures_and_ids(in_term_df, dimensions)
    else:
        categories = _aggregate_by_category(
            _aggregate_by_category_and_contract(in_term_df, dimensions),
            _build_measures(),
        )
    report = join_term_totals(
        categories, _aggregate_totals(in_term_df), terms
    ).withColumns(
        {
            f"{measure}_pct": percent(measure, f"all_{measure}")
            for measure in ("amount", "contracts", "cancelled")
        }
        | {column: F.col(column).cast("double") for column in ("amount", "all_amount")}
    )
    return report.select(
        *CATEGORY_KEY,
        *(name for name in REPORT_COLUMNS if with_ids or not name.endswith("_ids")),
    )


def get_category_contracts(
    df: DataFrame, terms: Sequence[Term], dimensions: Iterable[str] = DIMENSIONS
) -> DataFrame:
    """Return one row per share report category and contract, with the contract's amount in that category."""
    return _aggregate_by_category_and_contract(
        filter_awards_by_terms(df, terms), dimensions
    )


def compute_cancelled_amounts(
    df: DataFrame, terms: Sequence[Term], dimensions: Iterable[str] = DIMENSIONS
) -> DataFrame:
    """Compute the cancelled amount, total amount and cancelled ids for each category with a cancelled row."""
    cancelled_id = F.when(_is_cancelled(), F.col("contractid")).alias("contractid")
    partial_sums = (
        _explode_dimensions(
            filter_by_terms(df, terms),
            dimensions,
            "contractid",
            "amounttopay",
            "cancellationdate",
        )
        .groupBy(*CATEGORY_KEY, _is_cancelled().alias("is_cancelled"), cancelled_id)
        .agg(F.sum("amounttopay").alias("amount"))
    )
    measures = [
        money_sum(F.when(F.col("is_cancelled"), F.col("amount"))).alias(
            "cancelled_amount"
        ),
        money_sum("amount").alias("row_amount"),
        F.count("contractid").alias("cancelled"),
        F.count_if("is_cancelled").alias("cancelled_parts"),
    ]
    categories = _aggregate_by_category(
        partial_sums, measures, cancelled_ids=F.col("contractid")
    )
    return categories.filter(F.col("cancelled_parts") > 0).drop("cancelled_parts")


def approximate_shares(
    df: DataFrame,
    terms: Sequence[Term],
    dimensions: Iterable[str] = ("service", "entityname"),
) -> DataFrame:
    """Compute exact spending and approximate distinct contract and contractor counts in one small shuffle."""
    contractor_hash = F.when(
        has_match_key("contractors"), F.xxhash64(match_key("contractors"))
    )
    awards = filter_awards_by_terms(df, terms).withColumn("contractor", contractor_hash)

    def estimate_distinct_count(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_BITS))

    return (
        _explode_dimensions(
            awards, dimensions, "contractid", "contractor", "amounttopay"
        )
        .groupBy(*CATEGORY_KEY)
        .agg(
            money_sum("amounttopay").alias("amount"),
            estimate_distinct_count("contractid").alias("approx_contracts"),
            estimate_distinct_count("contractor").alias("approx_contractors"),
        )
    )


def reconcile_shares(
    df: DataFrame, terms: Sequence[Term], dimensions: Iterable[str] = DIMENSIONS
) -> DataFrame:
    """Report why shares do not add up to 100: amounts with no id or category, and multi-category contracts."""
    dimensions = validate_dimensions(dimensions)
    report_keys = ["term_name", "dimension"]
    has_id = F.col("contractid").isNotNull()
    has_category = F.col("category").isNotNull()
    contracts = (
        filter_by_terms(df, terms)
        .unpivot(
            ["term_name", "contractid", "amounttopay"],
            dimensions,
            "dimension",
            "category",
        )
        .groupBy(*report_keys, "contractid")
        .agg(
            F.sum(F.when(has_category, F.col("amounttopay"))).alias("categorized"),
            F.sum(F.when(~has_category, F.col("amounttopay"))).alias("uncategorized"),
            F.sum("amounttopay").alias("amount"),
            (F.min("category") != F.max("category")).alias("in_several"),
        )
    )
    metrics = contracts.groupBy(*report_keys).agg(
        money_sum(F.when(has_id, F.col("categorized"))).alias("categorized_amount"),
        money_sum(F.when(has_id, F.col("uncategorized"))).alias("uncategorized_amount"),
        money_sum(F.when(~has_id, F.col("amount"))).alias("no_id_amount"),
        F.count("contractid").alias("all_contracts"),
        F.count_if(has_id & F.col("in_several").isNull()).alias(
            "uncategorized_contracts"
        ),
        F.count_if(has_id & F.col("in_several")).alias("multi_category_contracts"),
    )
    term_dimensions = term_names(df.sparkSession, terms).withColumn(
        "dimension", F.explode(F.lit(dimensions))
    )
    return _fill_null_measures(
        term_dimensions.join(metrics, report_keys, "left"), report_keys
    )


def compute_share_changes(
    df: DataFrame, terms: Sequence[Term], dimensions: Iterable[str] = DIMENSIONS
) -> DataFrame:
    """Compare each match key's spending and share in each term with the previous term."""
    awards = filter_awards_by_terms(df, terms)
    unpivoted_df = _explode_dimensions(awards, dimensions, "amounttopay")
    spelling_totals = unpivoted_df.groupBy(*CATEGORY_KEY).agg(
        money_sum("amounttopay").alias("amount")
    )
    keyed_df = spelling_totals.filter(has_match_key("category")).withColumn(
        "name_key", match_key("category")
    )
    term_totals = awards.groupBy("term_name").agg(
        money_sum("amounttopay").alias("amount")
    )
    totals = _compare_with_previous_term(term_totals, terms).toDF(
        "term_name", "total", "previous_total"
    )
    movement = (
        F.when(F.col("previous").isNull(), "new")
        .when(F.col("current").isNull(), "gone")
        .otherwise("stayed")
    )
    return join_term_totals(
        _compare_with_previous_term(keyed_df, terms, "dimension", "name_key"),
        totals,
        terms,
    ).select(
        "term_name",
        "dimension",
        "name_key",
        F.coalesce("current", F.lit(0)).cast(MONEY_SUM).alias("amount"),
        F.coalesce("previous", F.lit(0)).cast(MONEY_SUM).alias("previous_amount"),
        percent("current", "total").alias("amount_pct"),
        percent("previous", "previous_total").alias("previous_pct"),
        movement.alias("movement"),
    )


def _compare_with_previous_term(
    amounts: DataFrame, terms: Sequence[Term], *keys: str
) -> DataFrame:
    """Return each key's ``current`` and ``previous`` amount (null if no rows) for every term after the first."""
    term_pairs = F.array(
        *(
            F.struct(F.lit(previous.name), F.lit(current.name))
            for previous, current in pairwise(sort_terms(terms))
        )
    )
    term_name = F.col("term_name")
    matching_pairs = F.filter(
        term_pairs.cast("array<struct<previous:string,current:string>>"),
        lambda pair: (pair["previous"] == term_name) | (pair["current"] == term_name),
    )

    def sum_period_amount(period: str) -> Column:
        return F.sum(F.when(F.col("step")[period] == term_name, F.col("amount"))).alias(
            period
        )

    return (
        amounts.withColumn("step", F.explode(matching_pairs))
        .groupBy(F.col("step.current").alias("term_name"), *keys)
        .agg(sum_period_amount("current"), sum_period_amount("previous"))
    )
