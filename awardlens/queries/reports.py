"""Reports per term of office: shares of spending, contracts and cancellations, with supporting breakdowns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from awardlens.operators import shares, spending, timing
from awardlens.operators.terms import Term
from awardlens.plans.cleaning import clean
from awardlens.plans.refresh import refresh_and_clean
from awardlens.plans.reports import (
    publish_reports,
    update_reports,
    write_labelled_report,
    write_reports,
)
from awardlens.queries import inputs
from awardlens.sources.scratch import new_scratch_path

CURRENT_TERM = Term("2025-2029", date(2025, 1, 2), date(2029, 1, 1))
LAST_FULL_TERM = Term("2021-2025", date(2021, 1, 2), date(2025, 1, 1))


def _read_contracts_and_terms(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[Term]]:
    return inputs.contracts(spark, data_dir), inputs.terms(spark, data_dir)


def _build_labelled_report(
    spark: SparkSession, data_dir: str, term: Term, dimension: str
) -> DataFrame:
    contracts_df = inputs.contracts(spark, data_dir)
    return write_labelled_report(
        contracts_df, term, dimension, new_scratch_path(spark, "reports")
    )


def share_by_contractor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contractor's share of spending, contracts and cancellations in the current term."""
    return _build_labelled_report(spark, data_dir, CURRENT_TERM, "contractors")


def share_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's share of spending, contracts and cancellations in the last full term."""
    return _build_labelled_report(spark, data_dir, LAST_FULL_TERM, "service")


def share_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's share of spending, contracts and cancellations in the current term."""
    return _build_labelled_report(spark, data_dir, CURRENT_TERM, "entityname")


def share_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the share reports for every term and all three dimensions in one run."""
    return write_reports(
        *_read_contracts_and_terms(spark, data_dir), new_scratch_path(spark, "reports")
    )


def publish_labelled_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the share reports for every term and dimension with user-facing names and labels."""
    return publish_reports(
        *_read_contracts_and_terms(spark, data_dir),
        new_scratch_path(spark, "published")
    )


def share_all_terms_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all share reports without ID lists, so row size stays bounded for large categories."""
    return write_reports(
        *_read_contracts_and_terms(spark, data_dir),
        new_scratch_path(spark, "reports"),
        with_ids=False
    )


def raw_to_share_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw contracts and write the share reports for every term and dimension."""
    store, rules_path = inputs.create_store_and_rules(spark, data_dir)
    clean(store, rules_path)
    return write_reports(
        store.fixed.read(), inputs.terms(spark, data_dir), store.reports
    )


def refresh_share_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new downloads, overwrite only the affected reports and return all stored reports."""
    store, rules_path = inputs.create_store_and_rules(spark, data_dir)
    terms = inputs.terms(spark, data_dir)
    clean(store, rules_path)
    update_reports(store, terms)
    refresh_and_clean(store, *inputs.read_runs_and_pages(spark, data_dir), rules_path)
    return update_reports(store, terms)


def share_report_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contracts in each share report category as rows instead of ID lists."""
    return shares.get_category_contracts(*_read_contracts_and_terms(spark, data_dir))


def contract_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate to one row per contract and term, with its amount and cancellation flag."""
    return shares.build_contract_rollup(*_read_contracts_and_terms(spark, data_dir))


def term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total spending and row, contract and cancellation counts for each term."""
    return shares.compute_term_totals(*_read_contracts_and_terms(spark, data_dir))


def cancelled_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancelled amounts and contract IDs per contractor, service and agency in each term."""
    return shares.compute_cancelled_amounts(*_read_contracts_and_terms(spark, data_dir))


def share_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile shares with totals per term and dimension, showing why they may not sum to 100%."""
    return shares.reconcile_shares(*_read_contracts_and_terms(spark, data_dir))


def share_change_between_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute share changes between consecutive terms for contractors, services and agencies."""
    return shares.compute_share_changes(*_read_contracts_and_terms(spark, data_dir))


def approx_share_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fast report by service and agency, using approximate contract and contractor counts."""
    return shares.approximate_shares(*_read_contracts_and_terms(spark, data_dir))


def split_contractors_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contractors listed more than once in a term's report because their spelling varies by year."""
    return spending.find_split_contractors(*_read_contracts_and_terms(spark, data_dir))


def top_contractors_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five contractors by amount for each agency and term."""
    return spending.get_top_contractors(*_read_contracts_and_terms(spark, data_dir))


def contractor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contractor market concentration by spending for each service and term."""
    return spending.compute_market_concentration(
        *_read_contracts_and_terms(spark, data_dir)
    )


def joint_award_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each term's spending to individual contractors, splitting joint awards evenly."""
    return spending.compute_joint_award_shares(
        *_read_contracts_and_terms(spark, data_dir)
    )


def service_group_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each term's spending by service group and service, with subtotals."""
    return spending.compute_service_subtotals(
        *_read_contracts_and_terms(spark, data_dir)
    )


def cancellations_across_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cancellation counts and median days to cancel by award term and cancellation term."""
    return timing.summarize_cancellations_by_term(
        *_read_contracts_and_terms(spark, data_dir)
    )


def inherited_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each agency's spending across terms, broken down by award term."""
    return timing.prorate_commitments_by_term(
        *_read_contracts_and_terms(spark, data_dir)
    )


def monthly_award_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly awards per agency and term to reveal spikes before a change of office."""
    return timing.compute_monthly_awards(*_read_contracts_and_terms(spark, data_dir))
