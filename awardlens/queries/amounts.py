"""Amount outlier queries: robust statistics, outlier detection and review queues."""

from pyspark.sql import DataFrame, SparkSession

from awardlens.operators import outliers, peeling, triage
from awardlens.operators.outliers import DEFAULT_OUTLIER_CONFIG
from awardlens.plans import outliers as jobs
from awardlens.plans.ingest import read_yearly_files
from awardlens.plans.stages import write_merged
from awardlens.queries import inputs
from awardlens.sources.scratch import new_scratch_path


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts far from their contractor's median for manual review."""
    return jobs.find_outliers(
        inputs.contracts(spark, data_dir), new_scratch_path(spark, "outliers")
    ).flagged


def contractor_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contractor's exact median amount and median absolute deviation (MAD)."""
    return jobs.write_contractor_stats(
        inputs.contracts(spark, data_dir), new_scratch_path(spark, "stats")
    )


def outlier_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the row counts of an outlier run's input and both persisted outputs."""
    return jobs.find_outliers(
        inputs.contracts(spark, data_dir), new_scratch_path(spark, "outliers")
    ).counts


def raw_to_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amount outliers across all downloaded years and both file schemas, before corrections."""
    contracts_df, _ = read_yearly_files(
        spark, inputs.create_yearly_files_folder(spark, data_dir)
    )
    merged_df, _ = write_merged(contracts_df, new_scratch_path(spark, "merged"))
    return jobs.find_outliers(merged_df, new_scratch_path(spark, "outliers")).flagged


def service_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amount outliers within each service and year."""
    return outliers.find_service_outliers(inputs.contracts(spark, data_dir))


def zero_mad_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find atypical amounts of flat-fee (zero MAD) contractors, which the robust z-score cannot flag."""
    return outliers.find_flat_fee_outliers(inputs.contracts(spark, data_dir))


def peel_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows removed by repeating outlier detection until no outliers remain."""
    return peeling.find_outliers_iteratively(inputs.contracts(spark, data_dir))


def outlier_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unreviewed outliers with the details needed to locate the source document."""
    contracts_df = inputs.contracts(spark, data_dir)
    decisions_df = inputs.decisions(spark, data_dir)
    return jobs.write_review_queue(
        contracts_df, decisions_df, new_scratch_path(spark, "queue")
    )


def propose_thousandfold_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft fix rules for flagged amounts that look a thousand times too large."""
    return jobs.write_fix_proposals(
        inputs.contracts(spark, data_dir), new_scratch_path(spark, "proposals")
    )


def outliers_after_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining and new outliers after applying the review log."""
    return triage.outliers_after_review(
        inputs.contracts(spark, data_dir), inputs.decisions(spark, data_dir)
    )


def approx_contractor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each contractor's median and MAD with quantile sketches, within 0.1% rank error."""
    amounts_df = DEFAULT_OUTLIER_CONFIG.contractor_amounts(
        inputs.contracts(spark, data_dir)
    )
    return DEFAULT_OUTLIER_CONFIG.approximate_stats(amounts_df)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per service group and year, to help choose review thresholds."""
    return outliers.compute_amount_quantiles(inputs.contracts(spark, data_dir))
