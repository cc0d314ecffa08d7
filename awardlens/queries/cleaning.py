"""Cleaning queries: date and label normalization, input validation and the end-to-end cleaning job."""

from pyspark.sql import DataFrame, SparkSession

from awardlens.operators import normalize, quality
from awardlens.plans.cleaning import CleaningOptions, clean, reconcile_stages
from awardlens.plans.ingest import write_invalid_rows
from awardlens.plans.stages import write_normalized
from awardlens.queries import inputs
from awardlens.sources.scratch import new_scratch_path
from awardlens.sources.tables import read_with_inferred_schema, read_table

CURRENT_YEAR = 2025


def normalize_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw contract dates into timestamps and flatten the contractor JSON into a single label."""
    raw_df = read_with_inferred_schema(spark, data_dir, "raw_contracts")
    return write_normalized(raw_df, new_scratch_path(spark, "normalized")).rows


def iso_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date string with its format and ISO-8601 representation."""
    return normalize.profile_date_values(read_table(spark, data_dir, "raw_contracts"))


def normalization_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that normalization changes or cannot parse, per year and column."""
    return normalize.count_normalization_changes(
        read_table(spark, data_dir, "raw_contracts")
    )


def repair_epoch_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse early grant dates whose millisecond epochs are small enough to be mistaken for seconds."""
    return normalize.find_epoch_unit_mismatches(
        read_table(spark, data_dir, "early_contracts")
    )


def recover_free_text_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date values that the fixed formats cannot parse, with a free-text parse where possible."""
    return normalize.free_text_dates(read_table(spark, data_dir, "raw_contracts"))


def validate_raw_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows that reports would silently drop or miscount, with their validation errors."""
    return write_invalid_rows(
        read_table(spark, data_dir, "raw_contracts"), new_scratch_path(spark, "faulty")
    ).rows


def repeated_row_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exact duplicates, which reports include in totals, inflate each agency's yearly spending."""
    return quality.compute_duplicate_impact(inputs.contracts(spark, data_dir))


def clean_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all raw contracts, add match keys, canonicalize spellings and apply corrections."""
    store, rules = inputs.create_store_and_rules(spark, data_dir)
    clean(store, rules)
    return store.cleaned()


def reclean_one_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the table without rules, then reprocess only the current year with new rules."""
    store, rules = inputs.create_store_and_rules(spark, data_dir)
    clean(store)
    if CURRENT_YEAR in store.raw.partitions():
        clean(store, rules, [CURRENT_YEAR], from_scratch=True)
    return store.cleaned()


def resume_stopped_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after the merge, resume it, and return row counts and amounts per year and persisted stage."""
    store, rules = inputs.create_store_and_rules(spark, data_dir)
    options = CleaningOptions(keep_normalized=True)
    clean(store, rules, options=options, stop_after="merged")
    clean(store, rules, options=options)
    return reconcile_stages(store)
