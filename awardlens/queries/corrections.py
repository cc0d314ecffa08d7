"""Correction queries: hand-written rule files and the review decision log."""

from pyspark.sql import DataFrame, SparkSession

from awardlens.operators import reviews
from awardlens.operators.corrections import load_corrections
from awardlens.operators.rules import explode_rule_fields
from awardlens.operators.spellings import add_match_keys
from awardlens.plans import stages
from awardlens.queries import inputs
from awardlens.sources.rule_files import read_rule_files
from awardlens.sources.scratch import new_scratch_path
from awardlens.sources.tables import read_with_inferred_schema


def parse_rule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conditions and assignments of all rule files, in declaration order."""
    return explode_rule_fields(
        read_rule_files(spark, inputs.create_rules_folder(spark, data_dir))
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all drop rules, then all fix rules, to the keyed contracts."""
    keyed_df = add_match_keys(
        read_with_inferred_schema(spark, data_dir, "contract_rows")
    )
    return stages.write_fixed(
        keyed_df,
        inputs.create_rules_folder(spark, data_dir),
        new_scratch_path(spark, "fixed"),
    )


def rule_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each rule would match, to find unused or overly broad rules."""
    keyed_df = add_match_keys(inputs.contracts(spark, data_dir))
    rule_files = read_rule_files(spark, inputs.create_rules_folder(spark, data_dir))
    return load_corrections(rule_files, keyed_df.schema).match_counts(keyed_df)


def apply_review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the review log's drops and amount fixes to the contracts."""
    contracts_df = read_with_inferred_schema(spark, data_dir, "contract_rows")
    return stages.write_reviewed(
        contracts_df,
        inputs.decisions(spark, data_dir),
        new_scratch_path(spark, "reviewed"),
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the review log changes each agency's spending and spending share per term."""
    contracts_df = inputs.contracts(spark, data_dir)
    decisions_df = inputs.decisions(spark, data_dir)
    return reviews.compute_correction_impact(
        contracts_df, decisions_df, inputs.terms(spark, data_dir)
    )
