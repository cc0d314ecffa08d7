"""Name queries: match keys, spelling canonicalization and entity resolution across different keys."""

from pyspark.sql import DataFrame, SparkSession

from awardlens.operators import identities, networks, spellings
from awardlens.plans import stages
from awardlens.plans.searching import ContractorIndex
from awardlens.queries import inputs
from awardlens.sources.scratch import new_scratch_path
from awardlens.sources.tables import read_with_inferred_schema


def add_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add match keys for agency, contractor, service and service group to the contracts."""
    return stages.write_keyed(
        read_with_inferred_schema(spark, data_dir, "contract_rows"),
        new_scratch_path(spark, "keyed"),
    )


def merge_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add match keys and replace each name with its key's most frequent spelling in that year."""
    contracts_df = read_with_inferred_schema(spark, data_dir, "contract_rows")
    return stages.write_merged(contracts_df, new_scratch_path(spark, "merged")).rows


def merge_spellings_across_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one canonical spelling per name across all years, for multi-year reports."""
    contracts_df = read_with_inferred_schema(spark, data_dir, "contract_rows")
    merged_df, _ = stages.write_merged(
        contracts_df, new_scratch_path(spark, "merged"), across_years=True
    )
    return merged_df.select(*contracts_df.columns)


def canonical_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table from each year's match keys to their canonical spellings."""
    return stages.write_canonical_spellings(
        inputs.contracts(spark, data_dir), new_scratch_path(spark, "canonical")
    )


def spelling_merge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keys with conflicting spellings and rows changed by a merge, per year and name column."""
    return spellings.compute_merge_stats(inputs.contracts(spark, data_dir))


def top_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent conflicting keys per year and column, with their top five spellings."""
    return spellings.find_top_conflicts(inputs.contracts(spark, data_dir))


def match_key_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each name's match key when stripping all separators versus only the first run of them."""
    return spellings.compare_key_modes(inputs.contracts(spark, data_dir))


def contractor_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of contractors linked by joint awards."""
    return networks.contractor_networks(inputs.contracts(spark, data_dir))


def entity_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group agency IDs that share a name, such as renamed or merged agencies."""
    return networks.group_agency_aliases(inputs.contracts(spark, data_dir))


def near_duplicate_contractors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contractor keys that differ by a typo or a missing accent."""
    return identities.find_near_duplicates(inputs.contracts(spark, data_dir))


def link_contractor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each contractor label to the firm or firms it represents."""
    return identities.link_identities(inputs.contracts(spark, data_dir))


def screen_watched_contractors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sole and joint awards for contractors with a fix or drop review verdict."""
    index = ContractorIndex.create(
        inputs.contracts(spark, data_dir), new_scratch_path(spark, "contractor-index")
    )
    corrections_df = inputs.decisions(spark, data_dir).filter(
        "verdict IN ('fix', 'drop')"
    )
    return index.screen(
        corrections_df.selectExpr("normalized_contractors AS watched_name")
    )
