"""The register's tables, each stored as a ``<name>.parquet`` file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from awardlens import schema

SCHEMAS = {
    "contract_rows": schema.CONTRACTS,
    "raw_contracts": schema.RAW_CONTRACTS,
    "early_contracts": schema.EARLY_CONTRACTS,
    "fetch_runs": schema.FETCH_RUNS,
    "fetch_pages": schema.FETCH_PAGES,
    "review_decisions": schema.REVIEW_DECISIONS,
    "rule_files": schema.RULE_FILES,
    "office_terms": schema.OFFICE_TERMS,
    "search_requests": schema.SEARCH_REQUESTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that pass extra columns through."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
