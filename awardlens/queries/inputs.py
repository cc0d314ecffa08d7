"""Read source tables and stage them, unmodified, in the input layout that deployed jobs expect."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.operators.terms import Term, load_terms
from awardlens.parallel import run_concurrently
from awardlens.plans.ingest import import_yearly_files
from awardlens.plans.refresh import refresh_raw
from awardlens.plans.store import Store
from awardlens.sources.landing import land_pages
from awardlens.sources.partitioned import write_by_year
from awardlens.sources.rule_files import write_rule_files
from awardlens.sources.scratch import new_scratch_path
from awardlens.sources.tables import read_with_inferred_schema, read_table
from awardlens.streaming.runner import read_page_stream, read_parquet_stream

REPLAY_BATCHES = 3


def contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contract rows, with parsed dates and unnormalized names."""
    return read_table(spark, data_dir, "contract_rows")


def decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review decision log."""
    return read_table(spark, data_dir, "review_decisions")


def terms(spark: SparkSession, data_dir: str) -> list[Term]:
    """Load the terms of office in chronological order."""
    return load_terms(read_table(spark, data_dir, "office_terms"))


def read_runs_and_pages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the fetch runs and their landed pages."""
    return read_table(spark, data_dir, "fetch_runs"), read_table(
        spark, data_dir, "fetch_pages"
    )


def create_rules_folder(spark: SparkSession, data_dir: str) -> str:
    """Write each correction rule file to a new folder and return the folder's path."""
    folder = new_scratch_path(spark, "rules")
    write_rule_files(read_table(spark, data_dir, "rule_files"), folder)
    return folder


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Write all fetched pages as JSON files to a new landing folder and return its path."""
    folder = new_scratch_path(spark, "landing")
    land_pages(read_table(spark, data_dir, "fetch_pages"), folder)
    return folder


def create_raw_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store and load the raw contracts into it."""
    store = Store(spark, new_scratch_path(spark, "store"))
    store.load_raw(read_with_inferred_schema(spark, data_dir, "raw_contracts"))
    return store


def create_store_and_rules(spark: SparkSession, data_dir: str) -> tuple[Store, str]:
    """Run :func:`create_raw_store` and :func:`create_rules_folder` concurrently."""
    store, rules_path = run_concurrently(
        spark,
        lambda: create_raw_store(spark, data_dir),
        lambda: create_rules_folder(spark, data_dir),
    )
    return store, rules_path


def create_yearly_files_folder(spark: SparkSession, data_dir: str) -> str:
    """Write yearly files for the early and current schemas to a new folder and return its path."""
    folder = new_scratch_path(spark, "yearly-files")
    run_concurrently(
        spark,
        lambda: write_by_year(
            read_with_inferred_schema(spark, data_dir, "early_contracts"),
            f"{folder}/early",
        ),
        lambda: write_by_year(
            read_with_inferred_schema(spark, data_dir, "raw_contracts"), f"{folder}/raw"
        ),
    )
    return folder


def create_refreshed_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store, import the yearly files of both schemas and apply all downloads."""
    store = Store(spark, new_scratch_path(spark, "store"))
    import_yearly_files(store, create_yearly_files_folder(spark, data_dir))
    refresh_raw(store, *read_runs_and_pages(spark, data_dir))
    return store


def replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replay a table through a streaming job in batches and return the job's final result.

    The job stops after each batch and resumes from its checkpoint for the next. Rows are assigned
    round-robin by file row index, so they arrive out of order and duplicates can span batches.
    """
    input_path = new_scratch_path(spark, "inbox")
    source_df = read_table(spark, data_dir, table_name)
    batch_id_col = F.pmod("_metadata.row_index", F.lit(REPLAY_BATCHES))
    for batch_id in range(REPLAY_BATCHES):
        batch_df = source_df.filter(batch_id_col == batch_id)
        if table_name == "fetch_pages":
            land_pages(batch_df, input_path, compressed=True)
            result_df = job(read_page_stream(spark, input_path))
        else:
            batch_df.write.mode("append").parquet(input_path)
            result_df = job(read_parquet_stream(spark, input_path, source_df.schema))
    return result_df
