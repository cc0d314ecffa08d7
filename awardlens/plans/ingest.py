"""Ingestion of landed result pages and of yearly files with differing schemas."""

from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from awardlens.functions.numbers import parse_plain_amount
from awardlens.operators import further, quality
from awardlens.operators.normalize import normalize
from awardlens.operators.pages import (
    RECORD_COLUMNS,
    build_fetch_lookup,
    extract_page_records,
    get_pages_for_fetches,
    parse_pages,
    materialize_distinct_pages,
    filter_malformed_pages,
)
from awardlens.parallel import run_concurrently
from awardlens.plans.fields import EvolvingSchemaTable
from awardlens.plans.outcome import JobResult, report_run
from awardlens.plans.store import Store
from awardlens.schema import (
    CONTRACTS,
    DATE_COLUMNS,
    EARLY_ORIGIN,
    INT,
    LONG,
    RAW_CONTRACTS,
    YEAR,
    struct_of,
)
from awardlens.session import small_tasks
from awardlens.skew.joins import join_lookup
from awardlens.sources.catalog import Catalog
from awardlens.sources.landing import read_pages
from awardlens.sources.partitioned import write_by_year, write_table
from awardlens.sources.scratch import scope
from awardlens.sources.yearly_files import read_by_schema


@scope()
def ingest_pages(
    landing: str, runs: DataFrame, path: str, rejects_path: str
) -> DataFrame:
    """Write records from all landed pages of known fetches, overwriting their grant year partitions.

    Malformed pages are quarantined in a separate table. Returns the raw table, read back from storage.
    """
    pages_df = parse_pages(read_pages(runs.sparkSession, landing))
    parsed_df, fetch_lookup = run_concurrently(
        runs.sparkSession,
        lambda: materialize_distinct_pages(pages_df),
        lambda: build_fetch_lookup(runs),
    )

    def write_records() -> DataFrame:
        records_df = extract_page_records(
            join_lookup(parsed_df, fetch_lookup, ["fetch_id"])
        )
        return write_by_year(records_df.select(*RECORD_COLUMNS, "extra"), path)

    def write_rejects() -> None:
        filter_malformed_pages(parsed_df).write.mode("overwrite").parquet(rejects_path)

    raw_df, _ = run_concurrently(runs.sparkSession, write_records, write_rejects)
    return raw_df


def get_typed_records_table(
    spark: SparkSession, root: str, max_fields: int = further.MAX_FIELDS
) -> EvolvingSchemaTable:
    """Return the table that :func:`ingest_typed` maintains under ``root``."""
    base_schema = struct_of(
        struct_of(fetch_id=LONG, page_no=INT, item_no=INT), RAW_CONTRACTS
    )
    return EvolvingSchemaTable(
        Catalog(spark, root), "raw", base_schema, max_fields=max_fields
    )


@scope()
def ingest_typed(
    pages: DataFrame, runs: DataFrame, root: str, max_fields: int = further.MAX_FIELDS
) -> EvolvingSchemaTable:
    """Write records from the pages of known fetches, with each extra field as a typed column.

    The affected grant year partitions are overwritten. Each field's type is wide enough for every
    value seen in any year, so partitions from earlier runs remain readable with the same schema.
    """
    target = get_typed_records_table(runs.sparkSession, root, max_fields)
    fetch_lookup = build_fetch_lookup(runs)
    with target.catalog.transaction():
        target.admit(
            further.infer_field_kinds(
                join_lookup(pages, fetch_lookup, ["fetch_id"], "left_semi"), max_fields
            )
        )
        target.table.replace(
            target.with_columns(
                extract_page_records(get_pages_for_fetches(pages, fetch_lookup))
            )
        )
    return target


def diff_raw_schema(df: DataFrame) -> dict[str, str]:
    """Return missing columns, extra columns and type mismatches relative to the raw contracts schema."""
    expected_types = {
        field.name: field.dataType.simpleString() for field in RAW_CONTRACTS
    }
    actual_types = dict(df.dtypes)
    differences = dict.fromkeys(expected_types.keys() - actual_types.keys(), "missing")
    for name, data_type in actual_types.items():
        if name not in expected_types:
            differences[name] = f"further {data_type}"
        elif data_type != expected_types[name]:
            differences[name] = f"{data_type} instead of {expected_types[name]}"
    return dict(sorted(differences.items()))


def read_yearly_files(spark: SparkSession, input_dir: str) -> JobResult:
    """Read all yearly files into one normalized DataFrame and report how each differs from the raw schema.

    Each extra column gets a type wide enough for its values across all files.
    ``origin`` is ``'early'`` for files with numeric grant dates and ``'raw'`` otherwise.
    """

    def normalize_and_conform(df: DataFrame) -> DataFrame:
        return _conform_to_schema(normalize(df), CONTRACTS)

    df, field_types, schema_diffs = _read_and_union_files(
        spark, input_dir, normalize_and_conform, further.KNOWN_FIELDS
    )
    fields = further.register(
        further.KNOWN_FIELDS, field_types, fixed=further.KNOWN_FIELDS
    )
    extra_columns = further.cast_extra_fields(
        {name: fields[name] for name in field_types}
    )
    return JobResult(
        df.withColumns(extra_columns).select(
            *CONTRACTS.names, *extra_columns, "origin"
        ),
        schema_diffs,
    )


def write_yearly_files(spark: SparkSession, input_dir: str, path: str) -> JobResult:
    """Write the result of :func:`read_yearly_files` partitioned by grant year, and report schema differences."""
    df, schema_diffs = read_yearly_files(spark, input_dir)
    return JobResult(write_by_year(df, path), report_run(spark, path, schema_diffs))


def import_yearly_files(store: Store, input_dir: str) -> None:
    """Load yearly files of any supported schema into the store's raw table, overwriting their year partitions.

    Numeric dates are written as ``/Date(n)/``, and extra columns are preserved as columns.
    """

    def convert_to_raw(df: DataFrame) -> DataFrame:
        epochs = {
            name: F.col(name).try_cast("long") for name in _get_numeric_date_columns(df)
        }
        date_strings = {
            name: F.concat(F.lit("/Date("), epoch, F.lit(")/"))
            for name, epoch in epochs.items()
        }
        return _conform_to_schema(df.withColumns(date_strings), RAW_CONTRACTS)

    df, field_types, schema_diffs = _read_and_union_files(
        store.spark, input_dir, convert_to_raw, store.intake.fields
    )
    with small_tasks(store.spark):
        store.load_with_extra(df, field_types)
    report_run(store.spark, store.raw.path, schema_diffs)


class _YearlyFiles(NamedTuple):
    """Unioned rows with extra columns in the ``extra`` map, those columns' types, and schema differences per file."""

    rows: DataFrame
    kinds: dict[str, str]
    differences: dict[str, dict[str, str]]


def _read_and_union_files(
    spark: SparkSession,
    input_dir: str,
    transform: Callable[[DataFrame], DataFrame],
    known_field_names: Iterable[str],
) -> _YearlyFiles:
    dfs, field_types, schema_diffs = [], {}, {}
    for file_names, df in read_by_schema(spark, input_dir).items():
        schema_diffs |= dict.fromkeys(file_names, diff_raw_schema(df))
        df, extra_types = further.pack_extra_columns(
            df, RAW_CONTRACTS.names, [*known_field_names, *field_types]
        )
        field_types |= {
            name: further.widen_kinds(dtype, field_types.get(name, dtype))
            for name, dtype in extra_types.items()
        }
        origin = (
            EARLY_ORIGIN if "dateofgrant" in _get_numeric_date_columns(df) else "raw"
        )
        dfs.append(transform(df).withColumn("origin", F.lit(origin)))
    return _YearlyFiles(reduce(DataFrame.union, dfs), field_types, schema_diffs)


def _get_numeric_date_columns(df: DataFrame) -> list[str]:
    numeric_columns = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    return [name for name in DATE_COLUMNS if name in numeric_columns]


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns, filling missing ones with null, and keep ``extra``."""
    actual_types = dict(df.dtypes)
    columns = {
        field.name: (
            F.col(field.name) if field.name in actual_types else F.lit(None)
        ).try_cast(field.dataType)
        for field in schema
    }
    if actual_types.get("amounttopay") == "string":
        columns["amounttopay"] = parse_plain_amount("amounttopay")
    return df.select(*(value.alias(name) for name, value in columns.items()), "extra")


def write_invalid_rows(raw_df: DataFrame, path: str) -> JobResult:
    """Copy invalid raw rows to a review table and report their counts by violation and year."""
    invalid_df = write_table(quality.find_invalid_rows(raw_df), path)
    counts: dict[str, dict[int, int]] = {}
    for row in quality.count_violations(invalid_df).collect():
        counts.setdefault(row["fault"], {})[row[YEAR]] = row["row_count"]
    return JobResult(invalid_df, report_run(raw_df.sparkSession, path, counts))
