"""Test helpers for building small DataFrames and comparing results."""

import json
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from awardlens.schema import FETCH_PAGES, FETCH_RUNS
from awardlens.sources.tables import SCHEMAS


def make_arrow_table(schema: StructType, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing keys become null; decimal columns accept any number."""
    decimal_cols = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    records = [
        dict(row) if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in rows
    ]
    for record in records:
        record.update(
            {
                name: Decimal(str(record[name]))
                for name in decimal_cols
                if record.get(name) is not None
            }
        )
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_row_sort_key)


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_tuples(df, column)]


def evaluate(
    spark: SparkSession, column_fn, inputs: Iterable, data_type: str = "string"
) -> dict:
    """Apply a column function to each input and return a mapping of input to result."""
    df = frame(spark, f"given {data_type}", [(value,) for value in inputs]).repartition(
        1
    )
    return dict(df.select("given", column_fn(df["given"])).collect())


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"\n{row}\n!=\n{expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


_recording: ContextVar[tuple[list[str], set[str] | None] | None] = ContextVar(
    "recording", default=None
)


@contextmanager
def recorded_writes(input_files: set[str] | None = None) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block, including scratch tables.

    If ``input_files`` is given, the files those DataFrames read are added to it.
    """
    _patch_dataframe_writer()
    token = _recording.set((plans := [], input_files))
    try:
        yield plans
    finally:
        _recording.reset(token)


@cache
def _patch_dataframe_writer() -> None:
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, df: DataFrame) -> None:
        if recording := _recording.get():
            plans, input_files = recording
            plans.append(get_physical_plan(df))
            if input_files is not None:
                input_files.update(df.inputFiles())
        original_init(writer, df)

    DataFrameWriter.__init__ = recording_init


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a register's tables and return the column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def list_data_files(directory: Path | str) -> set[str]:
    """Return the relative paths of all Parquet files under a directory. Each write generates new file names."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }


def count_rows_written(table_dir: Path | str, files_before: set[str]) -> int:
    """Count the rows in files newly added to a versioned table, excluding mask files."""
    new_files = (
        name
        for name in list_data_files(table_dir) - files_before
        if "=masks-" not in name
    )
    return sum(pq.read_metadata(Path(table_dir, name)).num_rows for name in new_files)


def count_rows_scanned(df: DataFrame) -> int:
    """Execute a shuffle-free plan and count the rows scanned after Parquet data skipping."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def count_shuffles_with_column(column: str, *plans: str) -> int:
    """Count the shuffles in the given plans whose input includes ``column``."""
    return sum(
        f"{column}#" in exchange
        for exchange in re.findall(r"\) Exchange\nInput .*", "".join(plans))
    )


def create_session_with_broadcast_limit(
    spark: SparkSession, threshold_bytes: int
) -> SparkSession:
    """Create a session with its own broadcast join threshold and AQE disabled, so plans do not change at runtime."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", str(threshold_bytes))
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def count_rows_shuffled(df: DataFrame, column: str) -> int:
    """Execute a non-adaptive plan and count the rows written by shuffles that include ``column``."""

    def sum_shuffle_records(node) -> int:
        shuffles_column = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def read_in_file_order(directory: Path | str) -> pa.Table:
    return pa.concat_tables(
        pq.ParquetFile(path).read()
        for path in sorted(Path(directory).glob("*.parquet"))
    )


def write_rules(rules_dir: Path, *documents: dict) -> str:
    rules_dir.mkdir(exist_ok=True)
    for file_no, document in enumerate(documents, 1):
        (rules_dir / f"{file_no}-rules.json").write_text(json.dumps(document, indent=2))
    return str(rules_dir)


def record(contract_id: int, grant_date: str, **fields) -> dict:
    return {
        "ContractId": contract_id,
        "EntityId": 1,
        "DateOfGrant": grant_date,
        **fields,
    }


def fetch_runs(spark: SparkSession, *runs: dict) -> DataFrame:
    """Build a DataFrame of fetch runs. By default, they cover all of 2024 for agency 1 and start in fetch ID order."""
    defaults = {"entityid": 1, "grant_year": 2024, "scheduled": False, "page_length": 2}
    rows = [
        {"started_at": datetime(2026, 1, run["fetch_id"]), **defaults, **run}
        for run in runs
    ]
    return frame(spark, FETCH_RUNS, rows)


def page(fetch_id: int, page_no: int, total: int, *records: dict) -> dict:
    return {
        "fetch_id": fetch_id,
        "page_no": page_no,
        "body": json.dumps({"recordsTotal": total, "data": records}),
    }


def fetch_pages(spark: SparkSession, *pages: dict) -> DataFrame:
    return frame(
        spark,
        FETCH_PAGES,
        [{"landed_at": datetime(2026, 2, 1), **page_row} for page_row in pages],
    )
