"""Yearly Parquet files whose schemas differ from year to year.

Spark cannot merge numeric and string columns, so each directory entry is read with its own schema.
An entry is a file such as ``contracts_2004.parquet`` or a directory of files that share a schema.
"""

import re
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.parallel import run_concurrently
from awardlens.schema import RAW_CONTRACTS, YEAR
from awardlens.sources import files


def read_by_schema(
    spark: SparkSession, folder: str
) -> dict[tuple[str, ...], DataFrame]:
    """Return one DataFrame per distinct schema in ``folder``, keyed by the names of the entries that share it."""
    names = files.list_relative_paths(spark, folder)
    if not names:
        raise FileNotFoundError(f"No yearly files in {folder}")
    entry_dfs = run_concurrently(
        spark, *(partial(_read_entry, spark, folder, name) for name in names)
    )
    dfs_by_schema: dict[frozenset, dict[str, DataFrame]] = {}
    for name, rows in zip(names, entry_dfs):
        dfs_by_schema.setdefault(frozenset(rows.dtypes), {})[name] = rows
    return {
        tuple(group): reduce(DataFrame.unionByName, group.values())
        for group in dfs_by_schema.values()
    }


def _read_entry(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an entry and lowercase known column names. If the year column is missing, derive it from ``name``."""
    rows = spark.read.parquet(f"{folder}/{name}")
    rows = rows.toDF(
        *(
            column.lower() if column.lower() in RAW_CONTRACTS.names else column
            for column in rows.columns
        )
    )
    if YEAR in rows.columns:
        return rows
    if not (year_match := re.search(r"(?<!\d)\d{4}(?!\d)", name)):
        raise ValueError(f"{name} has neither a {YEAR} column nor a year in its name")
    return rows.withColumn(YEAR, F.lit(int(year_match[0])))
