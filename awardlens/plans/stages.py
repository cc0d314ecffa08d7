"""Standalone jobs for each cleaning step, usable on any table with the required columns.

Other columns pass through. Each job overwrites the given year partitions (by default all input
years, including stored but empty ones) and returns the output table, read back from storage.
"""

import re
from collections.abc import Sequence
from itertools import product
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.functions.dates import EpochUnit
from awardlens.operators import normalize, spellings
from awardlens.operators.corrections import load_corrections
from awardlens.operators.reviews import apply_decisions
from awardlens.plans.outcome import JobResult, report_run
from awardlens.schema import NAME_COLUMNS, YEAR
from awardlens.sources import files
from awardlens.sources.partitioned import (
    compacted,
    read_parquet,
    replace_partitions,
    write_by_year,
)
from awardlens.sources.rule_files import read_rule_files
from awardlens.sources.scratch import observe_metrics, scope

Years = Sequence[int] | None


def _find_available_years(rows: DataFrame, requested: Years) -> list[int]:
    """Return the requested years that have rows or exist as empty partitions in the source of ``rows``."""
    years = {
        year
        for (year,) in _filter_years(rows, requested).select(YEAR).distinct().collect()
    }
    paths_by_year: dict[int, list[str]] = {}
    for path in rows.inputFiles():
        if (year_match := re.search(rf"/{YEAR}=(-?\d+)/", path)) and int(
            year_match[1]
        ) not in years:
            paths_by_year.setdefault(int(year_match[1]), []).append(path)
    candidates = {
        year: paths
        for year, paths in paths_by_year.items()
        if requested is None or year in requested
    }
    return sorted(
        years
        | {
            year
            for year, paths in candidates.items()
            if rows.sparkSession.read.parquet(*paths).isEmpty()
        }
    )


def _filter_years(rows: DataFrame, years: Years) -> DataFrame:
    return rows if years is None else rows.filter(F.col(YEAR).isin(list(years)))


def require_years(requested: Sequence[int], available: Sequence[int]) -> None:
    """Raise a ``FileNotFoundError`` listing any requested years that have no input."""
    if missing := sorted(set(requested) - set(available)):
        raise FileNotFoundError(
            f"No input for the years {', '.join(map(str, missing))}"
        )


def _select_year_partitions(
    rows: DataFrame, years: Years, path: str
) -> tuple[DataFrame, list[int]]:
    """Return the rows for ``years``, and the partitions to overwrite in ``path`` even if they receive no rows."""
    if years is None and not files.exists(rows.sparkSession, path):
        return rows, []
    available = _find_available_years(rows, years)
    require_years(years or [], available)
    return _filter_years(rows, years), available


def write_normalized(
    rows: DataFrame,
    path: str,
    years: Years = None,
    unit: EpochUnit = "auto",
    free_text: bool = False,
) -> JobResult:
    """Parse dates and flatten contractors. Reports the number of changed cells per column."""
    rows, years = _select_year_partitions(rows, years, path)
    with_originals = normalize.normalize_keeping_originals(rows, unit, free_text)
    with_originals, metrics = observe_metrics(
        with_originals, rows=F.count("*"), **normalize.changed_cells(with_originals)
    )
    output_df = write_by_year(normalize.drop_originals(with_originals), path, years)
    return JobResult(output_df, report_run(rows.sparkSession, path, metrics.get))


def write_keyed(
    rows: DataFrame,
    path: str,
    years: Years = None,
    strip: Literal["all", "first"] = "all",
) -> DataFrame:
    """Add the four match keys. Fails before writing if a name column is missing."""
    keyed_df, years = _select_year_partitions(
        spellings.add_match_keys(rows, strip=strip), years, path
    )
    return write_by_year(keyed_df, path, years)


@scope()
def write_merged(
    rows: DataFrame, path: str, years: Years = None, across_years: bool = False
) -> JobResult:
    """Canonicalize spellings, per year by default. Reports keys, conflicting keys and updated rows per column."""
    rows, years = _select_year_partitions(rows, years, path)
    resolution = spellings.resolve_spellings(rows, scope=[] if across_years else [YEAR])
    output_df = write_by_year(resolution.apply(rows), path, years)
    return JobResult(output_df, report_run(rows.sparkSession, path, resolution.figures))


def write_canonical_spellings(
    rows: DataFrame, path: str, years: Years = None
) -> DataFrame:
    """Write the lookup from match keys to canonical spellings, partitioned by name column and year."""
    rows, years = _select_year_partitions(rows, years, path)
    lookup = spellings.build_canonical_lookup(rows)
    partition_columns = ["column_name", YEAR]
    replace_partitions(
        compacted(lookup, *partition_columns),
        path,
        partition_columns,
        product(NAME_COLUMNS, years),
    )
    return read_parquet(rows.sparkSession, path, lookup.schema)


@scope()
def write_fixed(
    rows: DataFrame, rules_path: str, path: str, years: Years = None
) -> DataFrame:
    """Apply the rule files. Fails before writing if a rule references an unknown column."""
    rows, years = _select_year_partitions(rows, years, path)
    corrections = load_corrections(
        read_rule_files(rows.sparkSession, rules_path), rows.schema
    )
    return write_by_year(corrections.apply(rows), path, years)


@scope()
def write_reviewed(
    rows: DataFrame, decisions: DataFrame, path: str, years: Years = None
) -> DataFrame:
    """Apply the full review log to the uncorrected rows, so that reruns are idempotent."""
    rows, years = _select_year_partitions(rows, years, path)
    return write_by_year(apply_decisions(rows, decisions), path, years)
