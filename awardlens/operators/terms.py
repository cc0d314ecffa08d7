"""Terms of office: the named periods that reports compare."""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.skew.joins import broadcast_limit

# Estimated in-memory size of one row of term totals, excluding the term name.
_TOTALS_ROW_BYTES = 256


class Term(NamedTuple):
    """A named date range, inclusive at both ends."""

    name: str
    date_from: date
    date_to: date


# The terms of Puerto Rico's governors since 2009; each ends the day before the next takes office.
GOVERNOR_TERMS = (
    Term("Fortuño", date(2009, 1, 2), date(2013, 1, 1)),
    Term("Padilla", date(2013, 1, 2), date(2017, 1, 1)),
    Term("Rosello", date(2017, 1, 2), date(2019, 8, 1)),
    Term("Pierluisi(De_Facto)", date(2019, 8, 2), date(2019, 8, 6)),
    Term("Vazquez", date(2019, 8, 7), date(2021, 1, 1)),
    Term("Pierluisi", date(2021, 1, 2), date(2025, 1, 1)),
    Term("Gonzalez", date(2025, 1, 2), date(2029, 1, 1)),
)


def load_terms(df: DataFrame) -> list[Term]:
    """Collect terms from a DataFrame of ``term_name``, ``date_from`` and ``date_to``, in chronological order."""
    rows = df.select("term_name", "date_from", "date_to").collect()
    return sort_terms(Term(*row) for row in rows)


def sort_terms(terms: Iterable[Term]) -> list[Term]:
    """Sort terms chronologically. Raise ``ValueError`` if any overlap."""
    sorted_terms = sorted(terms, key=lambda term: term.date_from)
    for earlier, later in pairwise(sorted_terms):
        if later.date_from <= earlier.date_to:
            raise ValueError(f"The terms {earlier.name!r} and {later.name!r} overlap")
    return sorted_terms


def select_terms(terms: Sequence[Term], names: Iterable[str] | None) -> list[Term]:
    """Select terms by name, or all terms if ``names`` is ``None``. Raise ``ValueError`` for unknown names."""
    if names is None:
        return list(terms)
    requested_names = set(names)
    if unknown := requested_names - {term.name for term in terms}:
        raise ValueError(f"Unknown terms: {', '.join(sorted(unknown))}")
    return [term for term in terms if term.name in requested_names]


def get_term_name(day: Column, terms: Sequence[Term]) -> Column:
    """Return the name of the term that contains ``day``, or null if there is none."""
    cases = [
        F.when(day.between(term.date_from, term.date_to), term.name)
        for term in sort_terms(terms)
    ]
    return F.coalesce(*cases, F.lit(None).cast("string"))


def get_grant_day(df: DataFrame) -> Column:
    """Return the award date, preferring the stored ``grant_date`` column.

    Parquet can skip row groups on a stored date, but not on a timestamp.
    """
    return (
        F.col("grant_date")
        if "grant_date" in df.columns
        else F.col("dateofgrant").cast("date")
    )


def filter_by_terms(df: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Filter to rows awarded during one of the terms and add ``term_name``."""
    day = get_grant_day(df)
    start_date = min((term.date_from for term in terms), default=None)
    end_date = max((term.date_to for term in terms), default=None)
    in_range_df = df.filter(day.between(F.lit(start_date), F.lit(end_date)))
    return in_range_df.withColumn("term_name", get_term_name(day, terms)).filter(
        F.col("term_name").isNotNull()
    )


def filter_awards_by_terms(df: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Apply :func:`filter_by_terms` and drop rows with a null contract id, which no report counts."""
    return filter_by_terms(df.filter(F.col("contractid").isNotNull()), terms)


def term_names(spark: SparkSession, terms: Sequence[Term]) -> DataFrame:
    """Return one row per term, so reports can include terms with no contracts."""
    names = F.array(*(F.lit(term.name) for term in terms)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(names).alias("term_name"))


def join_term_totals(
    df: DataFrame, totals: DataFrame, terms: Sequence[Term], how: str = "inner"
) -> DataFrame:
    """Join ``totals`` (at most one row per term), broadcasting it if it fits the session's broadcast limit."""
    can_broadcast = sum(
        len(term.name.encode()) + _TOTALS_ROW_BYTES for term in terms
    ) <= broadcast_limit(df.sparkSession)
    return df.join(F.broadcast(totals) if can_broadcast else totals, "term_name", how)
