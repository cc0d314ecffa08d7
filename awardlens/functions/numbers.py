"""Numeric parsing and aggregation helpers: sums, weighted modes and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from awardlens.functions.binding import column_function
from awardlens.schema import MONEY, MONEY_SUM


@column_function
def parse_integer(text: Column) -> Column:
    """Parse an integer; return null on invalid input or 64-bit overflow."""
    return F.when(text.rlike(r"^[-+]?\d+\z"), text.try_cast("long"))


@column_function
def parse_json_amount(text: Column) -> Column:
    """Parse a JSON number, rounding half up to cents; return null on invalid input or overflow."""
    return F.when(
        text.rlike(r"^[-+]?\d+(\.\d+)?([eE][-+]?\d{1,3})?\z"), text.try_cast(MONEY)
    )


@column_function
def parse_plain_amount(text: Column) -> Column:
    """Parse a decimal with optional surrounding spaces, rounding half up to cents; otherwise return null."""
    return F.when(text.rlike(r"^ *[-+]?\d+(\.\d+)? *\z"), F.trim(text).try_cast(MONEY))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of a money column, or 0 if it has no values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM)


def count_sum(count: Column | str) -> Column:
    """Return the sum of partial counts, or 0 if there are none."""
    return F.coalesce(F.sum(count), F.lit(0))


def weighted_mode(value_col: str, count_col: str) -> Column:
    """Aggregate to the value with the highest count, breaking ties by the smallest value."""
    return F.min(F.struct((-F.col(count_col)).alias("rank"), value_col))[value_col]


def percent(part_col: str, total_col: str) -> Column:
    """Return ``part_col`` as a percentage of ``total_col``, or 0 if the total is 0 or null."""
    ratio = F.try_divide(
        F.col(part_col).cast("double"), F.col(total_col).cast("double")
    )
    return F.coalesce(ratio * 100, F.lit(0.0))
