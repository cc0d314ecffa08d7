"""Data quality checks for rows that the reports would silently drop or double-count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.functions.binding import drop_row_if_empty
from awardlens.functions.contractors import contractor_label
from awardlens.functions.dates import parse_timestamp
from awardlens.functions.keys import has_match_key
from awardlens.functions.numbers import money_sum
from awardlens.schema import YEAR


def find_invalid_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that fail any check, unchanged, with their violations listed in ``faults``."""
    checks = {
        "no_id": F.col("contractid").isNull(),
        "no_amount": F.col("amounttopay").isNull(),
        "no_contractor": ~has_match_key(contractor_label("contractors")),
        "no_grant_date": F.col("_granted_in").isNull(),
        "wrong_year": F.col("_granted_in") != F.col(YEAR),
        "bad_cancellation": (F.col("cancellationdate") != "")
        & parse_timestamp("cancellationdate").isNull(),
    }
    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    with_year_df = raw_df.withColumn(
        "_granted_in", F.year(parse_timestamp("dateofgrant"))
    )
    return with_year_df.select(
        *raw_df.columns, drop_row_if_empty(violations).alias("faults")
    )


def count_violations(invalid_df: DataFrame) -> DataFrame:
    """Count invalid rows per year and violation type."""
    violations_df = invalid_df.select(YEAR, F.explode("faults").alias("fault"))
    return violations_df.groupBy(YEAR, "fault").agg(F.count("*").alias("row_count"))


def compute_duplicate_impact(df: DataFrame) -> DataFrame:
    """Compute the row count and amount added by exact duplicates for each affected year and agency."""
    counts_df = (
        df.filter(F.col("entityid").isNotNull())
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
    )
    # Without this cast the product's precision would exceed 38, and Spark would reduce the scale and lose cents.
    occurrences = F.col("copies").cast("decimal(18,0)")
    return (
        counts_df.groupBy(YEAR, "entityid")
        .agg(
            F.sum("copies").alias("row_count"),
            money_sum(F.col("amounttopay") * occurrences).alias("amount"),
            F.sum(F.col("copies") - 1).alias("surplus_rows"),
            money_sum(F.col("amounttopay") * (occurrences - 1)).alias("surplus_amount"),
        )
        .filter(F.col("surplus_rows") > 0)
    )
