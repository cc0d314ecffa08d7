"""Normalize the register's raw values into typed dates and a flat contractor label."""

import logging
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from awardlens.functions.contractors import contractor_label
from awardlens.functions.dates import (
    EPOCH_MILLIS_THRESHOLD,
    EpochUnit,
    date_form,
    epoch_timestamp,
    differs_from_iso_text,
    iso_text,
    parse_timestamp,
)
from awardlens.functions.free_dates import free_text_timestamp
from awardlens.schema import DATE_COLUMNS, TIMESTAMP, YEAR, missing_columns

log = logging.getLogger(__name__)

NORMALIZED_COLUMNS = (*DATE_COLUMNS, "contractors")
# Randomized per run to avoid collisions with input column names.
_ORIGINAL_PREFIX = f"original_{secrets.token_hex(8)}_"


def normalize(
    rows: DataFrame, unit: EpochUnit = "auto", free_text: bool = False
) -> DataFrame:
    """Parse the four date columns and flatten ``contractors``; all other columns pass through.

    Missing columns are skipped and unparseable dates become null. With ``free_text``, dates
    that match no fixed format fall back to free-text parsing.
    """
    return drop_originals(normalize_keeping_originals(rows, unit, free_text))


def normalize_keeping_originals(
    rows: DataFrame, unit: EpochUnit = "auto", free_text: bool = False
) -> DataFrame:
    """Like :func:`normalize`, but also keep the original values as strings for :func:`changed_cells`."""
    for column in missing_columns(rows, NORMALIZED_COLUMNS):
        log.info("Column %s is absent and is not normalized", column)
    original_cols, normalized_cols = {}, {}
    for field in rows.schema:
        if field.name.lower() not in NORMALIZED_COLUMNS:
            continue
        if field.name.lower() in DATE_COLUMNS:
            normalized_cols[field.name] = _parse_timestamp_column(
                field.name, field.dataType, unit, free_text
            )
        else:
            normalized_cols[field.name] = contractor_label(
                _ORIGINAL_PREFIX + field.name.lower()
            )
        original_cols[_ORIGINAL_PREFIX + field.name.lower()] = F.col(field.name).cast(
            "string"
        )
    return rows.withColumns(original_cols).withColumns(normalized_cols)


def _parse_timestamp_column(
    column: str, data_type: DataType, unit: EpochUnit, free_text: bool
) -> Column:
    if isinstance(data_type, NumericType):
        return epoch_timestamp(column, unit)
    if not isinstance(data_type, StringType):
        return F.col(column).cast(TIMESTAMP)
    parsed = parse_timestamp(column, unit)
    return F.coalesce(parsed, free_text_timestamp(column)) if free_text else parsed


def drop_originals(normalized_df: DataFrame) -> DataFrame:
    """Drop the columns added by :func:`normalize_keeping_originals`."""
    return normalized_df.drop(
        *(_ORIGINAL_PREFIX + column for column in NORMALIZED_COLUMNS)
    )


def changed_cells(normalized_df: DataFrame) -> dict[str, Column]:
    """Map each normalized column to an aggregate expression counting the values whose text changed."""

    def is_changed(column: str) -> Column:
        old = F.col(_ORIGINAL_PREFIX + column)
        new = F.col(column)
        return (
            differs_from_iso_text(old, new)
            if column in DATE_COLUMNS
            else ~old.eqNullSafe(new)
        )

    present_cols = [
        column
        for column in NORMALIZED_COLUMNS
        if _ORIGINAL_PREFIX + column in normalized_df.columns
    ]
    return {column: F.count_if(is_changed(column)) for column in present_cols}


def count_normalization_changes(rows: DataFrame) -> DataFrame:
    """Count total rows, values changed by normalization and unparseable values per year and column."""
    normalized_df = normalize_keeping_originals(rows)
    column_metrics = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("total_rows"),
            changed_count.alias("changed_rows"),
            F.count_if(
                F.col(_ORIGINAL_PREFIX + column).isNotNull() & F.col(column).isNull()
            ).alias("nulled_rows"),
        )
        for column, changed_count in changed_cells(normalized_df).items()
    ]
    return (
        normalized_df.groupBy(YEAR)
        .agg(F.array(*column_metrics).alias("counts"))
        .select(YEAR, F.inline("counts"))
    )


def profile_date_values(
    rows: DataFrame, columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Return each distinct date string with its format, ISO-8601 representation and occurrence count."""
    raw_value = F.col("raw_value")
    values_df = rows.select(F.explode(F.array(*columns)).alias("raw_value")).filter(
        raw_value.isNotNull()
    )
    counts_df = values_df.groupBy("raw_value").agg(F.count("*").alias("cells"))
    return counts_df.withColumn("timestamp", parse_timestamp(raw_value)).select(
        raw_value,
        date_form(raw_value).alias("date_form"),
        iso_text(raw_value, F.col("timestamp")).alias("iso_text"),
        "cells",
    )


def free_text_dates(
    rows: DataFrame, columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Return the date values that match no fixed format, with their free-text parse result, if any."""
    raw_value = F.col("raw_value")
    values_df = rows.unpivot(
        ["contractid", YEAR], list(columns), "column_name", "raw_value"
    )
    unparsed_df = values_df.filter(
        raw_value.isNotNull() & parse_timestamp(raw_value).isNull()
    )
    recovered_df = unparsed_df.withColumn(
        "recovered_at", free_text_timestamp(raw_value)
    )
    return recovered_df.withColumn("is_recovered", F.col("recovered_at").isNotNull())


def find_epoch_unit_mismatches(rows: DataFrame) -> DataFrame:
    """Find rows whose grant date looks like epoch seconds but matches the row's year only as milliseconds."""
    epoch = F.col("dateofgrant")
    as_seconds = epoch_timestamp(epoch, "s")
    as_milliseconds = epoch_timestamp(epoch, "ms")
    mismatched_df = rows.filter(
        epoch.between(-EPOCH_MILLIS_THRESHOLD, EPOCH_MILLIS_THRESHOLD)
        & ~F.year(as_seconds).eqNullSafe(F.col(YEAR))
        & (F.year(as_milliseconds) == F.col(YEAR))
    )
    return mismatched_df.select(
        "contractid",
        YEAR,
        epoch.alias("raw_epoch"),
        as_milliseconds.alias("dateofgrant"),
    )
