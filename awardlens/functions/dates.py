"""Parse the register's date formats as ``timestamp_ntz`` values.

These expressions do not depend on the session time zone and never fail on invalid values.
"""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from awardlens.functions.binding import column_function, let

EpochUnit = Literal["auto", "ms", "s"]

# Epochs above this magnitude are treated as milliseconds, all others as seconds.
EPOCH_MILLIS_THRESHOLD = 10**12
# The first and last second of the years 1 to 9999.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

_WRAPPED_EPOCH_PATTERN = r"(?s)^/Date\((-?\d++).*\)/\z"
_ISO_PATTERN = (
    r"^(?!0000)(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d:\d\d(?:\.\d+)?))"
    r"(Z|[-+]\d\d(?::?\d\d)?)?\z"
)
_CANONICAL_ISO_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.(?!0{6})\d{6})?([-+]\d\d:\d\d)?\z"
)
_SLASH_DATE_PATTERN = r"^(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"
_DAY_MONTH_PATTERN = r"^ *(\d\d?)/(\d\d?) *\z"


@column_function
def epoch_timestamp(epoch: Column, unit: EpochUnit = "auto") -> Column:
    """Convert a numeric UTC epoch, truncated toward zero, to a timestamp; null outside the years 1 to 9999.

    ``auto`` infers the unit from the magnitude, so it misreads millisecond epochs before September 2001.
    """
    if unit not in ("auto", "ms", "s"):
        raise ValueError(f"Unknown epoch unit {unit!r}")
    number = epoch.try_cast("long")
    millis_from_seconds = F.when(
        number.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), number * 1000
    )
    in_millis_range = number.between(
        _MIN_EPOCH_SECONDS * 1000, _MAX_EPOCH_SECONDS * 1000 + 999
    )
    if unit == "s":
        milliseconds = millis_from_seconds
    elif unit == "ms":
        milliseconds = F.when(in_millis_range, number)
    else:
        milliseconds = millis_from_seconds.when(
            in_millis_range
            & ~number.between(-EPOCH_MILLIS_THRESHOLD, EPOCH_MILLIS_THRESHOLD),
            number,
        )
    return _from_milliseconds(milliseconds)


def _from_milliseconds(milliseconds: Column) -> Column:
    return F.timestamp_add(
        "MILLISECOND", milliseconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )


def _extract_13_digit_epoch(text: Column) -> Column:
    """Extract a 13-digit epoch (years 2001 to 2286) after ``/Date(`` without using a regex.

    Thirteen characters can only exceed the threshold if all of them are digits.
    """
    number = text.substr(7, 13).try_cast("long")
    has_valid_suffix = text.substr(20, 1).isin(")", "-", "+") & text.endswith(")/")
    return F.when(has_valid_suffix & (number > EPOCH_MILLIS_THRESHOLD), number)


def _extract_wrapped_epoch(text: Column) -> Column:
    digits = F.when(
        text.startswith("/Date("), F.regexp_extract(text, _WRAPPED_EPOCH_PATTERN, 1)
    )
    return digits.try_cast("long")


def _parse_date_candidates(text: Column) -> dict[str, Column]:
    """Return a candidate timestamp for each date format, in order of precedence."""
    slash_date = F.regexp_substr(text, F.lit(_SLASH_DATE_PATTERN))
    iso_by_format = {
        "iso": F.regexp_extract(
            F.regexp_substr(text, F.lit(_ISO_PATTERN)), _ISO_PATTERN, 1
        ),
        "month_first": F.regexp_replace(slash_date, _SLASH_DATE_PATTERN, "$3-$1-$2"),
        "day_first": F.regexp_replace(slash_date, _SLASH_DATE_PATTERN, "$3-$2-$1"),
    }
    return {
        fmt: iso_string.try_cast("timestamp_ntz")
        for fmt, iso_string in iso_by_format.items()
    }


@column_function
def parse_timestamp(text: Column, unit: EpochUnit = "auto") -> Column:
    """Parse ``/Date(n)/``, ISO-8601, ``M/d/yyyy`` or ``d/M/yyyy``; return null for anything else.

    UTC offsets are ignored, so the timestamp keeps the input's wall-clock time.
    """
    epoch_ts = let(
        _extract_wrapped_epoch(text), lambda epoch: epoch_timestamp(epoch, unit)
    )
    if unit != "s":
        epoch_ts = F.coalesce(
            _from_milliseconds(_extract_13_digit_epoch(text)), epoch_ts
        )
    return F.when(text.startswith("/Date("), epoch_ts).otherwise(
        F.coalesce(*_parse_date_candidates(text).values())
    )


def date_form(text: Column) -> Column:
    """Return the name of the format that :func:`parse_timestamp` uses to parse the text."""

    def detect_epoch_format(epoch: Column) -> Column:
        is_seconds = epoch.between(-EPOCH_MILLIS_THRESHOLD, EPOCH_MILLIS_THRESHOLD)
        return F.when(
            epoch_timestamp(epoch).isNotNull(),
            F.when(is_seconds, "epoch_s").otherwise("epoch_ms"),
        )

    matched_formats = (
        F.when(parsed.isNotNull(), fmt)
        for fmt, parsed in _parse_date_candidates(text).items()
    )
    return F.coalesce(
        let(_extract_wrapped_epoch(text), detect_epoch_format),
        *matched_formats,
        F.lit("unreadable"),
    )


def iso_text(text: Column, timestamp: Column) -> Column:
    """Format ``timestamp``, parsed from ``text``, as ISO-8601; fall back to ``text`` if parsing failed.

    Fractional seconds have six digits or are omitted. The offset of an ISO input is preserved.
    """
    formatted = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    padded = F.when(formatted.contains("."), F.rpad(formatted, 26, "0")).otherwise(
        formatted
    )
    zone = F.replace(F.regexp_extract(text, _ISO_PATTERN, 2), F.lit(":"))
    offset = (
        F.when(zone == "", "")
        .when(zone == "Z", "+00:00")
        .otherwise(
            F.concat_ws(":", zone.substr(1, 3), F.rpad(zone.substr(4, 2), 2, "0"))
        )
    )
    return F.coalesce(F.concat(padded, offset), text)


def differs_from_iso_text(text: Column, timestamp: Column) -> Column:
    """Check whether :func:`iso_text` would change the text, without formatting the timestamp."""
    return timestamp.isNotNull() & (
        text.startswith("/") | ~text.rlike(_CANONICAL_ISO_PATTERN)
    )


def parse_day_month(day_and_month: Column, year: Column) -> Column:
    """Parse ``DD/MM`` as a date in the given year; return null if it is malformed or not a valid date."""
    day, month = (
        F.regexp_extract(day_and_month, _DAY_MONTH_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")
