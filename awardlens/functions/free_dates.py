"""Parse free-text dates in English or Spanish, such as ``Apr 14, 2016`` or ``1-abr-16 3:15 p.m.``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from awardlens.functions.binding import column_function, let
from awardlens.functions.keys import lower_case

# English and Spanish month names with their abbreviations, in calendar order.
_MONTHS = (
    "jan|january|ene|enero",
    "feb|february|febrero",
    "mar|march|marzo",
    "apr|april|abr|abril",
    "may|mayo",
    "jun|june|junio",
    "jul|july|julio",
    "aug|august|ago|agosto",
    "sep|sept|september|septiembre|setiembre",
    "oct|october|octubre",
    "nov|november|noviembre",
    "dec|december|dic|diciembre",
)
# Tokens to ignore: weekdays, ordinal suffixes, stop words and time zone names.
_FILLER_WORDS_PATTERN = (
    "mon|monday|tue|tues|tuesday|wed|wednesday|thu|thur|thurs|thursday|fri|friday|sat|saturday|sun|sunday"
    "|lunes|martes|mi[eé]rcoles|jueves|viernes|s[aá]bado|domingo"
    "|st|nd|rd|th|ro|ero|º"
    "|of|the|on|at|t|de|del|el|a|la|las|hrs?"
    "|z|utc|gmt|[aecmp][sd]t"
)
# Capture groups: hour, minute, second with fraction, and "a" or "p". A trailing offset or time zone is ignored.
_TIME_PATTERN = (
    r"(?<![\d:])(\d\d?)(?=:\d\d|\s*[ap]\.? ?m\b)(?::(\d\d)(?::(\d\d(?:\.\d{1,6})?)\d*+)?)?"
    r"(?:\s*([ap])\.? ?m\b)?(?:\s*(?:utc|gmt)?[-+]\d\d?(?::?\d\d)?(?!\d))?"
    rf"(?:\.?\s*\(?(?!(?:{'|'.join(_MONTHS)})(?![a-z]))[a-z]{{1,5}}\b)?"
)
# Rewrite alternative time notations into the format that _TIME_PATTERN expects.
_TIME_REPLACEMENTS = {
    r"((?<=\d{4} |at )12(:00)? *)?\b(noon|midday|(al )?mediod[ií]a)\b": "12:00",
    r"((?<=\d{4} |at )12(:00)? *)?\b(midnight|medianoche)\b": "00:00",
    r"(?<![\d.:])(\d\d?)\.(\d\d)(?=\s*([ap]\.? ?m|hr?s?)\b)": "$1:$2",
}
_COMPACT_DATE_PATTERN = r"^\s*(\d{4})(\d\d)(\d\d)(?=\s*\z|[t ]|\d{6}z?\s*\z)"
_COMPACT_TIME_PATTERN = r"(?<=-\d\d )[t ]?(\d\d)(\d\d)(\d\d)(?=z?\s*\z)"
# Two-digit years below this are in the 2000s, the others in the 1900s.
_CENTURY_PIVOT = 70


@column_function
def free_text_timestamp(text: Column) -> Column:
    """Parse text containing a year, month, day and optional time as a timestamp; otherwise return null.

    Numeric dates are parsed as year-month-day if the year comes first; otherwise month-first is
    tried before day-first. A missing day, an unknown word or an invalid date returns null.
    """
    normalized = F.regexp_replace(lower_case(text), _COMPACT_DATE_PATTERN, "$1-$2-$3 ")
    for pattern, replacement in _TIME_REPLACEMENTS.items():
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return let(
        F.regexp_replace(normalized, _COMPACT_TIME_PATTERN, "$1:$2:$3"),
        _parse_timestamp,
    )


def _parse_timestamp(text: Column) -> Column:
    tokens = F.regexp_extract_all(
        F.regexp_replace(text, _TIME_PATTERN, " "), F.lit(r"\d+|\p{L}+"), 0
    )
    parts = F.filter(tokens, lambda token: ~token.rlike(f"^({_FILLER_WORDS_PATTERN})$"))
    return let(let(parts, _day), lambda day: _add_time_of_day(day, text))


def _day(parts: Column) -> Column:
    first, second, third = (F.get(parts, index) for index in range(3))
    year_last_date = F.coalesce(
        _make_date(third, first, second), _make_date(third, second, first)
    )
    return F.when(
        F.size(parts) == 3,
        F.when(first.rlike(r"^\d{4}$"), _make_date(first, second, third)).otherwise(
            year_last_date
        ),
    )


def _make_date(year: Column, month: Column, day: Column) -> Column:
    year_number = _parse_int(year, r"\d\d|(?!0000)\d{4}")
    century = (
        F.when(F.length(year) == 4, 0)
        .when(year_number < _CENTURY_PIVOT, 2000)
        .otherwise(1900)
    )
    month_matches = [
        F.when(month.rlike(f"^({names})$"), month_number)
        for month_number, names in enumerate(_MONTHS, 1)
    ]
    midnight = [F.lit(0)] * 3
    return F.try_make_timestamp_ntz(
        year_number + century,
        F.coalesce(_parse_int(month, r"\d\d?"), *month_matches),
        _parse_int(day, r"\d\d?"),
        *midnight,
    )


def _parse_int(token: Column, pattern: str) -> Column:
    return F.when(token.rlike(f"^({pattern})$"), token.try_cast("int"))


def _add_time_of_day(day: Column, text: Column) -> Column:
    hour, minute, second, am_pm = (
        F.regexp_extract(text, _TIME_PATTERN, group) for group in range(1, 5)
    )
    hour, minute = (F.lpad(part, 2, "0").cast("int") for part in (hour, minute))
    hour = F.when(am_pm == "", hour).when(
        hour <= 12, hour % 12 + F.when(am_pm == "p", 12).otherwise(0)
    )
    second = F.concat(F.lit("0"), second).cast("decimal(8,6)")
    return F.try_make_timestamp_ntz(
        F.year(day), F.month(day), F.day(day), hour, minute, second
    )
