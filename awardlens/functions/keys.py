"""Normalized keys for matching different spellings of the same name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from awardlens.functions.binding import column_function

PARTY_SEPARATOR = "; "

# The only two non-ASCII characters whose lowercase form contains an ASCII letter.
_DOTTED_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
_KELVIN = "\N{KELVIN SIGN}"


@column_function
def match_key(name: Column) -> Column:
    """Lowercase the name and keep only ``0-9`` and ``a-z``; null becomes ``''``.

    The input is not decoded first: accented letters are dropped and ``&amp;`` becomes ``amp``. Stored
    correction rules depend on this. Stripping before lowercasing makes the key locale-independent.
    """
    needs_translation = name.contains(_DOTTED_I) | name.contains(_KELVIN)
    text = F.when(
        needs_translation, F.translate(name, _DOTTED_I + _KELVIN, "ik")
    ).otherwise(name)
    # Java's Alnum matches 0-9, A-Z and a-z using a table lookup, which is much faster than the three ranges.
    return F.coalesce(F.lower(F.regexp_replace(text, r"\P{Alnum}+", "")), F.lit(""))


def has_match_key(name: Column | str) -> Column:
    """Check whether the name's match key is non-empty, without building the key."""
    return F.coalesce(
        F.rlike(name, F.lit(rf"\p{{Alnum}}|{_DOTTED_I}|{_KELVIN}")), F.lit(False)
    )


def lower_case(text: Column | str) -> Column:
    """Lowercase Unicode text consistently, even if the JVM locale has special casing rules for the letter I."""
    normalized = F.replace(text, F.lit(_DOTTED_I), F.lit("i\N{COMBINING DOT ABOVE}"))
    return F.lower(F.replace(normalized, F.lit("I"), F.lit("i")))


def first_run_key(name: Column | str) -> Column:
    """Build a weaker match key that strips only the first run of separators; null becomes ``''``."""
    return F.coalesce(
        F.regexp_replace(lower_case(name), "^([0-9a-z]*+)[^0-9a-z]+", "$1"), F.lit("")
    )


def parties(label: Column | str) -> Column:
    """Return the sorted, distinct, non-empty match keys of the names in a contractor label."""
    keys = F.transform(F.split(label, PARTY_SEPARATOR), match_key)
    return F.sort_array(F.array_remove(F.array_distinct(keys), ""))
