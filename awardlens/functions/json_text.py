"""Strict JSON parsing on top of ``from_json``."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from awardlens.functions.binding import column_function, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "corrupt",
}
_SURROGATE_PAIR_PATTERN = r"\\uD[89AB]\p{XDigit}{2}\\uD[C-F]\p{XDigit}{2}"
# Randomly generated on each run to avoid collisions with the input.
_SENTINEL = f"m{secrets.token_hex(10)}"
# Group 1: everything from the previous match to the next float literal, skipping over strings. Group 2: that literal.
# In Java, a greedy character class is faster than a possessive one, and the enclosing group prevents backtracking.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"[^"\\]*(?:\\.[^"\\]*)*+"[^"0123456789-]*|[^"0123456789-]+|(?:0|-?[1-9]\d*+)(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?!\s*:)"
)
# Group 1: everything from the previous match through the next opening quote after a colon. Group 2: the rest of that string.
_NEXT_STRING_VALUE_PATTERN = (
    r'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+"))*+:\s*+")((?:[^"\\]++|\\.)*+")'
)
# No other JSON value starts with this prefix.
STRING_TAG = "s"


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as JSON, returning null unless the entire input is a single value of ``data_type``.

    Spark's parsers stop after the first value and accept partial results. Wrapping the input in a
    document with a trailing field forces them to validate every character. The wrapper uses random
    field names, so the input cannot close or reopen it.
    """
    document = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL}":{{"value":['),
            text,
            F.lit(f'],"{_SENTINEL}":[]}}}}'),
        ),
        f"{_SENTINEL} map<string,array<{data_type}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_value(parsed: Column) -> Column:
        fields = parsed[_SENTINEL]
        is_complete = (
            (F.size(fields) == 2)
            & fields[_SENTINEL].isNotNull()
            & (F.size(fields["value"]) == 1)
        )
        return F.when(
            is_complete & parsed["corrupt"].isNull(), F.get(fields["value"], 0)
        )

    return let(document, extract_single_value)


def protect_numbers(json: Column) -> Column:
    """Convert numbers to sentinel-marked strings if Spark would reformat them by parsing them as doubles."""
    return F.regexp_replace(json, _NEXT_FLOAT_PATTERN, f'$1"{_SENTINEL}$2{_SENTINEL}"')


@column_function
def as_written(value: Column) -> Column:
    """Undo :func:`protect_numbers` in a number or nested JSON value that was parsed as a string."""
    unquoted = F.replace(
        F.replace(value, F.lit(f'"{_SENTINEL}')), F.lit(f'{_SENTINEL}"')
    )
    return F.when(
        value.contains(_SENTINEL), F.replace(unquoted, F.lit(_SENTINEL))
    ).otherwise(value)


def tag_strings(json: Column) -> Column:
    """Prefix an object's string values with :data:`STRING_TAG`, so ``"7"`` and ``7`` differ when parsed as strings."""
    return F.regexp_replace(json, _NEXT_STRING_VALUE_PATTERN, f"$1{STRING_TAG}$2")


def pad_braces(json: Column) -> Column:
    """Insert a space after each opening brace. The space survives parsing only inside JSON strings."""
    return F.regexp_replace(json, r"\{|\\u007[bB]", "$0 ")


def is_object(padded_value: Column) -> Column:
    """Check whether a value from :func:`pad_braces` is an object rather than a string that looks like one."""
    return padded_value.startswith("{") & ~padded_value.startswith("{ ")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: null, boolean, number, string, array or object."""
    return let(
        F.schema_of_variant(value),
        lambda schema: F.when(schema == "STRING", "string")
        .when(schema == "VOID", "null")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.isNotNull(), "number"),
    )


@column_function
def unescape_pairs(json: Column) -> Column:
    """Decode surrogate pairs (characters above U+FFFF), which Spark escapes when serializing nested JSON."""

    def decode_pair(text: Column, pair: Column) -> Column:
        return F.replace(
            text, pair, F.decode(F.unhex(F.replace(pair, F.lit("\\u"))), "UTF-16BE")
        )

    pairs = F.array_distinct(
        F.regexp_extract_all(json, F.lit(_SURROGATE_PAIR_PATTERN), 0)
    )
    return F.when(
        json.contains("\\uD"), F.aggregate(pairs, json, decode_pair)
    ).otherwise(json)
