"""Normalize the various JSON representations of a contract's contractors into a single label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from awardlens.functions.binding import column_function, let
from awardlens.functions.json_text import (
    as_written,
    is_object,
    pad_braces,
    parse_json_strict,
    protect_numbers,
    unescape_pairs,
)
from awardlens.functions.keys import PARTY_SEPARATOR

# Spark resolves struct fields case-insensitively, so a cast renames the two fields.
_NAME_OBJECT_SCHEMA = "struct<Name:string,name:string>"
_RENAMED_OBJECTS_SCHEMA = "array<struct<preferred:string,fallback:string>>"
# Fast path that skips the JSON parser: a name with no escapes except quotes, followed by plain string fields.
_PLAIN_CHAR_PATTERN = r'[^"\\\x00-\x1f]'
_PLAIN_NAME_PATTERN = rf'"((?:{_PLAIN_CHAR_PATTERN}+|\\")++)"'
_PLAIN_OBJECT_PATTERN = rf'\{{"[Nn]ame": ?{_PLAIN_NAME_PATTERN}(?:, ?"(?![Nn]ame")\w{{1,64}}+": ?"{_PLAIN_CHAR_PATTERN}*")*+\}}'
_PLAIN_ITEM_PATTERN = f"(?:{_PLAIN_OBJECT_PATTERN}|{_PLAIN_NAME_PATTERN})"
_SINGLE_PLAIN_OBJECT_PATTERN = rf"^\[?+{_PLAIN_OBJECT_PATTERN}\]?+\z"
_PLAIN_LIST_PATTERN = rf"^\[{_PLAIN_ITEM_PATTERN}(?:, ?{_PLAIN_ITEM_PATTERN})*+\]\z"
_NEXT_PLAIN_ITEM_PATTERN = rf"(?:^\[|, ?){_PLAIN_ITEM_PATTERN}\]?+"
_JSON_START_PATTERN = r"""^\s*([\[{"]|(true|false|null|-?\d[-+.\deE]*)\s*\z)"""


def _first_non_empty(preferred: Column, fallback: Column) -> Column:
    return F.when(preferred != "", preferred).otherwise(fallback)


def _extract_object_names(objects: Column) -> Column:
    """Extract the names from a JSON array containing only objects, in a single parse."""
    parsed = parse_json_strict(objects, f"array<{_NAME_OBJECT_SCHEMA}>").cast(
        _RENAMED_OBJECTS_SCHEMA
    )
    return F.transform(
        parsed, lambda item: _first_non_empty(item["preferred"], item["fallback"])
    )


def _extract_item_name(item: Column, padded: Column) -> Column:
    return F.when(
        is_object(padded), F.get(_extract_object_names(_wrap_in_json_array(item)), 0)
    ).otherwise(item)


def _wrap_in_json_array(json: Column) -> Column:
    return F.concat(F.lit("["), json, F.lit("]"))


def _names(text: Column) -> Column:
    """Extract the names from any JSON value, treating a non-array as a single-element array."""
    is_array = text.rlike(r"^\s*\[")

    def extract_names(items: Column) -> Column:
        string_arrays = (
            parse_json_strict(json, "array<string>")
            for json in (items, pad_braces(items))
        )
        return F.coalesce(
            F.when(items.startswith("[{"), _extract_object_names(items)),
            F.zip_with(*string_arrays, _extract_item_name),
        )

    names = let(
        protect_numbers(F.when(is_array, text).otherwise(_wrap_in_json_array(text))),
        extract_names,
    )
    return F.when(
        text.rlike(_JSON_START_PATTERN),
        let(names, lambda parsed: F.when(is_array | (F.size(parsed) == 1), parsed)),
    )


def _restore_name_text(name: Column) -> Column:
    return let(
        F.when(name.rlike(r"^[\[{]"), unescape_pairs(name)).otherwise(name), as_written
    )


def _extract_plain_label(text: Column) -> Column:
    """Extract the label from the common JSON formats using regexes; return null for any other format."""
    is_balanced = text.startswith("[") == text.endswith("]")
    delimited_names = F.regexp_replace(
        text, _NEXT_PLAIN_ITEM_PATTERN, f"{PARTY_SEPARATOR}$1$2"
    )
    joined_names = F.when(
        text.rlike(_PLAIN_LIST_PATTERN),
        F.substr(delimited_names, F.lit(len(PARTY_SEPARATOR) + 1)),
    )
    single_name = F.regexp_extract(text, _SINGLE_PLAIN_OBJECT_PATTERN, 1)
    escaped_label = F.when(
        is_balanced, let(single_name, lambda name: _first_non_empty(name, joined_names))
    )
    return F.replace(escaped_label, F.lit('\\"'), F.lit('"'))


@column_function
def contractor_label(text: Column) -> Column:
    """Return the contractor names in their original order, joined by ``'; '``.

    Objects use ``Name``, falling back to ``name`` if it is missing, null or empty. Other items are
    used as is. JSON without any name returns null; non-JSON text is returned unchanged.
    """
    parsed_label = let(
        F.transform(F.array_compact(_names(text)), _restore_name_text),
        lambda names: F.when(names.isNull(), text).when(
            F.size(names) > 0, F.array_join(names, PARTY_SEPARATOR)
        ),
    )
    return F.coalesce(_extract_plain_label(text), parsed_label)
