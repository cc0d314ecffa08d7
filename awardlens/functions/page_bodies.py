"""Parse the body of a result page: ``{"recordsTotal": n, "recordsFiltered": n, "data": [...]}``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from awardlens.functions.binding import column_function, let
from awardlens.functions.json_text import (
    is_object,
    pad_braces,
    parse_json_strict,
    protect_numbers,
)

_COUNT_FIELDS_SCHEMA = "recordsFiltered:variant,recordsTotal:variant"


@column_function
def is_readable(body: Column) -> Column:
    """Check whether the body is a valid JSON object."""
    return parse_json_strict(body, "struct<>").isNotNull()


def _reported_row_count(page: Column) -> Column:
    filtered, total = (
        F.when(F.schema_of_variant(page[name]) == "BIGINT", page[name].try_cast("long"))
        for name in ("recordsFiltered", "recordsTotal")
    )
    return F.coalesce(F.when(filtered != 0, filtered), total, F.lit(0))


@column_function
def page_counts(body: Column) -> Column:
    """Return a struct of the reported row count (``announced``) and the page's item count (``items``).

    Returns null if the body cannot be parsed. The first parse skips the record contents. A page is
    only parsed again if it contains non-object items or its ``data`` is not an array.
    """

    def parse_counts(data_type: str | None) -> Column:
        def extract_counts(page: Column) -> Column:
            item_count = (
                F.coalesce(F.array_size(page["data"]), F.lit(0))
                if data_type
                else F.lit(0)
            )
            counts = F.struct(
                _reported_row_count(page).alias("announced"), item_count.alias("items")
            )
            return F.when(page.isNotNull(), counts)

        fields = (
            f"{_COUNT_FIELDS_SCHEMA},data:{data_type}"
            if data_type
            else _COUNT_FIELDS_SCHEMA
        )
        return let(parse_json_strict(body, f"struct<{fields}>"), extract_counts)

    return F.coalesce(
        parse_counts("array<struct<>>"),
        parse_counts("array<string>"),
        parse_counts(None),
    )


@column_function
def page_items(body: Column, value_type: str) -> Column:
    """Parse a page's ``data`` array into maps of field name to ``value_type``; non-object items become null."""
    record_type = f"map<string,{value_type}>"

    def parse_data_array(text: Column, item_type: str) -> Column:
        return parse_json_strict(text, f"struct<data:array<{item_type}>>")["data"]

    def parse_if_object(item: Column, padded: Column) -> Column:
        return F.when(is_object(padded), parse_json_strict(item, record_type))

    parsed_per_item = F.zip_with(
        parse_data_array(body, "string"),
        parse_data_array(pad_braces(body), "string"),
        parse_if_object,
    )
    return F.coalesce(parse_data_array(body, record_type), parsed_per_item)


@column_function
def page_texts(body: Column) -> Column:
    """Return :func:`page_items` with string values, which callers must pass through ``as_written``."""
    return let(protect_numbers(body), lambda protected: page_items(protected, "string"))
