"""Parse downloaded result pages into raw contract rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlens.functions.json_text import as_written, json_type, unescape_pairs
from awardlens.functions.numbers import parse_integer, parse_json_amount
from awardlens.functions.page_bodies import is_readable, page_items, page_texts
from awardlens.schema import FETCH_PAGES, RAW_CONTRACTS, YEAR
from awardlens.skew.joins import Lookup, as_lookup, join_lookup, anti_join_selective
from awardlens.sources.scratch import stash

PAGE_KEY = ("fetch_id", "page_no")
# Fetch metadata propagated to each record.
INHERITED_COLUMNS = ("fetch_id", YEAR, "started_at")
RECORD_COLUMNS = (*PAGE_KEY, "item_no", *RAW_CONTRACTS.names)

# Source field names in the register. Column names are their lowercase equivalents.
RECORD_FIELDS = (
    "ContractId",
    "ContractNumber",
    "EntityId",
    "EntityName",
    "Contractors",
    "Service",
    "ServiceGroup",
    "DateOfGrant",
    "EffectiveDateFrom",
    "EffectiveDateTo",
    "CancellationDate",
    "AmountToPay",
)
_FIELD_PARSERS = {
    "ContractId": parse_integer,
    "EntityId": parse_integer,
    "Contractors": unescape_pairs,
    "AmountToPay": parse_json_amount,
}


def deduplicate_pages(pages_df: DataFrame) -> DataFrame:
    """Deduplicate by page key. The shuffle also spreads a large fetch's pages across all tasks for parsing."""
    return pages_df.dropDuplicates(list(PAGE_KEY))


def materialize_distinct_pages(pages_df: DataFrame) -> DataFrame:
    """Materialize the input pages and return them deduplicated.

    Duplicates are detected from the stored ids alone, so the bodies of unique pages are not shuffled.
    """
    stored_df = stash(pages_df.withColumn("_copy", F.monotonically_increasing_id()))
    row_id = F.col("_copy")
    counts_df = stored_df.groupBy(*PAGE_KEY).agg(
        F.min(row_id).alias("_first"), F.count("*").alias("_copies")
    )
    duplicate_lookup = as_lookup(counts_df.filter(F.col("_copies") > 1).drop("_copies"))
    return anti_join_selective(
        stored_df, duplicate_lookup, PAGE_KEY, row_id > F.col("_first")
    ).drop("_copy")


def build_fetch_lookup(runs: DataFrame) -> Lookup:
    """Build the fetch metadata lookup for :func:`get_pages_for_fetches`."""
    return as_lookup(runs.select(*INHERITED_COLUMNS))


def get_pages_for_fetches(pages_df: DataFrame, fetch_lookup: Lookup) -> DataFrame:
    """Return the distinct pages matching a :func:`build_fetch_lookup` result, with their fetch metadata."""
    return deduplicate_pages(
        join_lookup(pages_df.select(*PAGE_KEY, "body"), fetch_lookup, ["fetch_id"])
    )


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page's items into ``listed``, keeping ``body`` only for pages without an item list.

    Materializing the result lets :func:`extract_page_records` and :func:`filter_malformed_pages` share one parse.
    """
    parsed_df = pages_df.withColumn("listed", page_texts("body"))
    return parsed_df.withColumn("body", F.when(F.col("listed").isNull(), F.col("body")))


def filter_malformed_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the pages from :func:`parse_pages` whose body is not a JSON object."""
    return parsed_df.filter(F.col("listed").isNull() & ~is_readable("body")).select(
        *FETCH_PAGES.names
    )


def _explode_records(pages_df: DataFrame, items: Column) -> DataFrame:
    """Explode ``items`` to one row per non-empty object, with ``item_no``, ``record`` and the other page columns."""
    items_df = pages_df.select(
        *pages_df.drop("body", "listed").columns,
        F.posexplode(items).alias("item_no", "record"),
    )
    return items_df.filter(F.size("record") > 0).withColumn(
        "item_no", F.col("item_no") + 1
    )


def extract_page_records(pages_df: DataFrame) -> DataFrame:
    """Extract one raw row per record from parsed or unparsed pages, with ``item_no`` and the other page columns.

    Values keep their source representation, except for the ids and the amount. Unmapped fields
    are collected in the ``extra`` map.
    """
    records_df = _explode_records(
        pages_df,
        F.col("listed") if "listed" in pages_df.columns else page_texts("body"),
    )
    extra_fields = F.map_filter("record", lambda field, _: ~field.isin(*RECORD_FIELDS))
    raw_cols = {field.lower(): as_written(f"record.{field}") for field in RECORD_FIELDS}
    raw_df = records_df.withColumns(
        raw_cols
        | {
            "extra": F.transform_values(
                extra_fields, lambda _, value: as_written(value)
            )
        }
    )
    return raw_df.withColumns(
        {
            field.lower(): parser(field.lower())
            for field, parser in _FIELD_PARSERS.items()
        }
    ).drop("record")


def profile_fields(pages_df: DataFrame) -> DataFrame:
    """Count records per grant year, field name and JSON type.

    ``pages_df`` is the output of :func:`get_pages_for_fetches`.
    """
    fields = F.transform(
        F.map_entries("record"),
        lambda entry: F.struct(
            entry["key"].alias("field_name"),
            json_type(entry["value"]).alias("json_type"),
        ),
    )
    counts_df = stash(
        _explode_records(pages_df, page_items("body", "variant"))
        .select(YEAR, F.posexplode(F.array_distinct(fields)).alias("place", "field"))
        .groupBy(YEAR, "field.field_name", "field.json_type")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("place") == 0).alias("as_first_field"),
        )
    )
    year_totals_df = counts_df.groupBy(YEAR).agg(
        F.sum("as_first_field").alias("year_records")
    )
    return counts_df.drop("as_first_field").join(year_totals_df, YEAR)
