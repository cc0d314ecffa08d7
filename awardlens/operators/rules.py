"""Parse correction files into DataFrames of rules and rule fields, preserving source order."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from awardlens.functions.binding import column_function, let, map_values
from awardlens.functions.json_text import json_type, parse_json_strict
from awardlens.functions.keys import lower_case
from awardlens.schema import TEXT

# Rules run in this order. "Drop" sorts before "Fix", so all drops come first.
RULE_KEY = ("rule_kind", "file_no", "rule_no")
SECTIONS = ("Drop", "Fix")
ASSIGNMENT_SUFFIX = "_new"

# A map preserves field order; a variant preserves each value's type and exact digits.
_RULE_SCHEMA = "map<string,variant>"
_DECIMAL_TYPE = DecimalType(38, 18)


def parse_rules(rule_files_df: DataFrame) -> DataFrame:
    """Return one row per rule with its ``fields`` array, including null and empty rules.

    A file that is not valid JSON, or whose section holds anything but rule objects, fails the
    job: skipping it would silently leave known errors in the data.
    """
    fields = F.transform(
        F.map_entries("rule"), lambda entry: _parse_field(entry["key"], entry["value"])
    )
    return (
        rule_files_df.select("file_no", F.inline(_parse_sections("body")))
        .select("file_no", "rule_kind", F.posexplode("rules").alias("place", "rule"))
        .select(
            "file_no",
            "rule_kind",
            (F.col("place") + 1).alias("rule_no"),
            F.coalesce(fields, F.array()).alias("fields"),
        )
    )


@column_function
def _parse_sections(body: Column) -> Column:
    def parse_section(kind: str) -> Column:
        parsed_array, parsed_single = (
            parse_json_strict(body, f"struct<`{kind}`:{schema}>")
            for schema in (f"array<{_RULE_SCHEMA}>", _RULE_SCHEMA)
        )
        error_message = F.format_string(
            f"Rule file %d is no JSON object whose {kind} section holds rules",
            "file_no",
        )
        single_rule_array = F.array(
            F.coalesce(parsed_single[kind], F.raise_error(error_message))
        )
        return let(
            parsed_array,
            lambda parsed: F.when(parsed.isNotNull(), parsed[kind]).otherwise(
                single_rule_array
            ),
        )

    return F.array(
        *(
            F.struct(F.lit(kind).alias("rule_kind"), parse_section(kind).alias("rules"))
            for kind in SECTIONS
        )
    )


def _parse_field(name: Column, value: Column) -> Column:
    is_assignment = (F.col("rule_kind") == "Fix") & name.endswith(ASSIGNMENT_SUFFIX)
    column_name = F.when(
        is_assignment, F.left(name, F.length(name) - len(ASSIGNMENT_SUFFIX))
    ).otherwise(name)
    return F.struct(
        is_assignment.alias("assigns"),
        column_name.alias("written_name"),
        lower_case(column_name).alias("column_name"),
        json_type(value).alias("json_type"),
        value.try_cast("string").alias("value"),
    )


def explode_rule_fields(rule_files_df: DataFrame) -> DataFrame:
    """Return one row per condition or assignment, with its value as a string or a number."""
    fields_df = parse_rules(rule_files_df).select(
        *RULE_KEY, F.posexplode("fields").alias("place", "field")
    )
    field = F.col("field")
    return fields_df.select(
        "file_no",
        "rule_kind",
        "rule_no",
        (F.col("place") + 1).alias("field_no"),
        F.when(field["assigns"], "assign").otherwise("condition").alias("field_role"),
        field["column_name"].alias("column_name"),
        F.when(field["json_type"] == "string", field["value"]).alias("text_value"),
        F.when(field["json_type"] == "number", field["value"].try_cast("double")).alias(
            "number_value"
        ),
    )


def parse_typed_rules(
    rule_files_df: DataFrame,
    column_types: dict[str, DataType],
    aliases: Mapping[str, str],
) -> DataFrame:
    """Parse rules into ``conditions`` and ``assignments`` for a table with the given column types.

    Each value is cast to its column's type and back to a string, so equal values have the same
    representation. ``misfits`` lists the assignments that fail this cast, and ``acts`` is false for
    no-op rules.

    ``aliases`` maps alternative names to columns. Names resolve to an exact alias match first, then to
    a column name, then to a case-insensitive alias match.
    """

    def resolve_alias(field: Column) -> Column:
        lowercase_aliases = {
            name.lower(): column
            for name, column in aliases.items()
            if name.lower() not in column_types
        }
        alias_matches = map_values(field["written_name"], aliases), map_values(
            field["column_name"], lowercase_aliases
        )
        return field.withField(
            "column_name", F.coalesce(*alias_matches, field["column_name"])
        )

    def cast_field(field: Column) -> Column:
        value = raw_value = field["value"]
        for data_type in dict.fromkeys(
            column_type for column_type in column_types.values() if column_type != TEXT
        ):
            converted = raw_value.try_cast(data_type)
            if isinstance(data_type, (IntegralType, DecimalType)):
                # Conditions require a lossless cast: 12.0 matches id 12, but 100.005 matches no amount in whole cents.
                decimal_value = raw_value.try_cast(_DECIMAL_TYPE)
                cast_value = decimal_value.try_cast(data_type)
                converted = F.when(
                    field["assigns"] | (cast_value == decimal_value), cast_value
                )
            matches_type = field["column_name"].isin(
                [
                    name
                    for name, column_type in column_types.items()
                    if column_type == data_type
                ]
            )
            value = F.when(matches_type, converted.cast(TEXT)).otherwise(value)
        return field.withField(
            "misfit", raw_value.isNotNull() & value.isNull()
        ).withField("value", value)

    fields = F.transform("fields", resolve_alias) if aliases else F.col("fields")
    rules_df = parse_rules(rule_files_df).withColumn(
        "fields", F.transform(fields, cast_field)
    )
    split_df = rules_df.select(
        *RULE_KEY,
        F.filter("fields", lambda field: ~field["assigns"]).alias("conditions"),
        F.filter("fields", lambda field: field["assigns"]).alias("assignments"),
        F.filter("fields", lambda field: field["assigns"] & field["misfit"]).alias(
            "misfits"
        ),
    )
    required_fields = F.when(
        F.col("rule_kind") == "Drop", F.col("conditions")
    ).otherwise(F.col("assignments"))
    return split_df.withColumn("acts", F.size(required_fields) > 0)
