"""Schema inference and evolution for extra fields outside the register's standard schema.

A field's type is the narrowest that holds all of its values: ``boolean``, ``bigint``, ``double``
or ``string``. Type widening is associative and idempotent, so the result is unaffected by duplicate
pages or by the order of pages and years.
"""

import re
from collections.abc import Container, Iterable, Mapping
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NullType,
    NumericType,
    StructType,
)

from awardlens.functions.json_text import STRING_TAG, tag_strings
from awardlens.functions.numbers import parse_integer
from awardlens.functions.page_bodies import page_items
from awardlens.operators.pages import RECORD_FIELDS
from awardlens.schema import (
    BOOLEAN,
    DOUBLE,
    EXTRA,
    KEYED_CONTRACTS,
    LONG,
    PROVENANCE,
    TEXT,
    quoted,
    struct_of,
)

# More distinct fields than this suggests that data values have leaked into the field names.
MAX_FIELDS = 1000
# Placeholder type for a field whose values have all been null so far.
UNKNOWN = "unknown"
STORED_TYPES = {"boolean": BOOLEAN, "bigint": LONG, "double": DOUBLE, "string": TEXT}

_RESERVED_COLUMNS = {*KEYED_CONTRACTS.names, *PROVENANCE.names, "grant_date", "extra"}
_COLUMN_KINDS = {
    NullType: UNKNOWN,
    BooleanType: "boolean",
    IntegralType: "bigint",
    NumericType: "double",
}


class Field(NamedTuple):
    """An extra field's column name and the type (``kind``) inferred from its values so far."""

    column: str
    kind: str

    @property
    def stored_type(self) -> str:
        return "boolean" if self.kind == UNKNOWN else self.kind


Fields = Mapping[str, Field]

# Extra fields that the register can be searched by. Their types are fixed, and quoted ids are accepted.
KNOWN_FIELDS: Fields = {
    "PCONumber": Field("pconumber", "string"),
    "FundId": Field("fundid", "bigint"),
    "ContractingFormId": Field("contractingformid", "bigint"),
}


def widen_kinds(*kinds: str) -> str:
    """Return the narrowest type that can hold values of all the given types."""
    known_kinds = set(kinds) - {UNKNOWN}
    if len(known_kinds) <= 1:
        return known_kinds.pop() if known_kinds else UNKNOWN
    return "double" if known_kinds == {"bigint", "double"} else "string"


def get_column_kind(data_type: DataType) -> str:
    """Map a Spark data type to a field kind."""
    return next(
        (kind for base, kind in _COLUMN_KINDS.items() if isinstance(data_type, base)),
        "string",
    )


def infer_field_kinds(pages: DataFrame, max_fields: int = MAX_FIELDS) -> dict[str, str]:
    """Infer each extra field's type from all records in the pages, keyed by source field name.

    Raise ``ValueError`` if there are more than ``max_fields`` names, without collecting them all to the driver.
    """
    items = pages.select(tag_strings(F.col("body")).alias("body")).select(
        F.explode(page_items("body", "string"))
    )
    values = items.select(F.explode("col")).filter(~F.col("key").isin(*RECORD_FIELDS))
    value = F.col("value")
    kind = (
        F.when(F.left(value, F.lit(1)).isin(STRING_TAG, "{", "["), "string")
        .when(value.isin("true", "false"), "boolean")
        .when(parse_integer(value).isNotNull(), "bigint")
        .when(value.isNotNull(), "double")
    )
    kinds_by_field = (
        values.groupBy("key", kind.alias("kind"))
        .count()
        .groupBy("key")
        .agg(F.collect_set("kind"))
    )
    kinds = {
        name: widen_kinds(*observed)
        for name, observed in kinds_by_field.limit(max_fields + 1).collect()
    }
    _validate_field_count(kinds, max_fields)
    return kinds


def _validate_field_count(fields: Mapping, max_fields: int) -> None:
    if len(fields) > max_fields:
        examples = ", ".join(sorted(fields)[:5])
        raise ValueError(
            f"There are more than {max_fields} further fields, too many for columns: {examples}, ..."
        )


def register(
    fields: Fields,
    kinds: Mapping[str, str],
    fixed: Container[str] = (),
    max_fields: int = MAX_FIELDS,
) -> dict[str, Field]:
    """Merge ``kinds`` into a copy of ``fields``, adding new fields and widening those not in ``fixed``.

    Column names are unique and never change once assigned. A new field's column is its lowercased name,
    with ``_`` for punctuation, a ``source_`` prefix if the name is reserved, and a numeric suffix if it
    collides with another field. Names without punctuation take priority.
    """
    fields = dict(fields)
    used_cols = {field.column for field in fields.values()}
    for name in sorted(
        kinds, key=lambda name: (_sanitize_column_name(name) != name.lower(), name)
    ):
        if name not in fields:
            candidates = chain(
                [_sanitize_column_name(name)],
                map(f"{_sanitize_column_name(name)}_{{}}".format, count(2)),
            )
            fields[name] = Field(
                next(column for column in candidates if column not in used_cols),
                UNKNOWN,
            )
            used_cols.add(fields[name].column)
        if name not in fixed:
            fields[name] = fields[name]._replace(
                kind=widen_kinds(fields[name].kind, kinds[name])
            )
    _validate_field_count(fields, max_fields)
    return fields


def _sanitize_column_name(name: str) -> str:
    # Uppercase first to normalize letters that Spark treats as equal in column names.
    sanitized = re.sub(r"\W", "_", name.upper().lower())
    return (
        sanitized
        if sanitized not in _RESERVED_COLUMNS and re.match(r"[^\W_]", sanitized)
        else f"source_{sanitized}"
    )


def build_fields_schema(fields: Fields) -> StructType:
    """Build the schema for the fields' columns."""
    return struct_of(
        **{field.column: STORED_TYPES[field.stored_type] for field in fields.values()}
    )


def pack_extra_columns(
    df: DataFrame, standard_cols: Iterable[str], known_names: Iterable[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Pack columns not in ``standard_cols`` into the string map ``extra``; return the DataFrame and their types.

    Column names are case-insensitive, so a column that matches one of ``known_names`` takes that name's casing.
    """
    standard_cols, known_names = set(standard_cols), list(known_names)
    canonical_names = {name.lower(): name for name in reversed(known_names)}
    extra_fields = {
        (
            field.name
            if field.name in known_names
            else canonical_names.get(field.name.lower(), field.name)
        ): field
        for field in df.schema
        if field.name.lower() not in standard_cols
    }
    entries = (
        (F.lit(name), F.col(quoted(field.name)).cast(TEXT))
        for name, field in extra_fields.items()
    )
    passthrough_cols = (
        quoted(name) for name in df.columns if name.lower() in standard_cols
    )
    kinds = {
        name: get_column_kind(field.dataType) for name, field in extra_fields.items()
    }
    return (
        df.select(
            *passthrough_cols, F.create_map(*chain(*entries)).cast(EXTRA).alias("extra")
        ),
        kinds,
    )


def cast_extra_fields(fields: Fields) -> dict[str, Column]:
    """Return a typed column for each field, cast from its string value in the ``extra`` map."""

    def cast_value(text: Column, stored_type: str) -> Column:
        return (
            parse_integer(text)
            if stored_type == "bigint"
            else text.try_cast(stored_type)
        )

    return {
        field.column: cast_value(F.col("extra")[name], field.stored_type)
        for name, field in fields.items()
    }


def unpivot_extra_fields(df: DataFrame, fields: Fields, *id_cols: str) -> DataFrame:
    """Unpivot to one row per non-null extra value: ``id_cols``, field name and type, and a value column per type."""

    def build_entry(name: str, field: Field) -> Column:
        values = (
            (
                F.col(field.column)
                if kind == field.stored_type
                else F.lit(None).cast(kind)
            ).alias(f"{kind}_value")
            for kind in STORED_TYPES
        )
        entry = F.struct(
            F.lit(name).alias("field_name"),
            F.lit(field.stored_type).alias("stored_type"),
            *values,
        )
        return F.when(F.col(field.column).isNotNull(), entry)

    value_types = {
        f"{kind}_value": data_type for kind, data_type in STORED_TYPES.items()
    }
    null_entry = F.lit(None).cast(
        struct_of(field_name=TEXT, stored_type=TEXT, **value_types)
    )
    entries = F.array(
        null_entry, *(build_entry(name, field) for name, field in fields.items())
    )
    return df.select(*id_cols, F.inline(F.array_compact(entries)))
