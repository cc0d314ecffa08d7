"""Schema evolution for stored tables: add a typed column per extra field and widen its type as needed."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from awardlens.operators import further
from awardlens.operators.further import MAX_FIELDS, Field, Fields
from awardlens.schema import EXTRA, YEAR, missing_columns, struct_of
from awardlens.sources.catalog import Catalog
from awardlens.sources.versioned import VersionedTable

_NUMERIC_KINDS = ("bigint", "double")


@dataclass(frozen=True)
class EvolvingSchemaTable:
    """A table with the base schema ``usual`` plus extra :attr:`fields`, tracked in the catalog with the data files.

    The original text of numeric values is also stored, so ``2.50`` is preserved if its field widens to string.
    """

    catalog: Catalog
    name: str
    usual: StructType
    internal: StructType = field(default_factory=StructType)
    fixed_fields: Fields = field(default_factory=dict)
    max_fields: int = MAX_FIELDS

    @property
    def fields(self) -> Fields:
        """The column name and type of each extra field, keyed by its source name."""
        inferred_fields = self.catalog.get(f"fields/{self.name}", {})
        return {
            **self.fixed_fields,
            **{
                name: Field(**inferred_fields[name]) for name in sorted(inferred_fields)
            },
        }

    @property
    def table(self) -> VersionedTable:
        """The underlying table with its current schema, which is used to read all years."""
        schema = struct_of(self.usual, further.build_fields_schema(self.fields))
        return VersionedTable(
            self.catalog,
            self.name,
            schema,
            internal=struct_of(self.internal, _numbers=EXTRA),
        )

    def settled(self) -> list[str]:
        """Return the names of fields whose type cannot widen: fixed fields and string fields."""
        return [
            name
            for name, spec in self.fields.items()
            if name in self.fixed_fields or spec.kind == "string"
        ]

    def admit(self, field_types: Mapping[str, str]) -> None:
        """Evolve the schema to fit the given field types. Only widening from numeric to string rewrites data."""
        with self.catalog.transaction():
            old_fields = self.fields
            new_fields = further.register(
                old_fields, field_types, self.fixed_fields, self.max_fields
            )
            if new_fields == old_fields:
                return
            inferred_fields = {
                name: spec._asdict()
                for name, spec in new_fields.items()
                if name not in self.fixed_fields
            }
            self.catalog.put(f"fields/{self.name}", inferred_fields)
            numeric_fields = (
                name for name, spec in old_fields.items() if spec.kind in _NUMERIC_KINDS
            )
            if widened_columns := [
                new_fields[name].column
                for name in numeric_fields
                if new_fields[name].kind == "string"
            ]:
                self._restore_texts(widened_columns)

    def with_columns(self, df: DataFrame) -> DataFrame:
        """Expand registered fields from the ``extra`` map and add missing table columns, except ``internal`` ones."""
        fields = self.fields
        numeric_fields = [
            name
            for name, spec in fields.items()
            if spec.kind in _NUMERIC_KINDS and name not in self.fixed_fields
        ]
        raw_numbers = F.create_map(
            *chain(
                *(
                    (F.lit(fields[name].column), F.col("extra")[name])
                    for name in numeric_fields
                )
            )
        )
        non_null_numbers = F.map_filter(
            raw_numbers.cast(EXTRA), lambda _, text: text.isNotNull()
        )
        null_columns = {
            name: F.lit(None).cast(self.usual[name].dataType)
            for name in missing_columns(df, self.usual.names)
        }
        return df.withColumns(
            null_columns
            | further.cast_extra_fields(fields)
            | {"_numbers": non_null_numbers}
        ).drop("extra")

    def _restore_texts(self, columns: list[str]) -> None:
        table = self.table
        affected_years_df = (
            table.read()
            .filter(F.coalesce(*columns).isNotNull())
            .select(YEAR)
            .distinct()
        )
        df = table.read(
            [year for (year,) in affected_years_df.collect()], internal=True
        )
        table.replace(
            df.withColumns({column: F.col("_numbers")[column] for column in columns})
        )
