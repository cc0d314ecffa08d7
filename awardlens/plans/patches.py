"""Apply rule files incrementally, with an audit trail and without rewriting the contracts table.

The uncorrected rows are stored once. For each rule file, a single scan finds the rows whose
outcome the file changes. Those rows are masked, and their corrected versions are appended.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from awardlens.operators.corrections import (
    Corrections,
    diff_rule_outcomes,
    load_corrections,
)
from awardlens.parallel import run_concurrently
from awardlens.schema import LONG, RULE_FILES, struct_of
from awardlens.sources.bookmarks import Bookmark
from awardlens.sources.catalog import Catalog
from awardlens.sources.scratch import scope, stash
from awardlens.sources.versioned import VersionedTable

_ROW_ID_SCHEMA = struct_of(_row_no=LONG)


def apply_outcome_changes(
    table: VersionedTable, outcomes: DataFrame, partitions: list[int] | None = None
) -> None:
    """Apply materialized :func:`diff_rule_outcomes` output to a table whose internal columns form the row ID."""
    id_columns = table.internal.names
    stale_ids = outcomes.filter(F.col("before").isNotNull()).select(
        *(f"before.{name}" for name in id_columns)
    )
    table.edit(
        table.find(stale_ids, id_columns, partitions),
        outcomes.filter(F.col("after").isNotNull()).select("after.*"),
    )


class CorrectedTable:
    """A folder holding contracts partitioned by grant year, the applied rule files and their audit trail.

    After a rule that affects a large share of the rows, call ``contracts.fold_large_masks()`` to
    avoid a shuffle on read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._catalog = catalog = Catalog(spark, root)
        if not catalog.get("schema"):
            raise FileNotFoundError(f"No contracts are stored in {root}")
        schema = StructType.fromJson(catalog.get("schema"))
        row_type = struct_of(schema, _ROW_ID_SCHEMA)
        self.contracts = VersionedTable(
            catalog, "contracts", schema, internal=_ROW_ID_SCHEMA
        )
        self._rule_files = VersionedTable(catalog, "rule_files", RULE_FILES, "file_no")
        self._trail = VersionedTable(
            catalog,
            "trail",
            struct_of(file_no=LONG, before=row_type, after=row_type),
            "file_no",
        )

    @classmethod
    def create(cls, df: DataFrame, root: str) -> "CorrectedTable":
        """Create the table from uncorrected rows. ``root`` must not already contain tables."""
        catalog = Catalog(df.sparkSession, root)
        with catalog.transaction():
            if catalog.version:
                raise FileExistsError(f"{root} holds tables already")
            contracts = VersionedTable(
                catalog, "contracts", struct_of(df.schema), internal=_ROW_ID_SCHEMA
            )
            contracts.replace(df.withColumn("_row_no", F.monotonically_increasing_id()))
            # This bookmark never advances again, so it pins the original files through any masking or compaction.
            Bookmark(contracts, "uncorrected").advance(contracts.partitions())
            catalog.put("schema", contracts.schema.jsonValue())
        return cls(df.sparkSession, root)

    def read(self) -> DataFrame:
        """Return the contracts as corrected by the applied rule files: all drops first, then all fixes."""
        return self.contracts.read()

    @scope()
    def apply(self, rule_files: DataFrame) -> list[int]:
        """Apply new and modified rule files in order, and return their file numbers.

        Each file is committed as its own version. A file with a rule that is invalid for the table
        raises a ``ValueError`` before any part of that file is stored.
        """
        rule_files = stash(rule_files.select(*RULE_FILES.names))
        digests = dict(rule_files.select("file_no", F.sha2("body", 256)).collect())
        applied_digests = self._catalog.get("in_effect", {})
        pending = sorted(
            file_no
            for file_no, digest in digests.items()
            if applied_digests.get(str(file_no)) != digest
        )
        rules = (
            load_corrections(self._rule_files.read(), self.contracts.schema)
            if pending and applied_digests
            else None
        )
        for file_no in pending:
            with self._catalog.transaction():
                rules = self._apply_file(
                    rule_files.filter(F.col("file_no") == file_no), file_no, rules
                )
                self._catalog.put(
                    "in_effect",
                    self._catalog.get("in_effect", {})
                    | {str(file_no): digests[file_no]},
                )
        return pending

    def _apply_file(
        self, rule_file: DataFrame, file_no: int, old_rules: Corrections | None
    ) -> Corrections:
        other_files = self._rule_files.read().filter(F.col("file_no") != file_no)
        new_rules = load_corrections(
            other_files.unionByName(rule_file), self.contracts.schema
        )
        uncorrected = self.contracts.read_state(
            Bookmark(self.contracts, "uncorrected").seen(), internal=True
        )
        outcomes = diff_rule_outcomes(uncorrected, old_rules, new_rules).withColumn(
            "file_no", F.lit(file_no)
        )
        stored_outcomes, _ = run_concurrently(
            self._catalog.spark,
            lambda: self._trail.append(outcomes),
            lambda: self._rule_files.replace(rule_file),
        )
        if stored_outcomes.inputFiles():
            apply_outcome_changes(self.contracts, stored_outcomes)
        return new_rules

    def trail(self) -> DataFrame:
        """Return one audit record per rule file and row that it ``dropped``, ``fixed`` or, after an edit, ``restored``.

        Each record has the row's new values (its last values if it was dropped), the sorted
        ``changed_columns`` and ``amount_before``.
        """
        before, after = F.col("before"), F.col("after")

        def name_if_changed(name: str) -> Column:
            return F.when(
                before.isNotNull()
                & after.isNotNull()
                & ~before[name].eqNullSafe(after[name]),
                name.lower(),
            )

        atomic_columns = [
            field.name
            for field in self.contracts.schema
            if isinstance(field.dataType, AtomicType)
        ]
        return self._trail.read().select(
            "file_no",
            F.when(after.isNull(), "dropped")
            .when(before.isNull(), "restored")
            .otherwise("fixed")
            .alias("action"),
            F.array_compact(
                F.array(*map(name_if_changed, sorted(atomic_columns, key=str.lower)))
            ).alias("changed_columns"),
            before["amounttopay"].alias("amount_before"),
            *(
                F.coalesce(after, before)[name].alias(name)
                for name in self.contracts.schema.names
            ),
        )
