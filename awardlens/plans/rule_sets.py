"""Manage the correction rules of a store's fixed table, and apply rule changes without rewriting it.

The store retains every rule set that has been applied to a year. When the rules change, the old
and new sets are evaluated side by side, and only rows with different outcomes are written.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.operators.corrections import (
    Corrections,
    diff_rule_outcomes,
    load_corrections,
    restore_corrections,
)
from awardlens.plans.patches import apply_outcome_changes
from awardlens.plans.store import ROW_ID, Store
from awardlens.schema import OPTIONAL_COLUMNS, KEYED_CONTRACTS
from awardlens.sources import files
from awardlens.sources.bookmarks import Bookmark
from awardlens.sources.rule_files import read_rule_files
from awardlens.sources.scratch import stash

# Rules resolve these names case-insensitively, and they take precedence over extra fields with the same name.
_BUILTIN_COLUMNS = {*KEYED_CONTRACTS.names, *OPTIONAL_COLUMNS.names}


@dataclass(frozen=True)
class RuleSet:
    """Rule files validated against a store's schema. ``corrections`` is ``None`` if there are no rules."""

    store: Store
    corrections: Corrections | None

    @classmethod
    def load(cls, store: Store, rules_path: str | None) -> "RuleSet":
        """Load the rule files. A rule may refer to an extra field by its source name or its column name."""
        if not rules_path:
            return cls(store, None)
        aliases = {
            name: field.column
            for name, field in store.intake.fields.items()
            if name.lower() not in _BUILTIN_COLUMNS
        }
        corrections = load_corrections(
            read_rule_files(store.spark, rules_path), store.merged.schema, aliases
        )
        return cls(store, None if corrections.digest is None else corrections)

    @property
    def settings(self) -> dict:
        """The settings that determine a row's outcome: the rules' digest and their column types."""
        if not self.corrections:
            return {"digest": None, "types": {}}
        types = {
            name: data_type.simpleString()
            for name, data_type in self.corrections.columns.items()
        }
        return {"digest": self.corrections.digest, "types": types}

    def apply(self, merged_df: DataFrame) -> DataFrame:
        """Apply the corrections to merged rows and add the fixed table's ``grant_date`` column."""
        fixed_df = self.corrections.apply(merged_df) if self.corrections else merged_df
        return fixed_df.withColumn("grant_date", F.col("dateofgrant").cast("date"))

    def keep(self) -> None:
        """Save the rules to the store unless they are already saved."""
        catalog = self.store.catalog
        if self.corrections and not catalog.get(
            key := f"rules/{self.corrections.digest}"
        ):
            folder = files.ManagedFolder(
                catalog.spark, f"{catalog.root}/_rules", "set"
            ).path
            self.corrections.rules.table.write.parquet(folder)
            catalog.put(key, folder.removeprefix(f"{catalog.root}/"))

    def take_over(self, bookmark: Bookmark, years: Sequence[int]) -> list[int]:
        """Patch those ``years`` of the fixed table that were built with other rules, and return them.

        Skips years that need a full rewrite anyway, and years whose rule columns have since changed type.
        """
        merged_table = bookmark.source
        settings_by_year = bookmark.settings()
        patched_years = []
        types = {
            field.name: field.dataType.simpleString() for field in merged_table.schema
        }
        for year in years:
            old_settings = settings_by_year.get(year, self.settings)
            if (
                year in patched_years
                or old_settings == self.settings
                or not old_settings["types"].items() <= types.items()
            ):
                continue
            matching_years = [
                y for y in years if settings_by_year.get(y) == old_settings
            ]
            if matching_years := sorted(
                set(matching_years)
                - set(bookmark.due(matching_years, old_settings).anew)
            ):
                snapshot = {
                    y: partition
                    for y, partition in bookmark.seen().items()
                    if y in matching_years
                }
                self._patch(
                    merged_table.read_state(snapshot, internal=True),
                    self._stored(old_settings["digest"]),
                    matching_years,
                )
                bookmark.settle(matching_years, self.settings)
                patched_years += matching_years
        return patched_years

    def _stored(self, digest: int | None) -> Corrections | None:
        if digest is None:
            return None
        catalog = self.store.catalog
        rules = catalog.spark.read.parquet(
            f"{catalog.root}/{catalog.get(f'rules/{digest}')}"
        )
        return restore_corrections(rules, self.store.merged.schema)

    def _patch(
        self, merged_df: DataFrame, old_rules: Corrections | None, years: list[int]
    ) -> None:
        df = merged_df.select(*self.store.merged.schema.names, *ROW_ID.names)
        after = F.col("after").withField(
            "grant_date", F.col("after.dateofgrant").cast("date")
        )
        outcomes = stash(diff_rule_outcomes(df, old_rules, self.corrections))
        apply_outcome_changes(
            self.store.fixed, outcomes.withColumn("after", after), years
        )
