"""Incrementally maintained outlier statistics and flags for a stored table.

A median cannot be updated from a few aggregates, so the tracker keeps an exact summary per year:
the number of eligible rows for each contractor, contract and amount. Summaries are additive, and a
deleted row is a negative count. Only contractors whose summary changed are rescored from it, and
only the changed rows of the contracts table are read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.functions.numbers import count_sum
from awardlens.operators.normalize import normalize
from awardlens.operators.outliers import (
    BY_CONTRACTOR,
    MAD_SCALE,
    DEFAULT_OUTLIER_CONFIG,
    OutlierConfig,
    format_outlier_report,
    robust_z,
)
from awardlens.operators.spellings import get_match_key
from awardlens.parallel import run_concurrently
from awardlens.schema import DOUBLE, INT, LONG, MONEY, TEXT, YEAR, struct_of
from awardlens.skew.joins import as_lookup, join_lookup, join_selective
from awardlens.sources.bookmarks import Bookmark
from awardlens.sources.files import fingerprint
from awardlens.sources.scratch import scope, stash
from awardlens.sources.versioned import (
    UNPARTITIONED,
    Changes,
    VersionedTable,
    sum_deltas,
)

_AMOUNT_SCHEMA = struct_of(contractor=TEXT, contractid=LONG, amounttopay=MONEY)
_STATS_SCHEMA = struct_of(n_obs=LONG, median_amount=DOUBLE, mad=DOUBLE)
_SCORE_SCHEMA = struct_of(_STATS_SCHEMA, robust_z=DOUBLE)
_STATUS_SCHEMA = struct_of(status=TEXT, flagged_before=LONG, flagged_after=LONG)
# Duplicates of a flagged row are exploded in batches of this size to avoid building one huge array.
_COPIES_PER_BATCH = 10_000


class OutlierTracker:
    """Track a table's outliers for one configuration, keeping state tables in the same catalog.

    With ``is_raw``, the tracker flattens contractors itself, so it can run on a raw table before cleaning.
    """

    def __init__(
        self,
        contracts: VersionedTable,
        check: OutlierConfig = DEFAULT_OUTLIER_CONFIG,
        is_raw: bool = False,
    ):
        catalog, self._is_raw = contracts.catalog, is_raw
        name = f"{contracts.name}_outliers_{fingerprint(check.floor, check.min_rows, check.threshold)[:8]}"
        self._check = check
        self._catalog = catalog
        self._bookmark = Bookmark(contracts, name)
        self.summary = VersionedTable(
            catalog,
            f"{name}/summary",
            struct_of(_AMOUNT_SCHEMA, grant_year=INT, delta=LONG),
        )
        stats_schema = struct_of(
            struct_of(contractor=TEXT), _STATS_SCHEMA, mad_scaled=DOUBLE
        )
        self.stats = VersionedTable(
            catalog, f"{name}/stats", stats_schema, UNPARTITIONED
        )
        flags_schema = struct_of(
            _AMOUNT_SCHEMA, _SCORE_SCHEMA, flagged_after=LONG, version=INT
        )
        self.flags = VersionedTable(
            catalog, f"{name}/flags", flags_schema, UNPARTITIONED
        )
        self.history = VersionedTable(
            catalog,
            f"{name}/history",
            struct_of(_AMOUNT_SCHEMA, _STATUS_SCHEMA, flags_schema),
            "version",
        )

    @scope()
    def update(self) -> DataFrame:
        """Process the table's changes and return each previously or currently flagged amount with its ``status``.

        Currently flagged amounts are ``new`` or ``kept``. The rest are ``cleared`` if a matching row still
        exists and ``gone`` otherwise. ``history`` stores these rows for the rescored contractors.
        If the table has not changed, nothing is written and all flags are ``kept``.
        """
        with self._catalog.transaction():
            version = self._catalog.version + 1
            if years := self._bookmark.changed():
                self._rescore(
                    Changes(*map(self._eligible, self._bookmark.changes(years))),
                    version,
                )
                self._bookmark.advance(years)
                self.stats.fold_large_masks()
                self.flags.fold_large_masks()
        unchanged_flags = self.flags.read().filter(F.col("version") < version)
        kept_flags = unchanged_flags.withColumns(
            {"status": F.lit("kept"), "flagged_before": F.col("flagged_after")}
        )
        return self.history.read([version]).unionByName(kept_flags).drop("version")

    def outliers(self) -> DataFrame:
        """Return all flagged rows, including duplicates, as a full scoring run would report them."""
        copy_count = F.col("flagged_after")
        deviation = F.abs(F.col("amount") - F.col("median_amount"))
        flags = self._check.eligible(self.flags.read())
        batches = flags.withColumn(
            "first",
            F.explode(F.sequence(F.lit(1), copy_count, F.lit(_COPIES_PER_BATCH))),
        )
        batch_end = F.least(F.col("first") + _COPIES_PER_BATCH - 1, copy_count)
        exploded_df = batches.withColumn(
            "copy", F.explode(F.sequence("first", batch_end))
        )
        return format_outlier_report(
            exploded_df.withColumns(
                {"mad_scaled": F.col("mad") * MAD_SCALE, "abs_dev": deviation}
            )
        )

    def compact(self) -> None:
        """Compact the summary by summing the count deltas that updates have appended."""
        self.summary.rearrange(
            lambda df: sum_deltas(df, [YEAR, *_AMOUNT_SCHEMA.names], "delta")
        )

    def _eligible(self, df: DataFrame) -> DataFrame:
        eligible = self._check.eligible(df)
        return (normalize(eligible) if self._is_raw else eligible).withColumn(
            "contractor", get_match_key(df, "contractors")
        )

    def _rescore(self, changes: Changes, version: int) -> None:
        changed_keys = as_lookup(
            self.summary.append(changes.net(YEAR, *_AMOUNT_SCHEMA.names))
            .select(*BY_CONTRACTOR)
            .distinct()
        )
        if not changed_keys.size:
            return
        summary, old_stats, old_flags = (
            join_selective(
                table.read(internal=True), changed_keys, BY_CONTRACTOR, "left_semi"
            )
            for table in (self.summary, self.stats, self.flags)
        )
        # Union and group instead of joining so that null contract IDs match.
        grouped = summary.unionByName(old_flags, allowMissingColumns=True).groupBy(
            *_AMOUNT_SCHEMA.names
        )
        amounts = grouped.agg(
            count_sum("delta").alias("weight"),
            count_sum("flagged_after").alias("flagged_before"),
        )
        amounts = stash(
            self._check.eligible(amounts.filter("weight > 0 OR flagged_before > 0"))
        )
        stats = as_lookup(self._check.weighted_stats(amounts.filter("weight > 0")))
        scored = self._with_status(join_lookup(amounts, stats, BY_CONTRACTOR, "left"))
        scored = self.history.append(scored.withColumn("version", F.lit(version)))
        run_concurrently(
            self._catalog.spark,
            lambda: self.stats.edit(old_stats, stats.table),
            lambda: self.flags.edit(old_flags, scored.filter("flagged_after > 0")),
        )

    def _with_status(self, amounts: DataFrame) -> DataFrame:
        score_inputs = F.col("amount"), F.col("median_amount"), F.col("mad")
        exists = F.col("weight") > 0
        was_flagged = F.col("flagged_before") > 0
        is_flagged = exists & self._check.is_outlier(*score_inputs)
        status = (
            F.when(~was_flagged, "new")
            .when(is_flagged, "kept")
            .when(exists, "cleared")
            .otherwise("gone")
        )
        return amounts.filter(was_flagged | is_flagged).withColumns(
            {
                "status": status,
                "flagged_after": F.when(is_flagged, F.col("weight")).otherwise(0),
                "robust_z": F.when(is_flagged, robust_z(*score_inputs)),
            }
        )
