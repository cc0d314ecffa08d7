"""Match keys and name canonicalization: all rows that share a key get its most frequent spelling.

``scope`` lists the columns to group spelling counts by: the grant year by default, or empty for all years.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from awardlens.functions.binding import any_of
from awardlens.functions.keys import first_run_key, match_key
from awardlens.functions.numbers import weighted_mode, count_sum
from awardlens.schema import (
    NAME_COLUMNS,
    YEAR,
    key_column,
    missing_columns,
    quoted,
    require_columns,
)
from awardlens.skew.joins import (
    Lookup,
    as_lookup,
    join_lookup,
    estimate_row_bytes,
    with_bitmap_match_flag,
)
from awardlens.sources.scratch import observe_metrics, stash, materialize_with_metrics

log = logging.getLogger(__name__)

# False if a row definitely has no non-canonical spelling in the columns whose lookups cannot be broadcast.
MAYBE_NONCANONICAL_COLUMN = "_may_lose"

_KEY_MODES = {"all": match_key, "first": first_run_key}
# A key with at most this many rows cannot skew a join.
_COMMON_ROWS = 100
# A key's spellings are hashed into this many buckets, which bounds the size of the list stored per key.
_NUM_HASH_BUCKETS = 1 << 16


def add_match_keys(
    df: DataFrame,
    columns: Sequence[str] = NAME_COLUMNS,
    strip: Literal["all", "first"] = "all",
) -> DataFrame:
    """Add ``normalized_<column>`` for each name column. Missing columns raise a ``KeyError``.

    ``strip="first"`` removes only a name's first run of separators instead of all of them.
    """
    require_columns(df, columns)
    return df.withColumns(
        {key_column(column): _KEY_MODES[strip](column) for column in columns}
    )


def get_match_key(df: DataFrame, column: str) -> Column:
    """Return a name column's match key, using the stored key column if there is one."""
    return (
        match_key(column)
        if missing_columns(df, [key_column(column)])
        else F.col(key_column(column))
    )


def count_spellings(
    df: DataFrame, columns: Sequence[str] = NAME_COLUMNS, scope: Sequence[str] = (YEAR,)
) -> DataFrame:
    """Count rows (``freq``) by spelling (``raw_value``) and match key (``norm_value``), per column and scope.

    All columns are counted in one scan. Keys that the table does not store are derived after
    counting, once per distinct spelling.
    """
    return (
        unpivot_spellings(df, columns, scope)
        .groupBy("column_name", *scope, "norm_value", "raw_value")
        .agg(F.count("*").alias("freq"))
        .withColumn("norm_value", F.coalesce("norm_value", match_key("raw_value")))
    )


def unpivot_spellings(
    df: DataFrame, columns: Sequence[str] = NAME_COLUMNS, scope: Sequence[str] = (YEAR,)
) -> DataFrame:
    """Unpivot the name columns into rows of scope, ``column_name``, ``raw_value`` and stored ``norm_value``."""

    def build_spelling_struct(column: str) -> Column:
        stored_key = (
            F.lit(None)
            if missing_columns(df, [key_column(column)])
            else F.col(key_column(column))
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).alias("raw_value"),
            stored_key.cast("string").alias("norm_value"),
        )

    return df.select(*scope, F.inline(F.array(*map(build_spelling_struct, columns))))


def select_canonical(
    counts: DataFrame, group_keys: Sequence[str], with_losers: bool = False
) -> DataFrame:
    """Select each key's most frequent spelling as ``canonical``, breaking ties by the smallest value.

    ``with_losers`` adds the hashes of the non-canonical spellings (see :func:`losers`).
    """
    canonical = weighted_mode("raw_value", "freq")
    return counts.groupBy(*group_keys, "norm_value").agg(
        canonical.alias("canonical"),
        F.max("freq").alias("freq"),
        F.sum("freq").alias("total_rows"),
        F.count("*").alias("variants"),
        *([losers(canonical)] if with_losers else []),
    )


def losers(canonical: Column) -> Column:
    """Build an aggregate that collects the hashes of a key's non-canonical spellings.

    If any hashes collide, the canonical hash is kept too, since another spelling may share it.
    """
    hashes = F.collect_set(_mark("raw_value"))
    return (
        F.when(F.size(hashes) == F.count("*"), F.array_remove(hashes, _mark(canonical)))
        .otherwise(hashes)
        .alias("losers")
    )


def _mark(spelling: Column | str) -> Column:
    return F.pmod(F.hash(spelling), F.lit(_NUM_HASH_BUCKETS))


def build_canonical_lookup(
    df: DataFrame, columns: Sequence[str] = NAME_COLUMNS, scope: Sequence[str] = (YEAR,)
) -> DataFrame:
    """Build the lookup table from each non-empty key to its canonical spelling."""
    return select_canonical(
        count_spellings(df, columns, scope), ["column_name", *scope]
    ).filter(_has_nonempty_key())


def _has_nonempty_key() -> Column:
    return F.col("norm_value") != ""


def _build_merge_aggregates(condition: Column) -> list[Column]:
    """Build the merge statistics aggregates over the canonical rows that satisfy ``condition``."""
    return [
        F.count_if(condition).alias("name_keys"),
        F.count_if(condition & (F.col("variants") > 1)).alias("contested_keys"),
        count_sum(F.when(condition, F.col("total_rows") - F.col("freq"))).alias(
            "rows_updated"
        ),
    ]


def compute_merge_stats(
    df: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Count rows, keys, keys with conflicting spellings and rows a merge would update, per year and column."""
    canonical_df = select_canonical(count_spellings(df, columns), ["column_name", YEAR])
    return canonical_df.groupBy(YEAR, "column_name").agg(
        F.sum("total_rows").alias("total_rows"),
        *_build_merge_aggregates(_has_nonempty_key()),
    )


@dataclass(frozen=True)
class SpellingResolution:
    """Canonical lookups for keys with conflicting spellings, and merge statistics, per name column."""

    scope: Sequence[str]
    winners: dict[str, Lookup]
    losers: dict[str, DataFrame]
    shares: dict[str, DataFrame]
    figures: dict[str, dict[str, int]]

    @property
    def too_large(self) -> list[str]:
        """Columns whose lookups are too large to broadcast. If any, :meth:`apply` scans its input several times."""
        return [column for column, lookup in self.winners.items() if not lookup.fits]

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply canonical spellings to the rows this resolution was built from, adding any missing key columns.

        However many lookups are too large to broadcast, a row is shuffled at most once, and only
        if a bitmap filter indicates that it may have a non-canonical spelling in one of those columns.
        """
        keyed_df = merged_df = self._keyed(df)
        if self.too_large:
            flagged_df = self._flagged(keyed_df)
            maybe_noncanonical = F.col(MAYBE_NONCANONICAL_COLUMN)
            unchanged_df, candidate_df = (
                flagged_df.filter(condition).drop(MAYBE_NONCANONICAL_COLUMN)
                for condition in (~maybe_noncanonical, maybe_noncanonical)
            )
            merged_df = unchanged_df.unionByName(self.finish(candidate_df))
        return self._apply_small(merged_df).select(*map(quoted, keyed_df.columns))

    def begin(self, df: DataFrame) -> DataFrame:
        """Run the steps of :meth:`apply` that take a single pass.

        Rows flagged in :data:`MAYBE_NONCANONICAL_COLUMN` still need :meth:`finish`.
        """
        return self._apply_small(self._flagged(self._keyed(df)))

    def finish(self, candidate_df: DataFrame) -> DataFrame:
        """Apply canonical spellings to the :attr:`too_large` columns. The input must already have match keys."""
        large_columns = self.too_large
        joined_df = (
            self._join_together(candidate_df, large_columns)
            if len(large_columns) > 1
            else reduce(self._join, large_columns, candidate_df)
        )
        return _apply_canonical_spellings(joined_df, large_columns)

    def _apply_small(self, df: DataFrame) -> DataFrame:
        broadcast_columns = [
            column for column, lookup in self.winners.items() if lookup.fits
        ]
        return _apply_canonical_spellings(
            reduce(self._join, broadcast_columns, df), broadcast_columns
        )

    def _flagged(self, df: DataFrame) -> DataFrame:
        flags = {
            column: f"{MAYBE_NONCANONICAL_COLUMN}_{column}" for column in self.too_large
        }
        for column, flag in flags.items():
            join_keys = [*self.scope, key_column(column), "_mark"]
            df = with_bitmap_match_flag(
                df.withColumn("_mark", _mark(column)),
                self.losers[column],
                join_keys,
                flag,
            )
        return df.withColumn(
            MAYBE_NONCANONICAL_COLUMN, any_of(list(map(F.col, flags.values())))
        ).drop("_mark", *flags.values())

    def _join(self, df: DataFrame, column: str) -> DataFrame:
        join_keys = [*self.scope, key_column(column)]
        return join_lookup(
            df, self.winners[column], join_keys, "left", shares=self.shares[column]
        )

    def _join_together(self, df: DataFrame, columns: list[str]) -> DataFrame:
        """Look up canonical spellings for each distinct key combination, then join them back to the input."""
        join_keys = [*self.scope, *map(key_column, columns)]
        key_counts = df.groupBy(*join_keys).agg(F.count("*").alias("_rows"))
        combinations = reduce(self._join, columns, key_counts)
        materialized_df, metrics = materialize_with_metrics(
            combinations,
            rows=F.sum("_rows"),
            size=count_sum(estimate_row_bytes(combinations)),
        )
        key_shares = materialized_df.filter(F.col("_rows") > _COMMON_ROWS).withColumn(
            "share", F.col("_rows") / metrics["rows"]
        )
        return join_lookup(
            df,
            Lookup(materialized_df.drop("_rows"), metrics["size"]),
            join_keys,
            "left",
            shares=key_shares,
        )

    def _keyed(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {key_column(name): get_match_key(df, name) for name in self.winners}
        )


def _canonical_column_name(column: str) -> str:
    return f"_canonical_{column}"


def _apply_canonical_spellings(
    joined_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    replacements = {
        column: F.coalesce(_canonical_column_name(column), column) for column in columns
    }
    return joined_df.withColumns(replacements).drop(
        *map(_canonical_column_name, columns)
    )


def resolve_spellings(
    df: DataFrame, columns: Sequence[str] = NAME_COLUMNS, scope: Sequence[str] = (YEAR,)
) -> SpellingResolution:
    """Resolve each key's canonical spelling by row frequency. Missing name columns are skipped with a warning."""
    missing = missing_columns(df, columns)
    for column in missing:
        log.warning("Column %s is missing; its spellings are not merged", column)
    columns = [column for column in columns if column not in missing]
    if not columns:
        return SpellingResolution(scope, {}, {}, {}, {})
    canonical_df = select_canonical(
        count_spellings(df, columns, scope), ["column_name", *scope], with_losers=True
    )
    return build_spelling_resolution(canonical_df, columns, scope)


def build_spelling_resolution(
    canonical_df: DataFrame,
    columns: Sequence[str] = NAME_COLUMNS,
    scope: Sequence[str] = (YEAR,),
    overturned: Column | bool = False,
) -> SpellingResolution:
    """Build a resolution from the output of :func:`select_canonical`, which must include :func:`losers`.

    To make the lookups more likely to fit in a broadcast, they hold only keys with conflicting spellings
    and keys whose rows still have a superseded canonical spelling (``overturned``).
    """
    needs_update = _has_nonempty_key() & ((F.col("variants") > 1) | overturned)
    lookup_columns = [*scope, "norm_value", "canonical"]
    row_bytes = estimate_row_bytes(canonical_df.select(*lookup_columns))

    def build_metrics(column: str) -> Column:
        matches_column = F.col("column_name") == column
        return F.struct(
            *_build_merge_aggregates(matches_column & _has_nonempty_key()),
            count_sum(F.when(matches_column & needs_update, row_bytes)).alias("size"),
            count_sum(F.when(matches_column, F.col("total_rows"))).alias("rows"),
        )

    canonical_df, observation = observe_metrics(
        canonical_df, **{column: build_metrics(column) for column in columns}
    )
    is_frequent_key = F.col("total_rows") > _COMMON_ROWS
    materialized_df = stash(
        canonical_df.filter(needs_update | is_frequent_key).drop("freq")
    )

    lookups = {}
    noncanonical_hashes = {}
    key_shares = {}
    metrics = {column: row.asDict() for column, row in observation.get.items()}
    for column in columns:
        column_df = materialized_df.filter(F.col("column_name") == column)
        join_keys = [*scope, key_column(column)]
        lookup_df = (
            column_df.filter(needs_update)
            .select(*lookup_columns)
            .toDF(*join_keys, _canonical_column_name(column))
        )
        lookups[column] = Lookup(lookup_df, metrics[column].pop("size"))
        noncanonical_hashes[column] = (
            column_df.filter(needs_update)
            .select(*scope, "norm_value", F.explode("losers"))
            .toDF(*join_keys, "_mark")
        )
        share = F.col("total_rows") / max(metrics[column].pop("rows"), 1)
        key_shares[column] = (
            column_df.filter(is_frequent_key)
            .select(*scope, "norm_value", share)
            .toDF(*join_keys, "share")
        )
    return SpellingResolution(scope, lookups, noncanonical_hashes, key_shares, metrics)


def merge_spellings(
    df: DataFrame, columns: Sequence[str] = NAME_COLUMNS, scope: Sequence[str] = (YEAR,)
) -> DataFrame:
    """Replace each name with the most frequent spelling of its key. Names with an empty key are unchanged."""
    return resolve_spellings(df, columns, scope).apply(df)


def find_top_conflicts(
    df: DataFrame,
    columns: Sequence[str] = NAME_COLUMNS,
    max_keys: int = 5,
    max_spellings: int = 5,
) -> DataFrame:
    """Return the most frequent keys with conflicting spellings and their top spellings, per year and column.

    Each task applies the per-group top-N limit locally before the shuffle.
    """
    group_keys = [YEAR, "column_name"]
    counts = stash(count_spellings(df, columns)).filter(_has_nonempty_key())
    top_conflicts = (
        counts.groupBy(*group_keys, "norm_value")
        .agg(F.sum("freq").alias("total_rows"), F.count("*").alias("variants"))
        .filter(F.col("variants") > 1)
        .withColumn(
            "group_rank", _place(group_keys, F.desc("total_rows"), F.asc("norm_value"))
        )
        .filter(F.col("group_rank") <= max_keys)
    )
    ranked_df = counts.withColumn(
        "form_rank",
        _place([*group_keys, "norm_value"], F.desc("freq"), F.asc("raw_value")),
    )
    return (
        ranked_df.filter(F.col("form_rank") <= max_spellings)
        .join(top_conflicts, [*group_keys, "norm_value"])
        .select(
            *group_keys,
            *(
                "group_rank",
                "form_rank",
                "norm_value",
                "raw_value",
                "freq",
                "total_rows",
                "variants",
            ),
            (F.col("form_rank") == 1).alias("is_canonical"),
            (
                (F.col("form_rank") == max_spellings)
                & (F.col("variants") > max_spellings)
            ).alias("is_truncated"),
        )
        .orderBy(*group_keys, "group_rank", "form_rank")
    )


def _place(partition_by: Sequence[str], *order_by: Column) -> Column:
    return F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))


def compare_key_modes(
    df: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Return each distinct name with both match keys and the number of distinct first-run keys for its full key."""
    names = stash(
        df.unpivot([], list(columns), "column_name", "raw_value")
        .filter(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "full_key": match_key("raw_value"),
                "first_run_key": first_run_key("raw_value"),
            }
        )
    )
    join_keys = ["column_name", "full_key"]
    split_counts = names.groupBy(*join_keys).agg(
        F.count_distinct("first_run_key").alias("split_into")
    )
    return join_lookup(names, as_lookup(split_counts), join_keys).select(
        *names.columns, "split_into"
    )
