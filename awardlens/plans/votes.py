"""Full and incremental writes of the merged table and its spelling frequencies.

``store.votes`` holds a count per year, column and spelling. Updates append signed deltas, which
retract the counts of replaced rows. Both merge functions return metrics for the keys they counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.functions.numbers import count_sum
from awardlens.operators import spellings
from awardlens.operators.recount import (
    NAME_KEY,
    recompute_canonical_spellings,
    compute_frequency_deltas,
)
from awardlens.parallel import run_concurrently
from awardlens.plans.store import ROW_ID, Store
from awardlens.schema import NAME_COLUMNS, YEAR, key_column, quoted
from awardlens.skew.joins import Lookup, join_selective, estimate_row_bytes
from awardlens.sources.scratch import stash, materialize_with_metrics
from awardlens.sources.versioned import Changes

MergeMetrics = dict[str, dict[str, int]]


def merge_full(
    store: Store, df: DataFrame, count_source_df: DataFrame, years: Sequence[int]
) -> MergeMetrics:
    """Overwrite ``years`` with the keyed ``df``. ``count_source_df`` holds the same rows from a cheaper plan."""
    with store.transaction():
        store.votes.replace(spellings.count_spellings(count_source_df), years)
        canonical_df = spellings.select_canonical(
            store.votes.read(years), ["column_name", YEAR], with_losers=True
        )
        resolution = spellings.build_spelling_resolution(canonical_df)
        df = df.select(*map(quoted, store.merged.schema.names), *ROW_ID.names)
        if resolution.too_large:
            store.merged.replace_in_two_steps(
                resolution.begin(df),
                F.col(spellings.MAYBE_NONCANONICAL_COLUMN),
                resolution.finish,
                years,
            )
        else:
            store.merged.replace(resolution.apply(df), years)
    return resolution.figures


def merge_incremental(
    store: Store, changes: Changes, years: Sequence[int]
) -> MergeMetrics:
    """Apply the removed and added keyed rows to ``years``, recounting only the affected keys.

    Only added rows and rows whose canonical spelling changed are written; removed rows only need
    a position lookup. Keys whose frequencies changed are written to ``store.vote_changes``.
    """
    spark, merged_table = store.spark, store.merged
    columns = [*merged_table.schema.names, *ROW_ID.names]
    recount_columns = [
        *ROW_ID.names,
        YEAR,
        *NAME_COLUMNS,
        *map(key_column, NAME_COLUMNS),
    ]
    removed_df, added_df = run_concurrently(
        spark,
        lambda: stash(changes.removed.select(*recount_columns)),
        lambda: stash(changes.added.select(*columns)),
    )
    deltas_df = stash(compute_frequency_deltas(removed_df, added_df))
    needs_respelling = F.col("respelled_rows") > 0
    with store.transaction():
        recount_df = recompute_canonical_spellings(store.votes.read(years), deltas_df)
        recount_df, respelling_metrics = materialize_with_metrics(
            recount_df,
            columns=F.collect_set(F.when(needs_respelling, F.col("column_name"))),
            size=count_sum(
                F.when(
                    needs_respelling, estimate_row_bytes(recount_df.select(*NAME_KEY))
                )
            ),
        )
        removed_ids_df, insert_df = removed_df.select(*ROW_ID.names), added_df
        delete_df = merged_table.find(removed_ids_df, ROW_ID.names, years)
        if respelling_metrics["columns"]:
            changed_keys = Lookup(
                recount_df.filter(needs_respelling).select(*NAME_KEY),
                respelling_metrics["size"],
            )
            ids_df = _find_row_ids_by_keys(
                merged_table.read(years, internal=True),
                respelling_metrics["columns"],
                changed_keys,
            )
            respell_df = stash(
                merged_table.find(ids_df.subtract(removed_ids_df), ROW_ID.names, years)
            )
            delete_df, insert_df = delete_df.unionByName(respell_df), respell_df.select(
                *columns
            ).union(added_df)

        canonical_df = recount_df.filter(F.col("rows_after") > 0)
        canonical_df = canonical_df.withColumnsRenamed(
            {"canonical_after": "canonical", "rows_after": "total_rows"}
        )
        resolution = spellings.build_spelling_resolution(
            canonical_df, overturned=needs_respelling
        )
        run_concurrently(
            spark,
            lambda: merged_table.edit(delete_df, resolution.apply(insert_df)),
            lambda: store.votes.append(deltas_df.filter(F.col("freq") != 0)),
            lambda: store.vote_changes.replace(
                recount_df.filter("is_shifted AND norm_value <> ''")
            ),
        )
    return resolution.figures


def _find_row_ids_by_keys(
    df: DataFrame, columns: Sequence[str], keys: Lookup
) -> DataFrame:
    """Return the IDs of rows matching any of ``keys``. The scan is pruned to the required key columns."""
    key_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(key_column(name)).alias("norm_value"),
        )
        for name in columns
    )
    matched_df = join_selective(
        df.select(*ROW_ID.names, YEAR, F.inline(F.array(*key_structs))),
        keys,
        NAME_KEY,
        "left_semi",
    )
    return matched_df.select(*ROW_ID.names)
