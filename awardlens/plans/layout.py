"""Table clustering and compaction to enable data skipping in searches and refreshes.

Rows are clustered by award day, so Parquet min/max statistics prune all but a few row groups for
any date range. Per-row-group Bloom filters do the same for columns queried with equality
predicates, regardless of sort order.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.operators.recount import NAME_KEY
from awardlens.plans.store import Store
from awardlens.schema import YEAR
from awardlens.sources.partitioned import compacted
from awardlens.sources.versioned import Options, sum_deltas

BLOOM_COLUMNS = ("contractid", "contractnumber", "contractors", "pconumber")
# The columns that new rules most often use to look up rows in the merged table.
RULE_COLUMNS = ("contractid", "contractnumber", "normalized_contractors")
# Fits about 700,000 contracts, for which a default 1 MB Bloom filter has a 1% false positive rate.
ROW_GROUP_BYTES = 32 * 1024 * 1024


def by_day(rows: DataFrame, day: str) -> DataFrame:
    """Range-partition and sort rows by year, day and agency, splitting skewed keys across tasks."""
    sort_columns = [YEAR, day, "entityid"]
    # Both tiebreakers are stable for a given row across task retries.
    tiebreaker = (
        F.col("_row_no") if "_row_no" in rows.columns else F.spark_partition_id()
    )
    repartitioned_df = rows.withColumn("_tiebreak", tiebreaker).repartitionByRange(
        *sort_columns, "_tiebreak"
    )
    return repartitioned_df.sortWithinPartitions(*sort_columns).drop("_tiebreak")


def build_data_skipping_options(
    row_group_bytes: int = ROW_GROUP_BYTES, bloom_columns: Sequence[str] = BLOOM_COLUMNS
) -> Options:
    """Build Parquet write options for small row groups with adaptively sized Bloom filters."""
    bloom_options = {
        f"parquet.bloom.filter.enabled#{column}": "true" for column in bloom_columns
    }
    return bloom_options | {
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.block.size": str(row_group_bytes),
    }


def compact(
    store: Store,
    years: Sequence[int] | None = None,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> None:
    """Compact and cluster the given years (all by default), removing deletion masks and small files from daily runs.

    The data is unchanged, so downstream tables do not become stale.
    """
    no_bloom_options = build_data_skipping_options(row_group_bytes, ())
    store.raw.rearrange(partial(by_day, day="_day"), years, no_bloom_options)
    store.normalized.rearrange(
        partial(by_day, day="dateofgrant"), years, no_bloom_options
    )
    store.merged.rearrange(
        partial(by_day, day="dateofgrant"),
        years,
        build_data_skipping_options(row_group_bytes, RULE_COLUMNS),
    )
    store.fixed.rearrange(
        partial(by_day, day="grant_date"),
        years,
        build_data_skipping_options(row_group_bytes),
    )
    store.votes.rearrange(
        lambda votes_df: compacted(
            sum_deltas(votes_df, [*NAME_KEY, "raw_value"], "freq"), YEAR
        ),
        years,
    )
    store.applied_pages.rearrange(lambda pages_df: compacted(pages_df, YEAR), years)
    for ledger in (store.landed_files, store.landed_pages, store.audited_pages):
        ledger.rearrange(compacted)
