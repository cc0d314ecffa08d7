"""Archival of pages from fetches that are fully superseded by later fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.operators.fetches import get_fetch_status, add_page_counts
from awardlens.operators.pages import (
    PAGE_KEY,
    deduplicate_pages,
    build_fetch_lookup,
    extract_page_records,
    get_pages_for_fetches,
)
from awardlens.operators.refresh import compute_fetch_retention
from awardlens.schema import FETCH_PAGES, INT, LONG, struct_of
from awardlens.skew.joins import as_lookup, join_lookup
from awardlens.sources.partitioned import PartitionedTable, write_table
from awardlens.sources.scratch import scope, stash

_PARTITIONED_PAGES_SCHEMA = struct_of(FETCH_PAGES, announced=LONG, items=INT, shelf=INT)
_ACTIVE_PARTITION = 0


class PartitionedPageStore:
    """Deduplicated store of landed pages, partitioned by ``shelf``.

    Partition 0 holds the active pages that a refresh reads; every other partition holds the pages
    archived by one run. Pages move between partitions in a single recoverable rewrite, so an
    interrupted run neither loses nor duplicates them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._pages = PartitionedTable(
            spark, f"{root}/pages", _PARTITIONED_PAGES_SCHEMA, "shelf"
        )
        self._status_path = f"{root}/fetches"

    def add(self, pages_df: DataFrame) -> None:
        """Append pages to the active partition, skipping those already stored in any partition."""
        new_pages_df = deduplicate_pages(pages_df).join(
            self._all(), list(PAGE_KEY), "left_anti"
        )
        self._pages.append(
            add_page_counts(new_pages_df).withColumn("shelf", F.lit(_ACTIVE_PARTITION))
        )

    def current(self) -> DataFrame:
        """Return the active pages, which a refresh still needs."""
        return self._all().filter(F.col("shelf") == _ACTIVE_PARTITION).drop("shelf")

    def archived(self) -> DataFrame:
        """Return the pages of retired fetches."""
        return self._all().filter(F.col("shelf") != _ACTIVE_PARTITION).drop("shelf")

    @scope()
    def retire(self, runs: DataFrame) -> DataFrame:
        """Archive pages of fetches that are no longer authoritative for any row or day. Return all fetch statuses.

        A retired fetch is reactivated if a late-arriving page makes it authoritative for a row.
        """
        pages_df = self._all()
        status_df = stash(get_fetch_status(runs, pages_df))
        records_df = extract_page_records(
            get_pages_for_fetches(
                self.current(), build_fetch_lookup(status_df.filter("usable"))
            )
        )
        retention_df = write_table(
            compute_fetch_retention(status_df, records_df), self._status_path
        )

        retired_lookup = as_lookup(
            retention_df.filter(F.col("status") == "retired").select(
                "fetch_id", "status"
            )
        )
        archive_partition = max(self._pages.partitions(), default=_ACTIVE_PARTITION) + 1
        target = F.when(F.col("status").isNull(), _ACTIVE_PARTITION).when(
            F.col("shelf") == _ACTIVE_PARTITION, archive_partition
        )
        assigned_df = join_lookup(
            pages_df, retired_lookup, ["fetch_id"], "left"
        ).withColumn("target", F.coalesce(target, "shelf"))
        moves = (
            assigned_df.filter(F.col("shelf") != F.col("target"))
            .select("shelf", "target")
            .distinct()
            .collect()
        )
        if affected_partitions := sorted(
            {partition for move in moves for partition in move}
        ):
            rewrite_df = assigned_df.filter(
                F.col("shelf").isin(affected_partitions)
            ).withColumn("shelf", F.col("target"))
            self._pages.rewrite(rewrite_df, affected_partitions)
        return retention_df

    def _all(self) -> DataFrame:
        self._pages.finish_rewrite()
        return self._pages.read()
