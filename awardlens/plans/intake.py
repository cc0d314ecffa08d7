"""Incremental page sources that let a refresh avoid reprocessing pages.

When a page is first seen, its two record counts are saved in the store and used to determine which
fetches are complete. The page body is read at most once more, when its fetch is applied.
"""

import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.functions.numbers import count_sum
from awardlens.operators.fetches import add_page_counts
from awardlens.operators.pages import PAGE_KEY
from awardlens.parallel import run_concurrently
from awardlens.plans.store import Store
from awardlens.skew.joins import (
    Lookup,
    join_lookup,
    estimate_row_bytes,
    bitmap_prefilter,
)
from awardlens.sources.landing import list_landed_files, read_pages
from awardlens.sources.scratch import stash, materialize_with_metrics


@dataclass(frozen=True)
class LandingFolder:
    """A page source backed by JSON files. The store keeps a ledger of ingested files and a page-to-file index.

    As in any scan, only the paths of the files to read are collected to the driver. A file that has
    grown since it was ingested is treated as new.
    """

    store: Store
    folder: str

    def audit(self) -> DataFrame:
        """Ingest new files and return the record counts of all pages landed so far."""
        store = self.store
        files_df = list_landed_files(store.spark, self.folder)
        new_files_df = stash(
            files_df.join(store.landed_files.read(), ["file", "size"], "left_anti")
        )
        if paths := _to_escaped_paths(new_files_df):
            version = F.lit(store.catalog.version + 1)
            pages_df = read_pages(store.spark, paths).withColumn(
                "file", F.col("_metadata.file_path")
            )
            run_concurrently(
                store.spark,
                lambda: store.landed_pages.append(
                    add_page_counts(pages_df).withColumn("version", version)
                ),
                lambda: store.landed_files.append(
                    new_files_df.withColumn("version", version)
                ),
            )
        return store.landed_pages.read()

    def holding(self, page_keys_df: DataFrame) -> DataFrame:
        """Read all pages from only those files that contain the latest copy of a requested page."""
        copies_df = self.store.landed_pages.read().join(
            page_keys_df, list(PAGE_KEY), "left_semi"
        )
        latest_df = copies_df.groupBy(*PAGE_KEY).agg(
            F.max(F.struct("version", "file"))["file"].alias("file")
        )
        return read_pages(
            self.store.spark, _to_escaped_paths(latest_df.select("file").distinct())
        )


def _to_escaped_paths(files_df: DataFrame) -> list[str]:
    """Collect file paths for a Spark reader, URL-decoding them and escaping glob characters."""
    return [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file))
        for (file,) in files_df.select("file").collect()
    ]


@dataclass(frozen=True)
class PageTable:
    """A page source backed by a table. Only the keys of already audited pages are read, so prefer a columnar format."""

    store: Store
    pages: DataFrame

    def audit(self) -> DataFrame:
        """Compute record counts for new pages and return the counts of all pages in the table."""
        audit_table = self.store.audited_pages
        if not audit_table.partitions():
            return audit_table.append(add_page_counts(self.pages))
        landed_keys_df = stash(self.pages.select(*PAGE_KEY).distinct())
        unaudited_df = landed_keys_df.join(
            audit_table.read(), list(PAGE_KEY), "left_anti"
        )
        new_keys_df, metrics = materialize_with_metrics(
            unaudited_df,
            first=F.min("fetch_id"),
            last=F.max("fetch_id"),
            size=count_sum(estimate_row_bytes(unaudited_df)),
        )
        if metrics["size"]:
            candidates_df = self.pages.filter(
                F.col("fetch_id").between(metrics["first"], metrics["last"])
            )
            # Count before the exact join, which may shuffle. Avoid a semi join: Spark would push it below the counts.
            page_counts_df = add_page_counts(
                bitmap_prefilter(candidates_df, new_keys_df, PAGE_KEY)
            )
            audit_table.append(
                join_lookup(
                    page_counts_df,
                    Lookup(new_keys_df, metrics["size"]),
                    PAGE_KEY,
                    keys=landed_keys_df,
                )
            )
        return audit_table.read().join(landed_keys_df, list(PAGE_KEY), "left_semi")

    def holding(self, page_keys_df: DataFrame) -> DataFrame:
        """Return the whole table, which is a superset of the requested pages."""
        return self.pages
