"""Incremental update queries for daily versions, spelling votes, rule files and outlier flags."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.operators.spellings import add_match_keys
from awardlens.plans.cleaning import clean
from awardlens.plans.daily import run_daily
from awardlens.plans.outlier_board import OutlierTracker
from awardlens.plans.patches import CorrectedTable
from awardlens.plans.refresh import refresh_and_clean, refresh_raw
from awardlens.plans.rollback import diff_versions, restore
from awardlens.queries import inputs
from awardlens.sources.landing import land_pages
from awardlens.sources.rule_files import read_rule_files
from awardlens.sources.scratch import new_scratch_path

REPLAYED_DAY = date(2026, 1, 25)


def incremental_refresh_feed(
    spark: SparkSession, data_dir: str, day: date = REPLAYED_DAY
) -> DataFrame:
    """Return the cleaned table's change feed for three runs: pages landed before, on and after ``day``."""
    store, rules = inputs.create_store_and_rules(spark, data_dir)
    clean(store, rules)
    runs, pages = inputs.read_runs_and_pages(spark, data_dir)
    landing_dir = new_scratch_path(spark, "landing")
    landed_date = F.col("landed_at").cast("date")
    for run_no, batch_filter in enumerate(
        (landed_date < day, landed_date == day, landed_date > day), 1
    ):
        land_pages(pages.filter(batch_filter), landing_dir, compressed=True)
        run_daily(store, runs, landing_dir, rules, run_no=run_no)
    return store.feed.read()


def undo_late_refresh(
    spark: SparkSession, data_dir: str, day: date = REPLAYED_DAY
) -> DataFrame:
    """Roll back the refresh of pages landed on or after ``day`` and return the cleaned rows removed or restored."""
    store, rules = inputs.create_store_and_rules(spark, data_dir)
    runs, pages = inputs.read_runs_and_pages(spark, data_dir)
    refresh_and_clean(
        store, runs, pages.filter(F.col("landed_at").cast("date") < day), rules
    )
    baseline_version = store.catalog.version
    refresh_and_clean(store, runs, pages, rules)
    refreshed_version = store.catalog.version
    restore(store, baseline_version)
    return diff_versions(store, refreshed_version)


def refresh_spelling_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match keys whose votes change in a refresh, with old and new canonical spellings and row counts."""
    store = inputs.create_raw_store(spark, data_dir)
    clean(store, stop_after="merged")
    refresh_raw(store, *inputs.read_runs_and_pages(spark, data_dir))
    clean(store, stop_after="merged")
    return store.vote_changes.read()


def patch_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rule files in order and return the rows that each one drops or updates."""
    table = CorrectedTable.create(
        add_match_keys(inputs.contracts(spark, data_dir)),
        new_scratch_path(spark, "corrected"),
    )
    table.apply(read_rule_files(spark, inputs.create_rules_folder(spark, data_dir)))
    return table.trail()


def refresh_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged amounts with their status after a refresh: new, kept, cleared or gone."""
    store = inputs.create_raw_store(spark, data_dir)
    OutlierTracker(store.raw, is_raw=True).update()
    refresh_raw(store, *inputs.read_runs_and_pages(spark, data_dir))
    return OutlierTracker(store.raw, is_raw=True).update()
