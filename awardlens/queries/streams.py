"""Streaming queries. Each replays a full table in batches, restarting the job between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from awardlens.plans.outliers import write_contractor_stats
from awardlens.queries import inputs
from awardlens.sources.scratch import new_scratch_path
from awardlens.sources.tables import read_table
from awardlens.streaming import contracts, pages
from awardlens.streaming.shares import track_shares


def _new_sink_paths(spark: SparkSession) -> dict[str, str]:
    folder = new_scratch_path(spark, "stream")
    return {"path": f"{folder}/table", "checkpoint": f"{folder}/checkpoint"}


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each landed page exactly once and return the raw table."""
    runs_df = read_table(spark, data_dir, "fetch_runs")
    rejects_path = new_scratch_path(spark, "rejects")
    job = partial(
        pages.ingest_pages,
        runs=runs_df,
        rejects_path=rejects_path,
        **_new_sink_paths(spark),
    )
    return inputs.replay_as_stream(spark, data_dir, "fetch_pages", job).drop("extra")


def stream_refresh_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each download as soon as all its pages arrive and return the cleaned table."""
    store, rules_path = inputs.create_store_and_rules(spark, data_dir)
    runs_df = read_table(spark, data_dir, "fetch_runs")
    checkpoint_path = new_scratch_path(spark, "checkpoint")
    job = partial(
        pages.refresh_and_clean,
        runs=runs_df,
        store=store,
        checkpoint=checkpoint_path,
        rules_path=rules_path,
    )
    return inputs.replay_as_stream(spark, data_dir, "fetch_pages", job)


def stream_fetch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the number of pages and records received for each download."""
    return inputs.replay_as_stream(
        spark,
        data_dir,
        "fetch_pages",
        partial(pages.track_progress, **_new_sink_paths(spark)),
    )


def stream_service_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each term's service shares as contract rows arrive."""
    job = partial(
        track_shares,
        terms=inputs.terms(spark, data_dir),
        dimension="service",
        **_new_sink_paths(spark),
    )
    return inputs.replay_as_stream(spark, data_dir, "contract_rows", job)


def stream_canonical_contractors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the canonical spelling per year and contractor key as contract rows arrive."""
    job = partial(contracts.track_canonical_contractors, **_new_sink_paths(spark))
    return inputs.replay_as_stream(spark, data_dir, "contract_rows", job)


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for newly downloaded amounts that are outliers relative to the contractor's history."""
    contractor_stats = write_contractor_stats(
        inputs.contracts(spark, data_dir), new_scratch_path(spark, "stats")
    )
    job = partial(
        contracts.raise_outlier_alerts,
        history=contractor_stats,
        **_new_sink_paths(spark),
    )
    return inputs.replay_as_stream(spark, data_dir, "raw_contracts", job)


def stream_review_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each contract's latest review verdict, handling out-of-order decisions."""
    job = partial(contracts.track_review_status, **_new_sink_paths(spark))
    return inputs.replay_as_stream(spark, data_dir, "review_decisions", job)
