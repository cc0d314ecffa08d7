"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a result and reading it back truncates its lineage and protects it from executor loss.
Metrics can be collected in the same pass, so later steps can choose a strategy based on actual size.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from awardlens.sources.files import ManagedFolder, qualify_path

# These columns rarely repeat values within a file, so dictionary encoding costs time and saves no space.
_HIGH_CARDINALITY_COLUMNS = (
    "contractid",
    "contractnumber",
    "contractors",
    "normalized_contractors",
    "amounttopay",
    "pconumber",
)
_SEQUENCE_COLUMNS = ("_row_no", "_record_no")
# Parquet write options for scratch and versioned tables, which mostly hold names and numeric strings.
ENCODING = {"compression": "zstd"} | {
    f"parquet.enable.dictionary#{name}": "false"
    for name in _HIGH_CARDINALITY_COLUMNS + _SEQUENCE_COLUMNS
}

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    If that is unset, it is a new folder in the warehouse that lasts as long as the application.
    On a cluster, a warehouse on the local disk raises a ``ValueError``: executors would not share it.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    fallback_dir = ManagedFolder(
        spark, spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), "scratch"
    )
    if not sc.master.startswith("local") and qualify_path(
        spark, fallback_dir.path
    ).startswith("file:"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(fallback_dir.path)
    fallback_dir.remove_at_exit()
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, which is cleaned up when the enclosing :func:`scope`, if any, exits."""
    folder = ManagedFolder(spark, f"{get_scratch_root(spark)}/awardlens", prefix)
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits.

    Intended for jobs that write their results elsewhere: DataFrames built inside must not be used afterwards.
    """
    scoped_folders: list[ManagedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def stash(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table and read it back."""
    path = new_scratch_path(rows.sparkSession, "stash")
    rows.write.options(**ENCODING).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an ``Observation`` that holds ``metrics`` once it has been written."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` with :func:`stash` and also return the metrics collected in the same pass."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return stash(observed_df), observation.get
