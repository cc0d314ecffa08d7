"""Spark session setup and performance tuning. None of these settings affect results."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM's built-in case mapping produces the same keys and avoids loading the ICU tables on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording a Python call site for every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One cleaning run generates more classes than the default cache size of 100, and streaming repeats that run.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_TASK_SIZE_SETTINGS = {
    # 8 MB of Parquet holds about 200,000 contracts. The file open cost keeps its default ratio to the partition size.
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 256 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("awardlens").config(
        map=SETTINGS | dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def parse_byte_size(value: str) -> int:
    """Convert a size string such as ``10MB`` to bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value.strip().lower()).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input size per task. Settings that are already lower are left unchanged.

    Spark packs the largest files together. With the defaults, one task therefore reads millions of rows
    of a table partitioned by year, while the others read only its many small files.
    """
    original_conf = {key: spark.conf.get(key) for key in _TASK_SIZE_SETTINGS}
    keys_to_cap = [
        key
        for key, limit in _TASK_SIZE_SETTINGS.items()
        if parse_byte_size(original_conf[key]) > limit
    ]
    try:
        for key in keys_to_cap:
            spark.conf.set(key, _TASK_SIZE_SETTINGS[key])
        yield
    finally:
        for key in keys_to_cap:
            spark.conf.set(key, original_conf[key])
