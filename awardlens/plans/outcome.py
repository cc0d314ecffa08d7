"""Job results and run metrics reporting."""

import logging
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from awardlens.sources.files import write_note

log = logging.getLogger(__name__)

Metrics = dict[str, Any]


class JobResult(NamedTuple):
    """A job's output DataFrame and run metrics."""

    rows: DataFrame
    figures: Metrics


def report_run(spark: SparkSession, output_dir: str, metrics: Metrics) -> Metrics:
    """Log a run's figures and keep them in ``_last_run.json`` beside what it wrote."""
    log.info("%s: %s", output_dir, metrics)
    write_note(spark, f"{output_dir}/_last_run.json", metrics)
    return metrics
