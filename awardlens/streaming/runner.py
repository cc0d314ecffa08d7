"""Helpers for reading file streams and running queries with the available-now trigger."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from awardlens.schema import FETCH_PAGES
from awardlens.sources import landing
from awardlens.sources.scratch import scope

# Maximum input size per micro-batch, so that a backlog is processed incrementally.
BATCH_BYTES = 32 * 1024**3

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_start_lock = Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a directory of Parquet files as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def read_page_stream(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the pages in a landing directory as a stream."""
    return (
        spark.readStream.schema(FETCH_PAGES)
        .options(maxBytesPerTrigger=batch_bytes, **landing.OPTIONS)
        .json(path)
    )


def run_available_now(
    stream: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> bool:
    """Process all available batches with ``write_batch`` and return whether any rows were read."""
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    query = _start_query(
        stream.sparkSession,
        writer.trigger(availableNow=True).foreachBatch(scope()(write_batch)),
    )
    try:
        query.awaitTermination()
        return any(progress.numInputRows for progress in query.recentProgress)
    finally:
        query.stop()


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with temporary defaults for unset session configs. The query keeps its own copy of them."""
    defaults = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB}
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and a single machine gains nothing from the default 200.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _start_lock:
        missing_conf = {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }
        for name, value in missing_conf.items():
            spark.conf.set(name, value)
        try:
            return writer.start()
        finally:
            for name in missing_conf:
                spark.conf.unset(name)
