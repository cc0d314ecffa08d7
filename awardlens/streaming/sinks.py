"""Idempotent sinks for writing micro-batches to Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from awardlens.schema import INT, LONG, struct_of
from awardlens.skew.joins import Lookup, join_lookup
from awardlens.sources import files
from awardlens.sources.partitioned import PartitionedTable, read_parquet

# Compact when recent changes exceed both the compacted size and the byte threshold, or exceed the file threshold.
COMPACTION_BYTES = 64 * 1024**2
COMPACTION_FILES = 10_000

_FOLDED, _RECENT = 0, 1


def append_batch(
    df: DataFrame, batch_id: int, path: str, *partition_columns: str
) -> None:
    """Append a batch as its own partitions, which are overwritten if the batch is replayed."""
    writer = df.withColumn("batch_id", F.lit(batch_id)).write.partitionBy(
        *partition_columns, "batch_id"
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "DYNAMIC").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the rows written by :func:`append_batch`, including their ``batch_id``."""
    return read_parquet(spark, path, struct_of(schema, batch_id=LONG))


class KeyedTable:
    """A merge-on-read table with one row per key, whose upsert cost scales with the size of the changes.

    Each batch appends its changes, and reads return the latest row per key. Compaction normally waits
    until the changes outgrow the compacted data, which limits write amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        fold_bytes: int = COMPACTION_BYTES,
    ):
        self._log = PartitionedTable(
            spark, path, struct_of(schema, batch_id=LONG, part=INT), "part"
        )
        self._columns = schema.names
        self._keys = list(keys)
        self._fold_bytes = fold_bytes

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert ``changes`` by key. Replaying a batch is idempotent."""
        self._log.finish_rewrite()
        self._log.append(
            changes.withColumns(
                {"batch_id": F.lit(batch_id).cast(LONG), "part": F.lit(_RECENT)}
            )
        )
        partition_files = self._log.file_names()
        sizes = {
            part: files.get_size_bytes(self._log.spark, f"{self._log.path}/part={part}")
            for part in partition_files
        }
        exceeds_size_threshold = sizes.get(_RECENT, 0) > max(
            sizes.get(_FOLDED, 0), self._fold_bytes
        )
        if (
            exceeds_size_threshold
            or len(partition_files.get(_RECENT, ())) > COMPACTION_FILES
        ):
            self._log.rewrite(
                self._latest(self._log.read()).withColumn("part", F.lit(_FOLDED)),
                [_FOLDED, _RECENT],
            )

    def read(self, key_filter: Lookup | None = None) -> DataFrame:
        """Return the latest row per key, optionally semi-joined to ``key_filter``, which must have only key columns."""
        self._log.finish_rewrite()
        df = self._log.read()
        df = (
            df
            if key_filter is None
            else join_lookup(df, key_filter, key_filter.table.columns, "left_semi")
        )
        return self._latest(df).select(*self._columns)

    def _latest(self, df: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*df.drop(*self._keys).columns), "batch_id").alias(
            "latest"
        )
        return df.groupBy(*self._keys).agg(latest).select(*self._keys, "latest.*")


def publish_version(df: DataFrame, path: str) -> None:
    """Replace a table by writing to the inactive slot, so the current version stays readable during the write."""
    version = _get_current_version(df.sparkSession, path) + 1
    df.write.mode("overwrite").parquet(f"{path}/slot_{version % 2}")
    files.write_note(
        df.sparkSession,
        f"{path}/slot_{version % 2}/_version.json",
        {"version": version},
    )


def read_latest_version(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the latest version committed by :func:`publish_version`."""
    return read_parquet(
        spark, f"{path}/slot_{_get_current_version(spark, path) % 2}", schema
    )


def _get_current_version(spark: SparkSession, path: str) -> int:
    return max(
        files.read_json_sidecar(spark, f"{path}/slot_{slot}/_version.json").get(
            "version", 0
        )
        for slot in range(2)
    )
