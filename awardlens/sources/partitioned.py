"""Plain Parquet directories that are overwritten one partition at a time.

Used for outputs that any tool must be able to read, and for intermediate tables that must free
their storage immediately. Use ``VersionedTable`` for tables that are read during writes.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from awardlens.parallel import run_concurrently
from awardlens.schema import YEAR, quoted
from awardlens.sources import files


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame without requiring a Python worker."""
    return spark.range(0).select(F.lit(None).cast(schema).alias("row")).select("row.*")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with an explicit schema, or return an empty DataFrame if the path does not exist."""
    if not files.exists(spark, path):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*map(quoted, schema.names))


def compacted(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows by partition column to avoid writing one small file per task and partition.

    Adaptive query execution splits oversized partitions.
    """
    return rows.hint("rebalance", *columns)


def replace_partitions(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    expected_partitions: Iterable[Sequence[object]] = (),
) -> None:
    """Overwrite the partitions present in ``rows`` and leave the others unchanged.

    Any of ``expected_partitions`` (given as partition values) that receives no rows is overwritten
    with an empty file, because dynamic partition overwrite alone would leave its stale rows in place.
    """
    spark = rows.sparkSession
    partition_dirs = [
        "/".join(map("{}={}".format, columns, values)) for values in expected_partitions
    ]
    files_before = files.list_files_by_folder(spark, path, len(columns))
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "DYNAMIC"
    ).partitionBy(*columns).parquet(path)
    files_after = files.list_files_by_folder(spark, path, len(columns))
    stale_dirs = [
        folder
        for folder in partition_dirs
        if files_after.get(folder) == files_before.get(folder)
    ]
    _write_empty_partitions(
        spark, rows.drop(*columns).schema, [f"{path}/{folder}" for folder in stale_dirs]
    )
    if not files_after and not files.list_relative_paths(spark, path):
        empty_frame(spark, rows.schema).write.mode("append").parquet(path)


def _write_empty_partitions(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> None:
    def write_empty(folder: str) -> None:
        empty_frame(spark, schema).write.mode("overwrite").parquet(folder)

    run_concurrently(spark, *(partial(write_empty, folder) for folder in folders))


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet directory partitioned by one integer column, by default the grant year."""

    spark: SparkSession
    path: str
    schema: StructType
    column: str = YEAR

    def partitions(self) -> list[int]:
        """List the existing partitions, including empty ones."""
        prefix = f"{self.column}="
        names = files.list_relative_paths(self.spark, self.path)
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def file_names(self) -> dict[int, list[str]]:
        """Return the file names in each partition."""
        files_by_folder = files.list_files_by_folder(self.spark, self.path)
        return {
            int(folder.removeprefix(f"{self.column}=")): names
            for folder, names in files_by_folder.items()
        }

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default)."""
        rows = read_parquet(self.spark, self.path, self.schema)
        return (
            rows
            if partitions is None
            else rows.filter(F.col(self.column).isin(list(partitions)))
        )

    def replace(self, rows: DataFrame, partitions: Iterable[int] = ()) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others listed in ``partitions``."""
        expected_partitions = [(partition,) for partition in partitions]
        replace_partitions(
            rows.select(*map(quoted, self.schema.names)),
            self.path,
            [self.column],
            expected_partitions,
        )

    def clear(self, partitions: Iterable[int]) -> None:
        """Truncate the given partitions without dropping them."""
        data_schema = StructType(
            [field for field in self.schema if field.name != self.column]
        )
        _write_empty_partitions(
            self.spark,
            data_schema,
            [f"{self.path}/{self.column}={partition}" for partition in partitions],
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to their partitions."""
        rows.select(*self.schema.names).write.mode("append").partitionBy(
            self.column
        ).parquet(self.path)

    def rewrite(self, rows: DataFrame, partitions: Iterable[int]) -> None:
        """Overwrite partitions with rows derived from this table, which holds the only copy of the input.

        The new rows are written once to a staging directory and the rewrite is recorded as pending.
        Only then are the partitions truncated and the staged files moved in. If the run is
        interrupted, :meth:`finish_rewrite` completes it.
        """
        staging = files.ManagedFolder(self.spark, f"{self.path}/_staging", "rewrite")
        rows.select(*self.schema.names).write.partitionBy(self.column).parquet(
            staging.path
        )
        pending = {
            "staging": staging.path.removeprefix(f"{self.path}/"),
            "to_clear": list(partitions),
        }
        files.write_note(self.spark, self._pending_note, pending)
        self.finish_rewrite()
        staging.remove()

    def finish_rewrite(self) -> None:
        """Complete a pending :meth:`rewrite`. Call this before reading the table."""
        if not (pending := files.read_json_sidecar(self.spark, self._pending_note)):
            return
        staging = f"{self.path}/{pending['staging']}"
        if not files.exists(self.spark, cleared_marker := f"{staging}/_cleared.json"):
            self.clear(pending["to_clear"])
            files.write_note(self.spark, cleared_marker, {})
        staged_files = files.list_relative_paths(self.spark, staging, depth=2)
        moves = (
            partial(files.move, self.spark, f"{staging}/{name}", f"{self.path}/{name}")
            for name in staged_files
        )
        run_concurrently(self.spark, *moves)
        files.write_note(self.spark, self._pending_note, {})

    @property
    def _pending_note(self) -> str:
        return f"{self.path}/_pending.json"


def write_by_year(
    rows: DataFrame, path: str, years: Iterable[int] | None = None
) -> DataFrame:
    """Overwrite the year partitions in ``rows``, truncate any others in ``years``, and read the table back."""
    table = PartitionedTable(rows.sparkSession, path, rows.schema)
    table.replace(rows, years or ())
    return table.read()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned table and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
