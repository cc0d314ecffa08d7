"""A table stored in files sorted by one key, so lookups can skip files using min/max statistics."""

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.functions.binding import any_of
from awardlens.sources.versioned import VersionedTable

# Above this many ranges most row groups match anyway, so filtering is left to the join after the scan.
MAX_PUSHDOWN_RANGES = 64
FILE_ROWS = 4_000_000
_ROW_GROUP_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class SortedFiles:
    """An append-only, unpartitioned table. The catalog stores the min and max key of each file."""

    table: VersionedTable
    key: str
    file_rows: int = FILE_ROWS

    def append(self, rows: DataFrame, *tiebreakers: str) -> DataFrame:
        """Append rows as one sorted run and read them back. ``tiebreakers`` spread a hot key across partitions."""
        sorted_df = rows.repartitionByRange(
            self.key, *tiebreakers
        ).sortWithinPartitions(self.key, *tiebreakers)
        options = {
            "maxRecordsPerFile": str(self.file_rows),
            "parquet.block.size": str(_ROW_GROUP_BYTES),
        }
        with self.table.catalog.transaction():
            written_df = self.table.append(sorted_df, options)
            if bounds := self._bounds(written_df).collect():
                self.table.catalog.put(
                    self._bounds_key,
                    [*self.table.catalog.get(self._bounds_key, []), *bounds],
                )
        return written_df.select(*self.table.schema.names)

    def around(self, ranges: DataFrame) -> DataFrame:
        """Return a superset of the rows with a key in ``ranges``, whose two columns are inclusive bounds."""
        key_ranges = ranges.distinct().limit(MAX_PUSHDOWN_RANGES + 1).collect()
        if len(key_ranges) > MAX_PUSHDOWN_RANGES:
            return self.table.read()
        lows, highs = _merge_overlapping_ranges(key_ranges)

        def overlaps(min_key: object, max_key: object) -> bool:
            index = bisect_left(highs, min_key)
            return index < len(lows) and lows[index] <= max_key

        files = [
            file
            for file, *bounds in self.table.catalog.get(self._bounds_key, [])
            if overlaps(*bounds)
        ]
        return self.table.read_files(files).filter(
            any_of(list(map(F.col(self.key).between, lows, highs)))
        )

    def _bounds(self, written_df: DataFrame) -> DataFrame:
        """Get each file's key bounds from its first and last rows, since a string min/max would sort all rows."""
        last_positions = written_df.groupBy("_file").agg(
            F.max("_position").alias("_last")
        )
        boundary_positions = last_positions.select(
            "_file", F.explode(F.array(F.lit(0), "_last")).alias("_position")
        )
        boundary_rows = written_df.join(
            F.broadcast(boundary_positions), ["_file", "_position"], "left_semi"
        )
        return boundary_rows.groupBy("_file").agg(F.min(self.key), F.max(self.key))

    @property
    def _bounds_key(self) -> str:
        return f"bounds/{self.table.name}"


def _merge_overlapping_ranges(ranges: list[tuple]) -> tuple[list, list]:
    """Merge overlapping ranges and return their sorted lower and upper bounds."""
    lows, highs = [], []
    for low, high in sorted(ranges):
        if highs and low <= highs[-1]:
            highs[-1] = max(highs[-1], high)
        else:
            lows.append(low)
            highs.append(high)
    return lows, highs
