"""Map-side pre-aggregation of duplicate rows in a stream.

Streaming deduplication has no partial aggregation before its shuffle, so on its own it would send
every duplicate of a row to the same task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from awardlens.schema import struct_of


def combine_locally(rows: DataFrame, *sum_cols: str) -> DataFrame:
    """Sum ``sum_cols`` within each Arrow batch, grouping by all other columns."""
    group_keys = rows.drop(*sum_cols).columns
    columns = [*group_keys, *sum_cols]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(group_keys, use_threads=False)
            aggregated = groups.aggregate([(column, "sum") for column in sum_cols])
            yield from aggregated.rename_columns(columns).to_batches()

    return rows.mapInArrow(aggregate_batches, struct_of(rows.select(*columns).schema))
