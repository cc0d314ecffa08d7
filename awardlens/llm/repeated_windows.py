"""Find a candidate earlier occurrence of each word window (n-gram) in a corpus.

Each window is fingerprinted and assigned to a bucket by a second hash. Bucket size is bounded,
so the fingerprint collision rate stays at about 1 in 10 ** 13 regardless of corpus size.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from awardlens.llm import tasks
from awardlens.llm.tasks import Batches, map_batches
from awardlens.llm.words import MIX_MULTIPLIERS, Words, mix64, hash_ngrams

# Bytes of input text per bucket.
BUCKET_BYTES = 8 * 1024 * 1024
# Maximum windows per chain. Longer chains are split to bound passage length.
CHAIN_WINDOWS = 256

# Each shuffle row is a packet: a task's buffered windows or links for one bucket, packed as one array
# per field. The high 16 bits of the starts are nearly all zero, so they are stored separately to compress well.
_WINDOW_FIELDS = {
    "fingerprints": "<i8",
    "owners": "<i8",
    "upper_starts": "<u2",
    "lower_starts": "<u2",
}
_LINK_FIELDS = {"source_ids": "<i8", "doc_ids": "<i8", "shifts": "<i4", "starts": "<i4"}
_PACKETS = pa.schema(
    {"bucket": pa.int64()} | dict.fromkeys(_WINDOW_FIELDS | _LINK_FIELDS, pa.binary())
)
_CHUNK_BYTES = 4 * 1024 * 1024
# Number of new windows to buffer before deduplicating.
_HELD_WINDOWS = 2_000_000


def repeat_chains(
    docs: DataFrame, window: int, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return candidate repeats: ``length`` words at ``start`` in ``source_id`` that likely recur in ``doc_id``.

    Each duplicate window is linked to its previous occurrence, so the text sourced from a document
    never greatly exceeds its own length. Duplicates within a chunk are linked before the shuffle,
    so even a passage present in every document reaches its bucket only once per chunk. Links
    that are consecutive in both documents are then merged into a chain.
    """

    def partition_by_bucket(packets: DataFrame) -> DataFrame:
        """Assign buckets to partitions round-robin, and sort on all columns so task retries produce the same links."""
        n_partitions = min(
            buckets, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        return packets.repartitionById(
            n_partitions, F.col("bucket").cast("int")
        ).sortWithinPartitions(*_PACKETS.names)

    (total_bytes,) = docs.agg(F.sum(F.octet_length("text"))).first()
    buckets = (total_bytes or 0) // bucket_bytes + 1
    windows = map_batches(
        docs, _fingerprint_windows, from_arrow_schema(_PACKETS), window, buckets
    )
    links = map_batches(
        partition_by_bucket(windows),
        _match_windows,
        from_arrow_schema(_PACKETS),
        buckets,
    )
    return map_batches(
        partition_by_bucket(links),
        _build_chains,
        "source_id long, doc_id long, start long, length long",
        window,
    )


def _fingerprint_windows(batches: Batches, window: int, buckets: int) -> Batches:
    for chunk in tasks.chunk_text_batches(batches, limit=_CHUNK_BYTES):
        words = Words.of(chunk["text"])
        hashes, (row_indices, starts) = words.hashes(), words.windows(window)
        positions = words.offsets[row_indices] + starts
        fingerprints = hash_ngrams(hashes, positions, window).view(np.int64)
        windows = np.array(
            [fingerprints, chunk["doc_id"].to_numpy()[row_indices], starts]
        )
        is_first, links = _link_duplicates(windows, buckets)
        yield links
        fingerprints, doc_ids, starts = windows.compress(is_first, axis=1)
        bucket_ids = (
            hash_ngrams(hashes, positions[is_first], window, MIX_MULTIPLIERS[0])
            % buckets
        )
        yield _pack(
            bucket_ids, _WINDOW_FIELDS, fingerprints, doc_ids, starts >> 16, starts
        )


def _match_windows(batches: Batches, buckets: int) -> Batches:
    """Link duplicate windows in each bucket. Large buckets are periodically deduplicated to limit memory use."""
    for _, bucket_batches in groupby(_split_by_bucket(batches), itemgetter(0)):
        buffered, n_pending = [], 0
        for _, packets in bucket_batches:
            yield packets.filter(packets["source_ids"].is_valid())
            fingerprints, doc_ids, high_bits, low_bits = _unpack(
                packets, _WINDOW_FIELDS
            )
            buffered.append(
                np.array(
                    [fingerprints, doc_ids, high_bits.astype(np.int32) << 16 | low_bits]
                )
            )
            if (n_pending := n_pending + len(fingerprints)) > _HELD_WINDOWS:
                is_first, links = _link_duplicates(
                    windows := np.hstack(buffered), buckets
                )
                yield links
                buffered = [windows.compress(is_first, axis=1)]
                n_pending = 0
        yield _link_duplicates(np.hstack(buffered), buckets)[1]


def _link_duplicates(
    windows: np.ndarray, buckets: int
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return a mask of each fingerprint's first occurrence, and a link from each duplicate to its predecessor."""
    fingerprints, doc_ids, starts = windows
    order = np.argsort(fingerprints)
    group_sizes = np.diff(tasks.find_run_offsets(fingerprints[order]))
    order = order[np.repeat(group_sizes > 1, group_sizes)]
    order = order[np.lexsort(windows[::-1, order])]
    matches_previous = fingerprints[order[1:]] == fingerprints[order[:-1]]
    earlier = order[:-1][matches_previous]
    later = order[1:][matches_previous]
    is_first = np.ones(len(fingerprints), bool)
    is_first[later] = False
    # Restore input order, where adjacent links are similar and compress well.
    earlier = earlier[np.argsort(later)]
    later = np.sort(later)
    links = (
        doc_ids[earlier],
        doc_ids[later],
        starts[later] - starts[earlier],
        starts[earlier],
    )
    return is_first, _pack(
        mix64(doc_ids[earlier].view(np.uint64)) % buckets, _LINK_FIELDS, *links
    )


def _build_chains(batches: Batches, window: int) -> Batches:
    for _, bucket_batches in groupby(_split_by_bucket(batches), itemgetter(0)):
        links = _unpack(
            pa.concat_batches([packets for _, packets in bucket_batches]), _LINK_FIELDS
        )
        order = np.lexsort(links[::-1])
        source_ids, doc_ids, shifts, starts = (field[order] for field in links)
        chain_offsets = tasks.find_run_offsets(
            source_ids,
            doc_ids,
            shifts,
            starts - np.arange(len(starts)),
            starts // CHAIN_WINDOWS,
        )
        link_columns = {"source_id": source_ids, "doc_id": doc_ids, "start": starts}
        columns = {
            name: field[chain_offsets[:-1]].astype(np.int64)
            for name, field in link_columns.items()
        }
        yield pa.record_batch(columns | {"length": np.diff(chain_offsets) + window - 1})


def _pack(
    buckets: np.ndarray, fields: dict[str, str], *values: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = tasks.find_run_offsets(buckets[order])
    columns = dict.fromkeys(_PACKETS.names, pa.nulls(len(offsets) - 1, pa.binary()))
    columns["bucket"] = buckets[order[offsets[:-1]]].astype(np.int64)
    for (name, dtype), field in zip(fields.items(), values):
        columns[name] = tasks.to_binary(field.astype(dtype, copy=False)[order], offsets)
    return pa.record_batch(columns)


def _unpack(packets: pa.RecordBatch, fields: dict[str, str]) -> list[np.ndarray]:
    return [
        tasks.from_binary(packets[name], dtype)[0] for name, dtype in fields.items()
    ]


def _split_by_bucket(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        bucket_ids = batch["bucket"].to_numpy()
        for start, end in pairwise(tasks.find_run_offsets(bucket_ids)):
            yield bucket_ids[start], batch[start:end]
