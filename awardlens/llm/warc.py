"""Store web pages as WARC records in seekable Zstandard bundles.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet table ``index`` that maps each
record id to its bundle, frame and offset within the frame. Reading a record fetches a single
frame. Only bundles listed in the index, which Spark commits, are part of the archive, so failed
or duplicate task attempts are safe.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from awardlens.llm import tasks, warc_records
from awardlens.llm.seekable import SeekableReader, SeekableWriter
from awardlens.llm.tasks import Batches, map_batches
from awardlens.skew.joins import as_lookup, join_lookup
from awardlens.sources import files

FRAME_BYTES = 256 * 1024
# Below this size, a payload takes less space than the headers of a revisit record.
MIN_REVISIT_BYTES = 100

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
_INDEX_ROWS_PER_BATCH = 10_000


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per row, with its UTF-8 encoded ``html`` as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id``
    is a response record and the others are revisit records. Null html becomes an empty payload, and
    an oversized payload gets its own frame. A null or empty url becomes ``about:blank``; spaces,
    control characters and non-ASCII characters in a url are percent-encoded. A page without an id is
    always a response, and duplicate rows produce duplicate records. Other columns are ignored, and
    empty input produces an empty archive. ``folder`` must not already contain an archive.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("long"), "url", payload, F.sha2(payload, 256)
    )
    payloads = payloads.toDF("page_id", "url", "payload", "digest")
    duplicate_digests = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where(F.col("first") < F.col("last"))
    )
    records = join_lookup(
        payloads, as_lookup(duplicate_digests.drop("last")), ["digest"], "left"
    ).select(
        *payloads.columns,
        F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    bundles_path = files.qualify_path(pages.sparkSession, f"{folder}/bundles")
    map_batches(
        records,
        _write_bundle,
        from_arrow_schema(INDEX_SCHEMA),
        bundles_path,
        date,
        frame_bytes,
    ).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index of record locations, with the columns of :data:`INDEX_SCHEMA`."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, predicate: Column | None = None
) -> DataFrame:
    """Read an archive's records, with the columns of :data:`RECORD_SCHEMA`. A revisit's ``payload`` is null.

    ``predicate`` filters on index columns such as ``record_id``, and only the frames of matching
    records are read. Frames and payloads are verified against their checksums.
    """
    index = read_index(spark, folder)
    # Set the partition count explicitly because the index is small relative to the data it references.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    selected = (
        index if predicate is None else index.where(predicate)
    ).repartitionByRange(num_partitions, "bundle", "frame")
    bundles_path = files.qualify_path(spark, f"{folder}/bundles")
    return map_batches(
        selected.sortWithinPartitions("bundle", "frame"),
        _read_records,
        from_arrow_schema(RECORD_SCHEMA),
        bundles_path,
    )


def _write_bundle(
    batches: Batches, folder: str, date: str, frame_bytes: int
) -> Batches:
    pages = chain.from_iterable(
        chunk.to_pylist() for chunk in tasks.chunk_text_batches(batches, "payload")
    )
    if (first_page := next(pages, None)) is not None:
        entries = _append_pages(chain([first_page], pages), folder, date, frame_bytes)
        while entry_batch := list(islice(entries, _INDEX_ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*entry_batch)), schema=INDEX_SCHEMA)


def _append_pages(
    pages: Iterator[dict], folder: str, date: str, frame_bytes: int
) -> Iterator[tuple]:
    bundle = f"{uuid.uuid4().hex}.warc.zst"
    with tasks.create_file(folder, bundle) as file:
        writer = SeekableWriter(file, frame_bytes)
        writer.append(warc_records.build_info_record(bundle, date))
        for page in pages:
            identifier, record = warc_records.build_page_record(**page, date=date)
            yield identifier, page["page_id"], bundle, *writer.append(record), len(
                record
            )
        writer.finish()


def _read_records(batches: Batches, folder: str) -> Batches:
    index_entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for bundle, bundle_entries in groupby(index_entries, itemgetter("bundle")):
        with tasks.open_file(folder, bundle) as file:
            reader = SeekableReader(file)
            for frame, entries in groupby(bundle_entries, itemgetter("frame")):
                content = reader.frame(frame)
                records = (
                    content[entry["offset"] : entry["offset"] + entry["length"]]
                    for entry in entries
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(warc_records.parse_page_record, records)), RECORD_SCHEMA
                )
