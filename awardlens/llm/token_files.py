"""Store a corpus as entropy-coded token ids, in files whose blocks can be decoded in parallel.

A store is a folder containing ``data/*.rans`` and a Parquet table ``blocks``. The file layout is::

    magic | table length | frequency table | block ... | block index | block count | CRC-32 of the index | magic

Documents are never split across blocks. The block layout is::

    document count | CRC-32 of the directory | directory of document ids and lengths | rANS block

Each file holds a contiguous range of the corpus and is named after its starting token offset, so
file names sort in corpus order. The index records each block's byte offset, size and starting token
offset. All files embed the same frequency table, computed over the whole corpus.

Every task attempt writes its own files, and only files listed in ``blocks``, which Spark commits,
are part of the store. A lost executor can therefore leave an orphaned file, but never a missing or
duplicate document.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.llm import rans, tasks
from awardlens.llm.frames import short_lived_shuffles
from awardlens.llm.tasks import Batches, map_batches
from awardlens.llm.tokenizing import get_encoder, broadcast_tokenizer
from awardlens.sources import files
from awardlens.sources.scratch import scope, stash

MAGIC = b"RANSIDS2"
BLOCK_TOKENS = 1 << 20
BLOCK_INDEX_SCHEMA = "file string, block long, first_doc_id long, last_doc_id long"

_COUNT = struct.Struct("<I")
_DIRECTORY_HEADER = struct.Struct("<II")
_DIRECTORY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_INDEX_ENTRY = struct.Struct("<qqq")
_FOOTER = struct.Struct(f"<II{len(MAGIC)}s")
_TOKENIZED_SCHEMA = "doc_id long, part int, before long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 1,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

    A block holds up to ``block_tokens`` tokens, or a single longer document. A null or empty text
    is stored as just ``end_id``. Rows with a null ``doc_id`` come first; rows with a duplicate one
    are all stored, ordered by text. Other columns are ignored, and an empty input produces an
    empty store. ``folder`` must not already contain a store.
    """
    spark = docs.sparkSession
    sorted_docs = (
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
        )
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
    )
    with scope(), short_lived_shuffles(spark):
        tokenized = stash(
            map_batches(
                sorted_docs,
                _tokenize,
                _TOKENIZED_SCHEMA,
                broadcast_tokenizer(spark, tokenizer_file),
                end_id,
            )
        )
        shared = spark.sparkContext.broadcast(
            (
                _build_frequency_table(tokenized).to_bytes(),
                _compute_partition_offsets(tokenized),
            )
        )
        data_folder = files.qualify_path(spark, f"{folder}/data")
        map_batches(
            tokenized,
            _write_files,
            BLOCK_INDEX_SCHEMA,
            data_folder,
            shared,
            block_tokens,
        ).write.parquet(f"{folder}/blocks")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: range | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids`` (32-bit little-endian).

    If ``doc_ids`` is given, only blocks overlapping that range are read. A checksum mismatch in
    any block that is read fails the job.
    """
    blocks = spark.read.schema(BLOCK_INDEX_SCHEMA).parquet(f"{folder}/blocks")
    if doc_ids is not None:
        blocks = blocks.filter(
            (F.col("last_doc_id") >= doc_ids.start)
            & (F.col("first_doc_id") < doc_ids.stop)
        )
    # Set the partition count explicitly, or Spark would coalesce these few rows into a single task.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = blocks.repartitionByRange(
        num_partitions, "file", "block"
    ).sortWithinPartitions("file", "block")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    docs = map_batches(
        partitioned, _read_blocks, schema, files.qualify_path(spark, f"{folder}/data")
    )
    return (
        docs
        if doc_ids is None
        else docs.filter(F.col("doc_id").between(doc_ids.start, doc_ids.stop - 1))
    )


def _tokenize(batches: Batches, tokenizer: Broadcast, end_id: int) -> Batches:
    """Yield each document's token ids and its token offset within the partition (``before``)."""
    token_offset = 0
    for chunk in tasks.chunk_text_batches(batches):
        ids, offsets = get_encoder(tokenizer).encode(chunk["text"], end_id)
        position_cols = {
            "doc_id": chunk["doc_id"],
            "part": chunk["part"],
            "before": token_offset + offsets[:-1],
        }
        yield pa.record_batch(
            position_cols
            | {"n_tokens": np.diff(offsets), "ids": tasks.to_binary(ids, offsets)}
        )
        token_offset += len(ids)


def _unpack_token_ids(batch: pa.RecordBatch) -> np.ndarray:
    """Return the batch's token ids as a flat array, inferring their vocabulary-dependent integer width."""
    data, _ = tasks.from_binary(batch["ids"], np.uint8)
    return data.view(f"<u{len(data) // pc.sum(batch['n_tokens']).as_py()}")


def _build_frequency_table(tokenized: DataFrame) -> rans.FrequencyTable:
    """Build the corpus-wide frequency table. Collects one count per token id to the driver."""
    partial_counts = map_batches(
        tokenized.select("n_tokens", "ids"), _count_token_ids, "id long, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return rans.FrequencyTable.from_counts(
        np.bincount(totals["id"].to_numpy(), totals["count"].to_numpy(), 1)
    )


def _count_token_ids(batches: Batches) -> Batches:
    counts = np.zeros(0, np.int64)
    for chunk in tasks.chunk_text_batches(batches, "ids"):
        new_counts = np.bincount(_unpack_token_ids(chunk), minlength=len(counts))
        new_counts[: len(counts)] += counts
        counts = new_counts
    yield pa.record_batch({"id": np.flatnonzero(counts), "count": counts[counts > 0]})


def _compute_partition_offsets(tokenized: DataFrame) -> np.ndarray:
    """Return each partition's starting token offset. Collects one sum per shuffle partition to the driver."""
    totals = dict(tokenized.groupBy("part").agg(F.sum("n_tokens")).collect())
    return tasks.lengths_to_offsets(
        [totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))]
    )


def _write_files(
    batches: Batches, folder: str, shared: Broadcast, block_tokens: int
) -> Batches:
    """Write one file per contiguous range of the corpus. A task may receive several ranges, in any order."""
    table_bytes, partition_offsets = shared.value
    tokens_written = 0

    def compute_range_key(block: tuple[int, pa.RecordBatch]) -> int:
        nonlocal tokens_written
        gap, tokens_written = (
            block[0] - tokens_written,
            tokens_written + pc.sum(block[1]["n_tokens"]).as_py(),
        )
        return gap

    for _, blocks in groupby(
        _iter_document_blocks(batches, partition_offsets, block_tokens),
        compute_range_key,
    ):
        yield _write_file(blocks, folder, table_bytes)


def _write_file(
    blocks: Iterator[tuple[int, pa.RecordBatch]], folder: str, table_bytes: bytes
) -> pa.RecordBatch:
    first_block = next(blocks)
    table = rans.FrequencyTable.from_bytes(table_bytes)
    name = f"{first_block[0]:019}-{uuid.uuid4().hex}.rans"
    index = b""
    block_rows = []
    with tasks.create_file(folder, name) as file:
        file.write(MAGIC + _COUNT.pack(len(table_bytes)) + table_bytes)
        for block_id, (start, docs) in enumerate(chain([first_block], blocks)):
            block, doc_id_bounds = (
                _encode_block(docs, table),
                pc.min_max(docs["doc_id"]).as_py(),
            )
            index += _INDEX_ENTRY.pack(file.tell(), len(block), start)
            block_rows.append((block_id, doc_id_bounds["min"], doc_id_bounds["max"]))
            file.write(block)
        file.write(index + _FOOTER.pack(len(block_rows), zlib.crc32(index), MAGIC))
    columns = [
        pa.repeat(name, len(block_rows)),
        *(pa.array(column, pa.int64()) for column in zip(*block_rows)),
    ]
    return pa.record_batch(columns, ["file", "block", "first_doc_id", "last_doc_id"])


def _iter_document_blocks(
    batches: Batches, partition_offsets: np.ndarray, block_tokens: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the starting token offset and the rows of each block of consecutive documents."""
    for batch in tasks.coalesce_batches(batches, 8 * block_tokens):
        lengths = batch["n_tokens"].to_numpy()
        starts = (
            partition_offsets[batch["part"].to_numpy()] + batch["before"].to_numpy()
        )
        for run_start, run_end in pairwise(
            tasks.find_run_offsets(starts - tasks.lengths_to_offsets(lengths)[:-1])
        ):
            for span in tasks.slice_by_size(lengths[run_start:run_end], block_tokens):
                yield int(starts[run_start + span.start]), batch[run_start:run_end][
                    span
                ]


def _encode_block(docs: pa.RecordBatch, table: rans.FrequencyTable) -> bytes:
    directory = np.empty(len(docs), _DIRECTORY_DTYPE)
    directory["doc_id"] = docs["doc_id"].fill_null(0).to_numpy()
    directory["has_id"] = docs["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    directory["n_tokens"] = docs["n_tokens"].to_numpy()
    dir_bytes = directory.tobytes()
    return (
        _DIRECTORY_HEADER.pack(len(docs), zlib.crc32(dir_bytes))
        + dir_bytes
        + rans.encode(_unpack_token_ids(docs), table)
    )


def _read_blocks(batches: Batches, folder: str) -> Batches:
    block_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for name, blocks in groupby(block_rows, itemgetter("file")):
        with tasks.open_file(folder, name) as file:
            yield from read_file(file, map(itemgetter("block"), blocks))


def read_file(file: pa.NativeFile, block_ids: Iterable[int] | None = None) -> Batches:
    """Yield the documents in the given blocks of a file (all blocks by default). Needs no external metadata."""
    footer_offset = file.size() - _FOOTER.size
    num_blocks, checksum, magic = _FOOTER.unpack(
        file.read_at(_FOOTER.size, footer_offset)
    )
    if not magic == file.read_at(len(MAGIC), 0) == MAGIC:
        raise ValueError("This is no whole token file")
    index = file.read_at(
        num_blocks * _INDEX_ENTRY.size, footer_offset - num_blocks * _INDEX_ENTRY.size
    )
    if zlib.crc32(index) != checksum:
        raise ValueError("A file's index does not match its checksum")
    (table_size,) = _COUNT.unpack(file.read_at(_COUNT.size, len(MAGIC)))
    table = rans.FrequencyTable.from_bytes(
        file.read_at(table_size, len(MAGIC) + _COUNT.size)
    )
    for block_id in range(num_blocks) if block_ids is None else block_ids:
        byte_offset, size, start = _INDEX_ENTRY.unpack_from(
            index, block_id * _INDEX_ENTRY.size
        )
        yield _decode_block(file.read_at(size, byte_offset), start, table)


def _decode_block(
    block: bytes, start: int, table: rans.FrequencyTable
) -> pa.RecordBatch:
    num_docs, checksum = _DIRECTORY_HEADER.unpack_from(block)
    dir_end = _DIRECTORY_HEADER.size + num_docs * _DIRECTORY_DTYPE.itemsize
    if zlib.crc32(dir_bytes := block[_DIRECTORY_HEADER.size : dir_end]) != checksum:
        raise ValueError("A block's directory does not match its checksum")
    directory = np.frombuffer(dir_bytes, _DIRECTORY_DTYPE)
    offsets = tasks.lengths_to_offsets(directory["n_tokens"])
    return pa.record_batch(
        {
            "doc_id": pa.array(directory["doc_id"].copy(), mask=~directory["has_id"]),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": tasks.to_binary(rans.decode(block[dir_end:], table), offsets),
        }
    )
