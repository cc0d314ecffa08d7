"""Pack documents into training sequences with little padding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.llm import differencing, tasks
from awardlens.llm.tasks import Batches, map_batches
from awardlens.llm.tokenizing import WORD_CACHE_SIZE, get_encoder, broadcast_tokenizer
from awardlens.llm.words import expand_counts

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# Number of pieces bin-packed together. Each is shorter than a sequence, which bounds task memory.
PIECES_PER_GROUP = 4096

_SEQUENCE_BITS = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    padding: float | None = 0.005,
    end_id: int = 1,
    group_pieces: int = PIECES_PER_GROUP,
    remembered_words: int = WORD_CACHE_SIZE,
) -> DataFrame:
    """Tokenize and pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    A document consists of its token ids followed by ``end_id``, for a total of ``doc_tokens``. Each
    full-length piece of a long document gets its own sequence, and the remainder is packed with the
    short documents by Karmarkar-Karp differencing. Some pieces are split again to bring the padding
    ratio down to about ``padding``; ``padding=None`` disables this and leaves a few percent. A piece
    holds ``length`` tokens from ``start`` in its document, as little-endian 32-bit ``ids``, and is
    placed at ``offset`` in sequence ``sequence_id``.

    Each input partition is packed independently, so there is no shuffle and a task retry affects no
    other task. Sequence ids are unique but not consecutive. ``remembered_words`` is the word cache
    size; lowering it saves memory at the cost of speed and does not change the output.

    A null or empty text produces only ``end_id``. Every row is packed, including those with null or
    duplicate ids. Other columns are ignored, and empty input returns no rows.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), "text", F.spark_partition_id()
    ).toDF("doc_id", "text", "part")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file, remembered_words)
    # Sort for determinism: a retried task may receive its rows in a different order but must build the same sequences.
    sorted_rows = rows.sortWithinPartitions("doc_id", "text")
    return map_batches(
        sorted_rows,
        _pack_batches,
        PIECE_SCHEMA,
        tokenizer,
        capacity,
        padding,
        end_id,
        group_pieces,
    )


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble each sequence's ``ids``, padded to ``capacity``, with the ``doc_ids`` and ``lengths`` of its pieces."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(
                concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _pack_batches(
    batches: Batches,
    tokenizer: Broadcast,
    capacity: int,
    padding: float | None,
    end_id: int,
    group_pieces: int,
) -> Batches:
    pieces = (
        _split_into_pieces(chunk, tokenizer, capacity, end_id)
        for chunk in tasks.chunk_text_batches(batches)
    )
    num_sequences = 0
    for group, sequence_indices in _assign_sequences(
        pieces, capacity, padding, group_pieces
    ):
        order = np.argsort(sequence_indices, kind="stable")
        group = group.take(order)
        sequence_indices = sequence_indices[order]
        group_offsets = tasks.lengths_to_offsets(group["length"].to_numpy())
        sequence_ids = (
            (group["part"][0].as_py() << _SEQUENCE_BITS)
            + num_sequences
            + sequence_indices
        )
        offsets = (
            group_offsets[:-1]
            - group_offsets[np.searchsorted(sequence_indices, sequence_indices)]
        )
        yield group.drop_columns("part").append_column(
            "sequence_id", sequence_ids
        ).append_column("offset", offsets)
        num_sequences += sequence_indices[-1] + 1


def _split_into_pieces(
    docs: pa.RecordBatch, tokenizer: Broadcast, capacity: int, end_id: int
) -> pa.RecordBatch:
    token_ids, offsets = get_encoder(tokenizer).encode(docs["text"], end_id)
    token_counts = np.diff(offsets)
    doc_indices, piece_indices = expand_counts(-(-token_counts // capacity))
    lengths = np.minimum(token_counts[doc_indices] - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": tasks.to_binary(
                token_ids.astype("<u4"), tasks.lengths_to_offsets(lengths)
            ),
            "doc_tokens": token_counts[doc_indices],
            "part": docs["part"].take(doc_indices),
        }
    )


def _assign_sequences(
    pieces: Batches, capacity: int, padding: float | None, group_pieces: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield groups of pieces, along with each piece's sequence index within its group."""

    def pack_group(group: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        splits = differencing.pack_with_splits(
            group["length"].to_numpy(), capacity, padding
        )
        split_columns = {
            "start": group["start"].to_numpy()[splits.items] + splits.skipped,
            "length": splits.sizes,
            "ids": tasks.to_binary(
                tasks.from_binary(group["ids"], "<u4")[0],
                tasks.lengths_to_offsets(splits.sizes),
            ),
        }
        columns = {
            name: (
                split_columns[name]
                if name in split_columns
                else group[name].take(splits.items)
            )
            for name in group.schema.names
        }
        return pa.record_batch(columns), splits.windows

    buffer: list[pa.RecordBatch] = []
    for batch in pieces:
        is_full = batch["length"].to_numpy() == capacity
        if is_full.any():
            yield batch.filter(is_full), np.arange(is_full.sum())
        buffer.append(batch.filter(~is_full))
        while sum(map(len, buffer)) >= group_pieces:
            pending = pa.concat_batches(buffer)
            yield pack_group(pending[:group_pieces])
            buffer = [pending[group_pieces:]]
    if any(map(len, buffer)):
        yield pack_group(pa.concat_batches(buffer))
