"""Encode a text column to token ids and decode ids back to text, without a shuffle.

Each task indexes the distinct pre-tokenized pieces of its partition in size-bounded batches, so
BPE merges run once per distinct word in a batch. No state is kept between tasks.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.llm import tasks
from awardlens.llm.bpe.pair_index import apply_merges
from awardlens.llm.bpe.pieces import find_piece_boundaries
from awardlens.llm.bpe.vocabulary import Vocabulary, read_vocabulary

# Bytes of text per pair index. Each merge rank is applied once per index, so larger values are faster.
INDEX_BYTES = 8 * 1024 * 1024
# Number of bytes pre-tokenized, or ids decoded, per slice.
_SLICE_BYTES = 512 * 1024


def with_token_ids(
    docs: DataFrame,
    tokenizer_file: str,
    match_special: bool = True,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Tokenize ``text`` of any length into an ``ids`` column, with no added tokens, truncation or padding.

    Special tokens map to their ids, or are encoded as ordinary text if ``match_special`` is false.
    Null or empty text yields no ids, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded
    independently, so duplicates are preserved and empty input gives empty output. All other
    columns pass through; an existing ``ids`` column is replaced.
    """
    broadcast_vocab = _share(docs.sparkSession, tokenizer_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        special_ids = broadcast_vocab.value.special_ids if match_special else {}
        for slices in _iter_slice_groups(batches, index_bytes):
            yield from encode_slices(slices, broadcast_vocab.value, special_ids)

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for each filter on the ids.
    return docs.withColumn(
        "ids", encode.asNondeterministic()(F.make_valid_utf8("text"))
    )


def with_decoded_text(
    df: DataFrame, tokenizer_file: str, skip_special: bool = False
) -> DataFrame:
    """Decode ``ids`` lists of any length into a ``decoded`` text column.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD. Duplicates are preserved and empty input gives empty output. All
    other columns pass through; an existing ``decoded`` column is replaced.
    """
    broadcast_vocab = _share(df.sparkSession, tokenizer_file)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        spans = tasks.slice_by_size(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), _SLICE_BYTES
        )
        texts = [
            text
            for span in spans
            for text in decode_id_lists(
                id_lists[span], broadcast_vocab.value, skip_special
            )
        ]
        return pa.array(texts, pa.string())

    return df.withColumn("decoded", decode("ids"))


def _share(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    tasks.ship_package(spark)
    return spark.sparkContext.broadcast(read_vocabulary(tokenizer_file))


def _iter_slice_groups(
    batches: Iterable[pa.Array], index_bytes: int
) -> Iterator[list[pa.Array]]:
    """Slice the text batches and yield the slices in groups of about ``index_bytes``."""
    buffer, buffered_bytes = [], 0
    for texts in batches:
        for span in tasks.slice_texts(texts, min(_SLICE_BYTES, index_bytes)):
            buffer.append(texts[span])
            if (buffered_bytes := buffered_bytes + buffer[-1].nbytes) >= index_bytes:
                yield buffer
                buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


class _PretokenizedTexts(NamedTuple):
    """The pieces of text ``i`` are ``pieces[offsets[i]:offsets[i + 1]]``."""

    pieces: pa.Array
    offsets: np.ndarray


def _pretokenize(
    texts: pa.Array, char_classes: np.ndarray, special_tokens: Iterable[bytes]
) -> _PretokenizedTexts:
    """Split texts into pieces. A special token is one piece, and the text on each side is split independently."""
    data, offsets = tasks.from_binary(texts, np.uint8)
    special_spans = []
    if pattern := b"|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    ):
        finditer = re.compile(pattern).finditer
        special_spans = [
            match.span()
            for start, end in zip(offsets, offsets[1:])
            for match in finditer(data, start, end)
        ]
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = is_text_boundary[np.array(special_spans, np.int64)] = (
        True
    )
    is_piece_boundary = find_piece_boundaries(data, is_text_boundary, char_classes)
    for start, end in special_spans:
        is_piece_boundary[start + 1 : end] = False
    piece_offsets = np.flatnonzero(is_piece_boundary)
    return _PretokenizedTexts(
        tasks.to_binary(data, piece_offsets), piece_offsets.searchsorted(offsets)
    )


def encode_slices(
    slices: list[pa.Array], vocabulary: Vocabulary, special_ids: dict[bytes, int]
) -> Iterator[pa.ListArray]:
    """Yield the token ids of each text slice, using one pair index over the distinct pieces of all slices."""
    pretokenized = [
        _pretokenize(texts, vocabulary.classes, special_ids) for texts in slices
    ]
    # Put special tokens first in the dictionary so they can be skipped when merging.
    piece_arrays = [
        pa.array(list(special_ids), pa.binary()),
        *(batch.pieces for batch in pretokenized),
    ]
    encoded = pa.chunked_array(piece_arrays).dictionary_encode().combine_chunks()
    data, offsets = tasks.from_binary(encoded.dictionary[len(special_ids) :], np.uint8)
    merged = tasks.to_binary(
        *apply_merges(vocabulary.byte_ids[data], offsets, vocabulary.merges)
    )
    special = tasks.to_binary(
        np.fromiter(special_ids.values(), np.int32), np.arange(len(special_ids) + 1)
    )
    ids_by_piece = pa.concat_arrays([special, merged])

    start = len(special_ids)
    for batch in pretokenized:
        ids, offsets = tasks.from_binary(
            ids_by_piece.take(encoded.indices.slice(start, len(batch.pieces))), np.int32
        )
        yield pa.ListArray.from_arrays(offsets[batch.offsets].astype(np.int32), ids)
        start += len(batch.pieces)


def decode_id_lists(
    id_lists: pa.ListArray, vocabulary: Vocabulary, skip_special: bool
) -> list[str]:
    """Decode each list of token ids to a string."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    skip_mask = (ids < 0) | (ids >= len(vocabulary.spellings))
    if skip_special:
        skip_mask |= np.isin(ids, list(vocabulary.special_ids.values()))
    data, offsets = tasks.from_binary(
        vocabulary.spellings.take(pa.array(ids, mask=skip_mask)), np.uint8
    )
    text_offsets = offsets[
        tasks.lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ]
    return [
        text.decode(errors="replace")
        for text in tasks.to_binary(data, text_offsets).to_pylist()
    ]
