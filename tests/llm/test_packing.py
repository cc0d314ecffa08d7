"""Tests for the largest differencing method (Karmarkar-Karp) and the sequence packing built on it."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from awardlens.llm.differencing import balance_partitions, pack, pack_with_splits
from awardlens.llm.packing import pack_documents, build_padded_sequences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    encode_with_eos,
    with_conflicting_columns,
)

TOKENIZER_FILE = "byte_bpe_50k.json"


def window_sums(sizes, num_windows: int) -> list[int]:
    return sorted(
        np.bincount(
            balance_partitions(np.array(sizes), num_windows), sizes, num_windows
        )
        .astype(int)
        .tolist()
    )


def test_differencing_matches_textbook_partitions():
    assert window_sums([8, 7, 6, 5, 4], 2) == [14, 16]
    assert window_sums([8, 7, 6, 5, 4], 3) == [8, 11, 11]


def test_differencing_matches_naive_tuple_merging():
    rng = np.random.default_rng(0)
    for num_windows in (1, 2, 3, 7, 20, 60):
        sizes = rng.integers(1, 10**12, 50).tolist()
        partial_sums = [[0] * (num_windows - 1) + [size] for size in sizes]
        while len(partial_sums) > 1:
            partial_sums.sort(key=lambda sums: sums[-1] - sums[0])
            partial_sums.append(
                sorted(map(sum, zip(partial_sums.pop(), reversed(partial_sums.pop()))))
            )
        assert window_sums(sizes, num_windows) == partial_sums[0]


@settings(deadline=None)
@given(st.lists(st.integers(1, 100), max_size=80))
def test_windows_are_non_empty_and_within_capacity(sizes):
    sums = np.bincount(pack(np.array(sizes, np.int64), 100), sizes)
    assert ((sums > 0) & (sums <= 100)).all()
    parts = pack_with_splits(np.array(sizes, np.int64), 100, 0.0)
    sums = np.bincount(parts.windows, parts.sizes)
    assert ((sums > 0) & (sums <= 100)).all()
    assert np.bincount(parts.items, parts.sizes).tolist() == sizes


def test_window_count_increases_until_items_fit():
    assert len(set(pack(np.full(1000, 51), 100))) == 1000
    assert len(set(pack(np.full(1000, 34), 100))) == 500


def test_padding_is_below_one_percent_for_typical_lengths():
    sizes = np.random.default_rng(0).lognormal(6.5, 1, 4000).astype(np.int64) % 2047 + 1
    parts = pack_with_splits(sizes, 2048, 0.005)
    assert sizes.sum() > 0.99 * 2048 * len(set(parts.windows))
    assert len(parts.items) < 1.2 * len(sizes)


@pytest.mark.parametrize("padding", [None, 0.005])
def test_every_token_is_packed_exactly_once(spark, padding):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (8, "twice"),
        (8, "twice"),
        (9, generate_text(0, 20_000)),
        (10, " a" * 127),
    ]
    rows += [(100 + i, generate_text(i, i)) for i in range(150)]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)),
        TOKENIZER_FILE,
        64,
        padding,
        group_pieces=20,
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()

    tokenized_docs = [
        (doc_id, encode_with_eos(TOKENIZER_FILE, text)) for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, len(token_ids), *indexed_token)
        for doc_id, token_ids in tokenized_docs
        for indexed_token in enumerate(token_ids)
    ) == Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    assert all(piece.start % 64 == 0 for piece in pieces) == (padding is None)

    sequences = defaultdict(bytes)
    for piece in pieces:
        assert (4 * piece.offset, 4 * piece.length) == (
            len(sequences[piece.sequence_id]),
            len(piece.ids),
        )
        sequences[piece.sequence_id] += piece.ids
    assert max(map(len, sequences.values())) == 4 * 64
    padded_sequences = {
        row.sequence_id: row.ids
        for row in build_padded_sequences(packed_df, 64, pad_id=7).collect()
    }
    assert padded_sequences == {
        sequence_id: (token_bytes + b"\7\0\0\0" * 64)[:256]
        for sequence_id, token_bytes in sequences.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, []), TOKENIZER_FILE).collect() == []
