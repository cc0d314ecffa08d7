"""Tests for pair-index BPE against the ``tokenizers`` library and a sequential merge implementation."""

import os
import random
import sys
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from awardlens.llm.bpe import coding, pieces
from awardlens.llm.bpe.pair_index import MergeTable, apply_merges
from awardlens.llm.bpe.vocabulary import read_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    frame,
    get_physical_plan,
    collect_sorted_tuples,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
# Fragments that exercise the pre-tokenization and special token rules.
FRAGMENTS = [
    *" \n\t\xa0　\x85\x1c''stmdlSaé字1²!😀́",
    "  ",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|",
    "|>",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(TOKENIZER_FILE)


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def apply_merges_sequentially(ids: list[int], rules: list[tuple]) -> list[int]:
    ranks = {rule[:2]: rank for rank, rule in enumerate(rules)}
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(ids)) if pair in ranks
    ]:
        rank, pos = min(candidates)
        ids = [*ids[:pos], rules[rank][2], *ids[pos + 2 :]]
    return ids


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=30), max_size=8),
    st.randoms(use_true_random=False),
)
def test_pair_index_matches_sequential_merges(words, rng):
    rules = [
        (rng.randrange(merged_id), rng.randrange(merged_id), merged_id)
        for merged_id in range(3, rng.randrange(3, 14))
    ]
    rules = list({rule[:2]: rule for rule in reversed(rules)}.values())
    rules.sort(key=lambda rule: rule[2])
    offsets = np.cumsum([0, *map(len, words)])
    ids, offsets = apply_merges(
        np.fromiter(chain(*words), np.int32), offsets, MergeTable.of(rules)
    )
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        apply_merges_sequentially(word, rules) for word in words
    ]


def test_batch_encoding_of_edge_cases_matches_individual_encoding(library, vocabulary):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(20_000)]
    slices = [pa.array(texts[:7]), pa.array([""]), pa.array(texts)[7:]]
    encoded = chain(
        *(
            ids.to_pylist()
            for ids in coding.encode_slices(slices, vocabulary, vocabulary.special_ids)
        )
    )
    assert list(encoded) == [
        encode_text(library, text) for text in [*texts[:7], "", *texts[7:]]
    ]


def test_pre_tokenization_matches_library_across_unicode_planes(library):
    classes = pieces.character_classes()
    transitions = np.flatnonzero(np.diff(classes))
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}"
        for code_point in {*transitions, *(transitions + 1), sys.maxunicode} - {0xD800}
    )
    data = text.encode()
    is_text_boundary = np.isin(np.arange(len(data) + 1), [0, len(data)])
    boundaries = np.flatnonzero(
        pieces.find_piece_boundaries(
            np.frombuffer(data, np.uint8), is_text_boundary, classes
        )
    )
    expected = [
        text[start:end]
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert [data[start:end].decode() for start, end in pairwise(boundaries)] == expected


@pytest.mark.parametrize("skip_special", [False, True])
def test_decoding_arbitrary_ids_matches_library(library, vocabulary, skip_special):
    rng = random.Random(0)
    candidate_ids = [*range(94, 260), 447, 8582, 1000, 50256, 50257, 10**6]
    id_lists = [rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(5000)]
    decoded = coding.decode_id_lists(
        pa.array(id_lists, pa.list_(pa.int32())), vocabulary, skip_special
    )
    assert decoded == library.decode_batch(id_lists, skip_special_tokens=skip_special)


@pytest.mark.parametrize("index_bytes", [100, coding.INDEX_BYTES])
def test_edge_case_rows_round_trip(spark, library, index_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        "a" * 100_001,
        " " * 5000 + "x",
    ]
    rows = [(None, "no id"), *((i // 2, text) for i, text in enumerate(texts))]
    encoded_df = coding.with_token_ids(
        with_conflicting_columns(documents(spark, rows)),
        TOKENIZER_FILE,
        index_bytes=index_bytes,
    )
    result = coding.with_decoded_text(encoded_df, TOKENIZER_FILE).collect()
    assert_conflicting_columns_preserved(result)
    assert_same_rows(
        [(row.doc_id, row.text, row.ids, row.decoded) for row in result],
        [
            (doc_id, text, encode_text(library, text), text or "")
            for doc_id, text in rows
        ],
    )


def test_handles_empty_tables_null_ids_and_invalid_utf8(spark, library):
    assert (
        coding.with_decoded_text(
            coding.with_token_ids(documents(spark, []), TOKENIZER_FILE), TOKENIZER_FILE
        ).collect()
        == []
    )
    ids_df = frame(
        spark,
        "ids array<long>, decoded int",
        [(None, 1), ([], 1), ([64, None, -1, 65], 1)],
    )
    assert collect_sorted_tuples(
        coding.with_decoded_text(ids_df, TOKENIZER_FILE), "decoded"
    ) == [("",), ("",), ("ab",)]
    # Deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.lit(b"<|endoftext|>\xf0\x9f").cast("string").alias("text")
    )
    expected_ids = [*encode_text(library, "<|endoftext"), *encode_text(library, "|>�")]
    assert collect_sorted_tuples(
        coding.with_token_ids(invalid_df, TOKENIZER_FILE, match_special=False), "ids"
    ) == [(expected_ids,)]


def test_encoding_runs_once_without_shuffle(spark, sample):
    encoded_df = coding.with_token_ids(
        spark.read.parquet(f"{sample}/documents.parquet"), TOKENIZER_FILE
    )
    plan = get_physical_plan(
        coding.with_decoded_text(encoded_df, TOKENIZER_FILE)
        .filter(F.size("ids") > 0)
        .select("ids", "decoded")
    )
    assert plan.count("encode(") == 1 and "Exchange" not in plan


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="normalizer"):
        read_vocabulary("word_bpe_49k.json")
    with pytest.raises(ValueError, match="later merge"):
        MergeTable.of([(0, 3, 4), (1, 2, 3)])
