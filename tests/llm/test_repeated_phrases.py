"""Test substring deduplication against a brute-force reference implementation."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from awardlens.llm import repeated_phrases, repeated_windows
from awardlens.llm.repeated_phrases import remove_repeated_phrases
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, frame, collect_sorted_tuples


def brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    def iter_windows(doc_id, words):
        starts = range(len(words) - window_size + 1) if doc_id is not None else ()
        return (
            ((doc_id, start), " ".join(words[start : start + window_size]))
            for start in starts
        )

    first_seen = {}
    for doc_id, text in rows:
        for position, phrase in iter_windows(doc_id, split_words(text)):
            first_seen[phrase] = min(position, first_seen.get(phrase, position))
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            position[1]
            for position, phrase in iter_windows(doc_id, words)
            if first_seen[phrase] < position
        ]
        removed_indices = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                [word for i, word in enumerate(words) if i not in removed_indices],
            )
        )
    return results


def assert_matches_brute_force(spark, rows, window_size, **options):
    result_rows = remove_repeated_phrases(
        with_conflicting_columns(documents(spark, rows)), window_size, **options
    ).collect()
    assert_conflicting_columns_preserved(result_rows)
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result_rows
    ]
    assert_same_rows(actual, brute_force(rows, window_size))


def test_matches_brute_force_on_duplicate_passages_and_edge_cases(spark):
    passage = generate_text(1, 700)
    long_word_text = " ".join(letter * 9000 for letter in "abcdefghijklmnopqrstu")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (50, f"{generate_text(2, 40)}\n{passage}"),
        (20, passage),
        (20, passage),
    ]
    rows += [
        (21, generate_text(3, 19)),
        (22, generate_text(3, 19)),
        (23, generate_text(4, 20)),
        (24, generate_text(4, 20)),
        (25, generate_text(4, 20).upper()),
    ]
    rows += [
        (26, "ha " * 5000),
        (27, long_word_text),
        (28, long_word_text),
        (29, "x" + long_word_text),
        (30, generate_text(5, 30)),
        (30, passage[300:900]),
    ]
    rows += [
        (-3, f"{generate_text(6, 70_000)} {generate_text(7, 25)}"),
        (31, f"{generate_text(7, 25)} {generate_text(6, 70_000)}"),
    ]
    rows += [
        (100 + i, f"{generate_text(100 + i, i % 9)} {generate_text(8, 30)}")
        for i in range(300)
    ]
    assert_matches_brute_force(spark, rows, 20)


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 500), (4, 8), (9, 2)])
def test_overlapping_repeats_across_many_buckets_and_automata(
    spark, window, vocabulary
):
    rng = random.Random(window)
    rows = [
        (rng.randrange(150), generate_text(seed, rng.randrange(60), vocabulary))
        for seed in range(120)
    ]
    assert_matches_brute_force(
        spark, rows, window, automaton_chars=500, bucket_bytes=700
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c"),
        (2, " one\ttwo a  b\nc\n\nthree "),
        (3, "a b c\nend"),
        (4, "start\na b c"),
        (5, "a b c\n"),
    ]
    assert collect_sorted_tuples(
        remove_repeated_phrases(documents(spark, [*rows, (6, None)]), 3),
        "doc_id",
        "text",
        "removed",
    ) == [
        (1, "a b c", []),
        (2, " one\ttwo\n\nthree ", [(2, 5)]),
        (3, "end", [(0, 3)]),
        (4, "start", [(1, 4)]),
        (5, "", [(0, 3)]),
        (6, None, []),
    ]


def test_fingerprint_collision_does_not_remove_text(spark, monkeypatch):
    collision_df = frame(
        spark, "source_id long, doc_id long, start long, length long", [(1, 2, 0, 3)]
    )
    monkeypatch.setattr(repeated_phrases, "repeat_chains", lambda *_: collision_df)
    cleaned_df = remove_repeated_phrases(
        documents(spark, [(1, "a b c"), (2, "a b cd")]), 3
    )
    assert collect_sorted_tuples(cleaned_df, "n_removed") == [(0,), (0,)]


def test_passage_in_every_document_does_not_skew_source_id(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(0, 20)) for doc_id in range(3000)], partitions=6
    )
    link_counts_df = (
        repeated_windows.repeat_chains(docs_df, 20).groupBy("source_id").count()
    )
    assert tuple(link_counts_df.agg(F.sum("count"), F.max("count")).first()) == (
        2999,
        2,
    )


def test_oversized_bucket_is_matched_in_chunks(monkeypatch):
    monkeypatch.setattr(repeated_windows, "_CHUNK_BYTES", 3)
    monkeypatch.setattr(repeated_windows, "_HELD_WINDOWS", 2)
    input_batches = (
        pa.record_batch({"doc_id": [doc_id], "text": ["a b"]})
        for doc_id in random.Random(0).sample(range(20), 20)
    )
    match_batches = repeated_windows._match_windows(
        repeated_windows._fingerprint_windows(input_batches, window=2, buckets=1),
        buckets=1,
    )
    links = pa.Table.from_batches(
        repeated_windows._build_chains(match_batches, window=2)
    ).to_pylist()
    assert sorted(link["doc_id"] for link in links) == list(range(1, 20))
    assert all(link["source_id"] < link["doc_id"] for link in links)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_phrases(documents(spark, [])).collect() == []
