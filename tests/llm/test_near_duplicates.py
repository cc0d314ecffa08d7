"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from awardlens.llm import lsh_forest, prefix_filter, shingles, tiles
from awardlens.llm.lsh_forest import Forest
from awardlens.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_tuples

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text: str | None, shingle_size: int) -> set:
    words = split_words((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_similar_pairs(rows: list[tuple], shingle_size: int) -> set[tuple]:
    shingle_sets = [
        (doc_id, doc_shingles)
        for doc_id, text in rows
        if doc_id is not None and (doc_shingles := shingle_set(text, shingle_size))
    ]
    return {
        (min(left_id, right_id), max(left_id, right_id))
        for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2)
        if 5 * min(len(left_set), len(right_set))
        >= 4 * max(len(left_set), len(right_set))
        and 9 * len(left_set & right_set) >= 4 * (len(left_set) + len(right_set))
    }


def find_connected_components(rows: list[tuple], edges) -> dict:
    components = {doc_id: doc_id for doc_id, _ in rows}
    for edge in edges:
        low, high = sorted(components[vertex] for vertex in edge)
        components = (
            {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
            if low < high
            else components
        )
    return components


def brute_force(rows: list[tuple], shingle_size: int) -> list[tuple]:
    components = find_connected_components(rows, find_similar_pairs(rows, shingle_size))
    return [
        (
            doc_id,
            len(shingle_set(text, shingle_size)),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, text in rows
    ]


def edited(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_near_threshold_docs() -> list[tuple]:
    """Generate edited copies of one text so that some pairs meet the similarity threshold and many fall just below."""
    return [(i, edited(generate_text(0, 100), 2 + i % 4, i)) for i in range(250)]


def make_templated_docs(num_docs: int, num_slots: int) -> list[tuple]:
    """Generate synthetic documents from one template, setting every tenth word to one of three values."""
    words = generate_text(0, 10 * num_slots).split()
    rng = random.Random(num_slots)
    return [
        (
            doc_id,
            " ".join(
                f"value{rng.randrange(3)}" if pos % 10 == 5 else word
                for pos, word in enumerate(words)
            ),
        )
        for doc_id in range(num_docs)
    ]


def sets_of(spark, rows: list[tuple]):
    shingle_sets_df = shingles.build_shingle_sets(documents(spark, rows), 4)
    return shingle_sets_df.withColumns(
        {"size": F.size("shingles"), "component": F.col("doc_id"), "family": F.lit(0)}
    )


def test_groups_match_brute_force_for_injected_duplicates_and_edge_cases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, "one"),
        (20, "ONE"),
        (21, "É"),
        (22, "é"),
        (23, "a b"),
        (24, "a  B\n"),
    ]
    rows += [
        (30, generate_text(1, 103)),
        (31, generate_text(1, 83)),
        (32, generate_text(2, 103)),
        (33, generate_text(2, 82)),
    ]
    rows += [
        (40, generate_text(3, 50)),
        (40, generate_text(3, 50)),
        (41, generate_text(3, 50)),
        (41, generate_text(4, 50)),
        (42, generate_text(4, 51)),
    ]
    rows += [
        (-1, generate_text(5, 60_000)),
        (2**40, edited(generate_text(5, 60_000), 500, 0)),
    ]
    rows += [
        (100 - step, " ".join(generate_text(6, 400).split()[8 * step :][:100]))
        for step in range(30)
    ]
    groups_df = group_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), 4
    )
    assert_same_rows(collect_sorted_tuples(groups_df), brute_force(rows, 4))


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcast"])
def test_groups_match_brute_force_with_oversized_lsh_regions(request, session):
    rows = make_near_threshold_docs()
    shallow_forest = Forest(trees=10, min_depth=1, max_depth=1, region_size=2)
    groups_df = group_near_duplicates(
        documents(request.getfixturevalue(session), rows), 4, forest=shallow_forest
    )
    assert_same_rows(collect_sorted_tuples(groups_df), brute_force(rows, 4))


@pytest.mark.parametrize("ranked_shingles", [10_000, 200, 20])
def test_prefix_filter_keeps_near_duplicates_and_prunes_partial_overlaps(
    spark, ranked_shingles
):
    shared_passage_rows = [
        (i, f"{generate_text(0, 20)} {generate_text(i, 80)}") for i in range(1000, 1100)
    ]
    rows = make_near_threshold_docs() + shared_passage_rows
    prefixes_df = prefix_filter.compute_prefixes(
        sets_of(spark, rows), Fraction(4, 5), ranked_shingles
    )
    candidate_ids = {
        row.doc_id
        for row in prefix_filter.find_candidate_documents(
            prefixes_df, Fraction(4, 5)
        ).collect()
    }
    assert (
        set()
        < {doc_id for pair in find_similar_pairs(rows, 4) for doc_id in pair}
        <= candidate_ids
    )
    assert ranked_shingles < 100 or max(candidate_ids) < 1000


def test_groups_match_brute_force_for_templated_documents(spark):
    rows = make_templated_docs(500, 20)
    expected = brute_force(rows, 4)
    assert 0 < sum(not is_representative for *_, is_representative in expected) < 100
    assert_same_rows(
        collect_sorted_tuples(group_near_duplicates(documents(spark, rows), 4)),
        expected,
    )


@pytest.mark.parametrize("block_shingles", [10_000, tiles.BLOCK_SHINGLES])
def test_spanning_edges_preserve_connected_components(spark, block_shingles):
    rows = make_near_threshold_docs() + [
        (1000 + doc_id, text) for doc_id, text in make_templated_docs(300, 12)
    ]
    rows += [
        (2000, generate_text(1, 103)),
        (2001, generate_text(1, 83)),
        (2002, generate_text(2, 103)),
        (2003, generate_text(2, 82)),
        (2004, "one"),
    ]
    edges = collect_sorted_tuples(
        tiles.find_spanning_edges(sets_of(spark, rows), Fraction(4, 5), block_shingles)
    )
    expected = find_similar_pairs(rows, 4)
    assert {tuple(sorted(edge)) for edge in edges} <= expected
    assert find_connected_components(rows, edges) == find_connected_components(
        rows, expected
    )


def test_spanning_edge_count_is_linear_in_group_size(spark):
    shingle_sets_df = sets_of(
        spark, [(i, f"{generate_text(0, 100)} {i}") for i in range(1000)]
    )
    assert (
        999 <= tiles.find_spanning_edges(shingle_sets_df, Fraction(4, 5)).count() < 2000
    )


def test_largest_component_is_not_compared_with_itself(spark):
    shingle_sets_df = sets_of(spark, make_templated_docs(1000, 10)).withColumn(
        "component", F.least("doc_id", F.lit(5))
    )
    assert (
        tiles.assign_tiles(shingle_sets_df, 10_000).filter("component = 5").count()
        == 995
    )


def test_bitmap_filter_prunes_most_pairs_without_false_negatives(spark):
    rows = make_templated_docs(120, 20) + [
        (1000 + length, generate_text(1, length)) for length in range(100, 170, 3)
    ]
    bitmaps_df = sets_of(spark, rows).select("doc_id", "bitmap", "size")
    pairs_df = bitmaps_df.toDF("a", "a_bitmap", "a_size").join(
        bitmaps_df.toDF("b", "b_bitmap", "b_size"), F.col("a") < F.col("b")
    )
    candidate_pairs = set(
        collect_sorted_tuples(shingles.filter_pairs_by_bitmap(pairs_df, Fraction(4, 5)))
    )
    assert (
        set() < find_similar_pairs(rows, 4) <= candidate_pairs
        and len(candidate_pairs) < len(rows) ** 2 / 40
    )


def test_lsh_candidate_count_is_linear_in_group_size(spark):
    forest = Forest(trees=4)
    docs_df = documents(
        spark, [(i, f"{generate_text(0, 100)} {i}") for i in range(3000)]
    )
    candidates_df, _ = lsh_forest.search(
        shingles.compute_minhash_sketches(docs_df, 4, forest.digits),
        forest,
        Fraction(4, 5),
    )
    assert 2999 <= candidates_df.count() <= 3000 * forest.trees


def test_minhash_match_rate_approximates_jaccard_similarity(spark):
    sketches = shingles.compute_minhash_sketches(
        documents(spark, [(1, generate_text(0, 1003)), (2, generate_text(0, 803))]),
        4,
        10_000,
    ).collect()
    matches = np.equal(
        *(np.frombuffer(row.signature, shingles.SIGNATURE_DTYPE) for row in sketches)
    )
    assert matches.mean() == pytest.approx(0.8, abs=0.02)
    assert matches.reshape(-1, 5).all(axis=1).mean() == pytest.approx(0.8**5, abs=0.04)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (2, generate_text(0, 100)),
        (2, generate_text(0, 100)),
        (3, generate_text(0, 101)),
        (None, generate_text(0, 100)),
        (4, None),
        (5, None),
    ]
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_conflicting_columns_preserved(deduplicated_rows)
    assert_same_rows([row[:2] for row in deduplicated_rows], [rows[0], *rows[3:]])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
