"""Test trie-based spelling variant matching against an all-pairs comparison. The misspellings are synthetic."""

import random
from collections import Counter
from os.path import commonprefix

import pyarrow as pa
import pytest

from awardlens.llm import trie_nodes
from awardlens.llm.spelling_variants import group_variants, extract_word_occurrences
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows, frame, collect_sorted_tuples


@pytest.fixture(scope="module")
def many_ranges(spark):
    """Return a session with AQE partition coalescing and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def is_one_edit_apart(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (left[1:] in (right, right[1:]) or left == right[1:])


def brute_force(counts: dict[str, int], dominance: int) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    dominant_forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(dominant_forms[word]) if word in dominant_forms else word

    return [
        (
            word,
            dominant_forms.get(word),
            find_root(word),
            count,
            len(neighbours[word]),
            counts.get(dominant_forms.get(word)),
        )
        for word, count in counts.items()
    ]


def test_prefixes_map_one_to_one_to_nodes_across_partitions_and_chunks(many_ranges):
    rng = random.Random(0)
    keys = {
        "common-" * 30 + "".join(rng.choices("aé字", k=rng.randrange(13)))
        for _ in range(60_000)
    } | {"c", "d"}
    trie = trie_nodes.build_trie(
        frame(many_ranges, "key string", [(key,) for key in keys])
    )
    batch = pa.concat_batches(trie.rows.toArrow().sort_by("terminal").to_batches())
    assert batch["key"].to_pylist() == sorted(keys) and len(trie.inherited.value) == 7
    nodes, offsets = trie_nodes.paths(batch, trie.inherited)
    prefix_node_pairs = {
        (key[: depth + 1], nodes[start + depth])
        for key, start in zip(sorted(keys), offsets)
        for depth in (0, *range(208, len(key)))
    }
    assert (
        len(prefix_node_pairs)
        == len(dict(prefix_node_pairs))
        == len({node for _, node in prefix_node_pairs})
    )


def test_matches_brute_force_on_dense_vocabulary(many_ranges):
    rng = random.Random(1)
    words = {
        "".join(rng.choices("aab😀～", k=rng.randrange(1, 7))) for _ in range(1500)
    }
    counts = {word: rng.choice([1, 1, 1, 2, 4, 4, 8, 16, 32]) for word in sorted(words)}
    occurrences_df = frame(
        many_ranges,
        "word string",
        [(word,) for word in [*Counter(counts).elements(), None, ""]],
    )
    assert_same_rows(
        collect_sorted_tuples(group_variants(occurrences_df, 1, 1, 2)),
        brute_force(counts, 2),
    )


def test_resolves_canonical_forms_with_ties_chains_and_edge_cases(spark):
    long_word = "ab" * 50_000
    texts = [
        "Contract " * 2000,
        "contrakt," * 200,
        "kontrakt1" * 20,
        "kontrak kontrak once-only-word",
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "Émissions émissions " * 20,
        "amissions",
        "amissions",
        f"{long_word} " * 20,
        f"{long_word}b {long_word}B",
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [(None if len(text or "") == 9 else 1, text) for text in texts]
        )
    )
    assert collect_sorted_tuples(
        group_variants(with_conflicting_columns(extract_word_occurrences(docs_df)))
    ) == [
        (long_word, None, long_word, 20, 1, None),
        (f"{long_word}b", long_word, long_word, 2, 1, 20),
        ("amissions", "Émissions", "Émissions", 2, 2, 20),
        ("contract", None, "contract", 2000, 1, None),
        ("contrakt", "contract", "contract", 200, 2, 2000),
        ("kontrak", "kontrakt", "contract", 2, 1, 20),
        ("kontrakt", "contrakt", "contract", 20, 2, 200),
        ("Émissions", None, "Émissions", 20, 2, None),
        ("émissions", None, "émissions", 20, 2, None),
    ]


def test_empty_input_returns_no_rows_and_dominance_must_exceed_one(spark):
    occurrences_df = extract_word_occurrences(documents(spark, []))
    assert group_variants(occurrences_df).collect() == []
    with pytest.raises(ValueError, match="above 1"):
        group_variants(occurrences_df, dominance=1)
