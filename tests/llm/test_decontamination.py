"""Tests for SimHash windows, the Hamming index and benchmark contamination detection."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from awardlens.llm import simhash
from awardlens.llm.decontamination import (
    flag_contaminated,
    drop_contaminated,
    find_item_matches,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, collect_sorted_tuples

MULTI_BLOCK_SHAPES = [
    simhash.WindowShape(2, 3),
    simhash.WindowShape(4, 5),
    simhash.WindowShape(8, 3),
    simhash.WindowShape(12, 5),
]


def benchmark(spark, rows):
    return frame(spark, "item_id long, text string", rows)


def max_window_similarity(doc_words, item_words, items, shingle_size):
    """Compute the maximum weighted shingle containment of the item over all document windows by brute force."""

    def get_shingles(words):
        return {
            tuple(words[start : start + shingle_size])
            for start in range(len(words) - shingle_size + 1)
        }

    counts = Counter(shingle for item in items for shingle in get_shingles(item))
    item_shingles = get_shingles(item_words)
    window_size = len(item_words) + 2 * shingle_size
    overlaps = (
        item_shingles & get_shingles(doc_words[start : start + window_size])
        for start in range(len(doc_words))
    )
    return max(
        sum(1 / counts[shingle] for shingle in overlap) for overlap in overlaps
    ) / sum(1 / counts[shingle] for shingle in item_shingles)


@pytest.mark.parametrize(
    "shapes",
    [
        simhash.WINDOW_SHAPES,
        [simhash.WindowShape(1, 1), simhash.WindowShape(1, 4)],
        MULTI_BLOCK_SHAPES,
    ],
)
def test_fingerprint_is_bitwise_majority_of_window(spark, shapes):
    rng = random.Random(0)
    features = [rng.randrange(-(2**63), 2**63) for _ in range(131)] + [-1] * 130
    features_df = frame(spark, "features array<long>", [(features,), ([],), (None,)])
    expected = []
    for shape in shapes:
        for start in range(0, len(features) - shape.size + 1, shape.stride):
            bit_counts = [
                sum(value >> bit & 1 for value in features[start : start + shape.size])
                for bit in range(64)
            ]
            expected.append(
                (
                    shape.size,
                    start,
                    sum(
                        (2 * count > shape.size) << bit
                        for bit, count in enumerate(bit_counts)
                    ),
                )
            )
    actual = collect_sorted_tuples(simhash.window_fingerprints(features_df, shapes))
    assert [
        (size, start, fingerprint % 2**64) for size, start, fingerprint in actual
    ] == sorted(expected)


@pytest.mark.parametrize(("radius", "parts"), [(3, 4), (7, 4), (11, 4), (3, 2), (5, 2)])
def test_fingerprints_within_hamming_radius_share_multiprobe_key(spark, radius, parts):
    rng = random.Random(radius)
    differences = [
        (sum(1 << bit for bit in rng.sample(range(63), radius)),) for _ in range(500)
    ]
    key_columns = (
        F.array(*simhash.block_keys(value, F.lit(6), parts))
        for value in (F.lit(0).cast("long"), F.col("other"))
    )
    probe_masks = set(simhash.multiprobe_masks(radius, parts))
    for base_keys, other_keys in (
        frame(spark, "other long", differences).select(*key_columns).collect()
    ):
        assert any(a ^ b in probe_masks for a, b in zip(base_keys, other_keys))


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcast"])
def test_detects_exact_copies_at_any_offset_and_length(request, session):
    spark = request.getfixturevalue(session)
    items = [
        (length, generate_text(length, length))
        for length in (5, 7, 8, 12, 16, 23, 24, 32, 48, 64, 96, 128, 400)
    ]
    rows = [
        (1000 * length + offset, f"{generate_text(0, offset)} {text}")
        for length, text in items
        for offset in range(17)
    ]
    rows += [(i, generate_text(1000 + i, 300)) for i in range(50)]
    flagged_df = flag_contaminated(documents(spark, rows), benchmark(spark, items))
    expected = [
        (doc_id, doc_id > 999, [doc_id // 1000] * (doc_id > 999), float(doc_id > 999))
        for doc_id, _ in rows
    ]
    assert collect_sorted_tuples(flagged_df.drop("text")) == sorted(expected)


def test_windows_match_exact_copies_and_anchors_match_edits_beyond_radius(spark):
    items = [
        (length, generate_text(length, length)) for length in (15, 24, 38, 59, 200)
    ]
    exact_copies = [
        (offset, f"{generate_text(0, offset)} {text}")
        for _, text in items
        for offset in range(13)
    ]
    matches_df = find_item_matches(
        documents(spark, exact_copies), benchmark(spark, items)
    )
    assert collect_sorted_tuples(matches_df, "similarity", "by_window") == [
        (1.0, True)
    ] * len(exact_copies)
    words = generate_text(38, 38).split()
    # Synthetic copies, each with one word replaced.
    edited_copies = [
        (pos, " ".join([*words[:pos], "edited", *words[pos + 1 :]]))
        for pos in range(38)
    ]
    matched_by_window = [
        row.by_window
        for row in find_item_matches(
            documents(spark, edited_copies), benchmark(spark, items)
        ).collect()
    ]
    assert len(matched_by_window) == len(edited_copies) and set(matched_by_window) == {
        False,
        True,
    }


def test_flags_by_similarity_and_downweights_shared_shingles(spark):
    template = generate_text(9, 100)
    items = [
        (1, generate_text(1, 60)),
        *((i, f"{template} {generate_text(i, 12)}") for i in range(10, 40)),
    ]
    rows = [
        (1, generate_text(1, 60).upper().replace(" ", ",\n ")),
        (2, f"{generate_text(1, 58)} edited words"),
        (3, f"{generate_text(1, 42)} {generate_text(2, 50)}"),
        (4, f"{template} {generate_text(3, 12)}"),
        (5, f"{template} {generate_text(11, 12)}"),
    ]
    actual = collect_sorted_tuples(
        flag_contaminated(documents(spark, rows), benchmark(spark, items)),
        "doc_id",
        "item_ids",
        "similarity",
    )
    assert_same_rows(
        actual,
        [(1, [1], 1.0), (2, [1], 54 / 56), (3, [], 0.0), (4, [], 0.0), (5, [11], 1.0)],
    )


def test_detects_copies_with_single_word_edit_at_any_position(spark):
    words = generate_text(1, 38).split()
    # Synthetic copies, each with one word replaced.
    copies = [
        " ".join([*words[:pos], "edited", *words[pos + 1 :]]) for pos in range(38)
    ]
    rows = [
        (pos, f"{generate_text(0, offset)} {copy}")
        for pos, copy in enumerate(copies)
        for offset in range(8)
    ]
    flagged_df = flag_contaminated(
        documents(spark, rows), benchmark(spark, [(1, generate_text(1, 38))])
    )
    expected = [(pos, [1], (34 - min(pos + 1, 38 - pos, 5)) / 34) for pos, _ in rows]
    assert_same_rows(
        collect_sorted_tuples(flagged_df, "doc_id", "item_ids", "similarity"), expected
    )


@pytest.mark.parametrize(("threshold", "size"), [(0.8, 5), (0.5, 8), (0.91, 1)])
def test_edited_copy_similarity_matches_brute_force(spark, threshold, size):
    rng = random.Random(size)
    items = [generate_text(length, length).split() for length in (15, 29, 38, 59, 120)]
    items += [
        f"{generate_text(9, 30)} {generate_text(i, 25)}".split() for i in range(3)
    ]
    rows, expected = [], []
    # Synthetic copies with random word substitutions, deletions, insertions and repetitions.
    for doc_id in range(600):
        item_id = doc_id % len(items)
        copy = list(items[item_id])
        for _ in range(rng.randint(1, 4)):
            pos = rng.randrange(len(copy))
            insertion = [copy[pos], *["added"] * rng.randint(1, 12)]
            copy[pos : pos + 1] = rng.choice(
                [["edited"], [], insertion, [*copy[pos : pos + 3], copy[pos]]]
            )
        doc_words = [
            *generate_text(7, rng.randrange(150)).split(),
            *copy,
            *generate_text(8, rng.randrange(20)).split(),
        ]
        similarity = max_window_similarity(doc_words, items[item_id], items, size)
        rows.append((doc_id, " ".join(doc_words)))
        expected.append(
            (doc_id, [item_id], pytest.approx(similarity))
            if similarity >= threshold
            else (doc_id, [], 0)
        )
    benchmark_df = benchmark(spark, list(enumerate(map(" ".join, items))))
    flagged_df = flag_contaminated(
        documents(spark, rows), benchmark_df, threshold, size
    )
    assert (
        collect_sorted_tuples(flagged_df, "doc_id", "item_ids", "similarity")
        == expected
    )


def test_items_shorter_than_shingle_size_require_exact_match(spark):
    items = [(length, generate_text(length, length)) for length in (1, 2, 3, 4, 30)]
    exact_copies = [
        (length, f"{generate_text(0, padding)} {text} {generate_text(9, padding)}")
        for length, text in items
        for padding in (0, 1, 40)
    ]
    # Synthetic near misses: a suffix on the last word, and reversed word order.
    near_misses = [(0, f"{text}s") for _, text in items[:4]] + [
        (0, " ".join(text.split()[::-1])) for _, text in items[1:]
    ]
    flagged_df = flag_contaminated(
        documents(spark, exact_copies + near_misses),
        benchmark(spark, [*items, (5, ""), (6, "?!")]),
    )
    expected = [(length, [length], 1.0) for length, _ in exact_copies] + [
        (0, [], 0.0)
    ] * len(near_misses)
    assert_same_rows(
        collect_sorted_tuples(flagged_df, "doc_id", "item_ids", "similarity"), expected
    )


def test_detects_items_embedded_in_text_without_spaces(spark):
    # The questions and their copies are synthetic.
    chinese = "一列火车每小时行驶八十公里那么它从早上七点到下午三点共走了多少公里"
    items = [
        (1, chinese),
        (2, "このケーキを三人で分けると、一人分は何グラムですか"),
        (3, "แม่น้ำสายใดยาวที่สุด"),
    ]
    rows = [
        *items,
        *((item_id, f"{text[-2:]}{text}{text[:2]}") for item_id, text in items),
    ]
    expected = [(item_id, [item_id], 1.0) for item_id, _ in rows] + [
        (4, [1], 24 / 29),
        (5, [], 0.0),
    ]
    rows += [(4, chinese.replace("早", "晚")), (5, chinese[:16])]
    flagged_df = flag_contaminated(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(
        collect_sorted_tuples(flagged_df, "doc_id", "item_ids", "similarity"), expected
    )


def test_drop_contaminated_handles_edge_case_documents_and_items(
    spark_without_broadcast,
):
    item = generate_text(1, 30)
    benchmark_df = benchmark(
        spark_without_broadcast,
        [
            (None, item),
            (2, None),
            (3, "one"),
            (4, generate_text(4, 30)),
            (4, generate_text(4, 30)),
        ],
    )
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS))
    one_word_copy = edge_case_rows.pop(EDGE_CASE_TEXTS.index("one"))
    clean_rows = [
        *edge_case_rows,
        (None, generate_text(2, 40)),
        (7, generate_text(3, 40)),
        (7, generate_text(3, 40)),
    ]
    contaminated_rows = [
        one_word_copy,
        (7, item),
        (None, item),
        (8, item),
        (8, item),
        (9, f"{generate_text(5, 100_000)} {generate_text(4, 30)}"),
    ]
    result_rows = drop_contaminated(
        with_conflicting_columns(
            documents(spark_without_broadcast, clean_rows + contaminated_rows)
        ),
        benchmark_df,
    ).collect()
    assert_conflicting_columns_preserved(result_rows)
    assert_same_rows([row[:2] for row in result_rows], clean_rows)


def test_drop_contaminated_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            documents(spark, []), benchmark(spark, [(1, generate_text(1, 30))])
        ).collect()
        == []
    )
    assert collect_sorted_tuples(
        drop_contaminated(documents(spark, [(1, "text")]), benchmark(spark, []))
    ) == [(1, "text")]
