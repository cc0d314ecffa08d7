"""Tests for text quality statistics and frequent-line removal."""

import random
import re
from collections import Counter

import pytest

from awardlens.llm.line_frequency import remove_frequent_lines
from awardlens.llm.text_stats import add_text_stats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import frame, collect_sorted_tuples

DOCUMENTS_WITH_SOURCE_SCHEMA = "doc_id long, source string, text string"


def figures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    is_low_quality = len(words) < 50 or 2 * num_repeated_words > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        is_low_quality,
    )


def test_text_stats_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x <b>\n \n \nx <b>\nx <b> ",
        generate_text(0, 49),
        generate_text(0, 50),
        generate_text(1, 200_000),
    ]
    texts += [
        generate_text(i, 80, rng.randrange(2, 12)).replace("ka ", "ka\n")
        for i in range(60)
    ]
    result_rows = add_text_stats(
        with_conflicting_columns(documents(spark, enumerate(texts)))
    ).collect()
    assert_conflicting_columns_preserved(result_rows)
    assert {row.doc_id: row[-6:] for row in result_rows} == dict(
        enumerate(map(figures, texts))
    )


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcast"])
def test_removes_frequent_lines_per_host(request, session):
    spark = request.getfixturevalue(session)
    long_text = "\n".join(generate_text(i, 3) for i in range(20_000))
    cases = [
        ((1, "a", "Page 1 of 9\nthe first own text"), "the first own text", 1, False),
        ((2, "a", "own\n\n PAGE  22\tof 9\r\npage 3 of 9"), "own\n", 2, True),
        ((None, "a", f"{long_text}\nPage 4 of 9"), long_text, 1, False),
        ((3, "b", "Page 1 of 9"), "Page 1 of 9", 0, False),
        *[((4, "b", "menu\nmenu\nmenu"), "menu\nmenu\nmenu", 0, False)] * 3,
        *[((doc_id, None, "menu"), "", 1, True) for doc_id in (5, 6, 7, 7)],
        ((8, "a", None), None, 0, False),
        ((9, "a", ""), "", 0, False),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, DOCUMENTS_WITH_SOURCE_SCHEMA, [row for row, *_ in cases])
    )
    result_rows = remove_frequent_lines(docs_df, max_documents=2).collect()
    assert_conflicting_columns_preserved(result_rows)
    actual = Counter(
        (row.doc_id, row.text, row.n_removed_lines, row.depleted) for row in result_rows
    )
    assert actual == Counter((row[0], *expected) for row, *expected in cases)


def test_frequent_line_removal_matches_brute_force(spark):
    def normalize_line(line: str) -> str:
        return re.sub("[0-9]+", "0", " ".join(line.lower().split()))

    def count_matching_docs(host: str | None, predicate) -> int:
        return len(
            {
                row
                for row in rows
                if row[1] == host
                and any(map(predicate, map(normalize_line, row[2].split("\n"))))
            }
        )

    rng = random.Random(1)
    line_pool = [
        "",
        " ",
        "Page 1",
        "page\t 22",
        "MENU",
        "menu ",
        *(generate_text(i, 1 + i % 7) for i in range(30)),
    ]
    rows = [
        (
            rng.randrange(100),
            rng.choice(["a", "a", "a", "b", None]),
            "\n".join(rng.choices(line_pool, k=i % 7)),
        )
        for i in range(150)
    ]
    rows += rows[:20]
    expected = []
    for doc_id, host, text in rows:
        threshold, lines = max(3, 0.1 * count_matching_docs(host, bool)), text.split(
            "\n"
        )
        removed_lines = [
            line
            for line in lines
            if normalize_line(line)
            and count_matching_docs(host, normalize_line(line).__eq__) > threshold
        ]
        removed_chars = len("".join(removed_lines))
        total_chars = len("".join(filter(normalize_line, lines)))
        cleaned_text = "\n".join(line for line in lines if line not in removed_lines)
        expected.append(
            (
                doc_id,
                host,
                cleaned_text,
                len(removed_lines),
                removed_chars,
                2 * removed_chars > total_chars,
            )
        )
    cleaned_df = remove_frequent_lines(
        frame(spark, DOCUMENTS_WITH_SOURCE_SCHEMA, rows), max_documents=3, max_share=0.1
    )
    assert Counter(map(tuple, cleaned_df.collect())) == Counter(expected)
    assert {depleted for *_, depleted in expected} == {False, True}


def test_line_frequency_threshold_scales_with_host_size(spark):
    rows = [
        (i, "large", generate_text(i, 9) + "\nshared" * (i < 8)) for i in range(100)
    ]
    rows += [(100 + i, "small", generate_text(i, 9) + "\nshared") for i in range(8)]
    cleaned_df = remove_frequent_lines(
        frame(spark, DOCUMENTS_WITH_SOURCE_SCHEMA, rows), max_share=0.1
    )
    assert collect_sorted_tuples(
        cleaned_df.groupBy("source").sum("n_removed_lines")
    ) == [("large", 0), ("small", 8)]


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_frequent_lines(
            add_text_stats(frame(spark, DOCUMENTS_WITH_SOURCE_SCHEMA, []))
        ).collect()
        == []
    )
