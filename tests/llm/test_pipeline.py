"""End-to-end pipeline tests on a synthetic corpus with one injected test case per stage."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    generate_text,
    encode_with_eos,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import make_text
from tests.support import frame, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(
    spark,
    corpus_dir,
    texts: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    rows = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in texts
    ]
    with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    frame(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    frame(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    passage = generate_text(2001, 60)
    benchmark_item = generate_text(2002, 30)
    texts = [(doc_id, make_text(doc_id)) for doc_id in range(480)]
    texts += [
        (1000, None),
        (1001, ""),
        (None, generate_text(1002, 50)),
        (1, make_text(1)),
        (1003, f"{make_text(143)} more"),
    ]
    texts += [
        (1004, f"{passage} {generate_text(1004, 30_000)}"),
        (1005, f"{generate_text(1005, 90)}\n{passage}"),
        (1006, passage),
    ]
    texts += [(1007, f"{generate_text(1007, 90)} {benchmark_item}")]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        texts,
        [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(320)],
        [(1, benchmark_item)],
    )

    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes, expected = docs_df.dtypes, dict(texts)
    for (stage_name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, (range(0, 480, 8), [1003], [1006], [1007])
    ):
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{stage_name}")
        docs_df = spark.read.parquet(f"{corpus_dir}/{stage_name}")
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        assert (
            docs_df.dtypes == input_dtypes
            and {row.doc_id for row in docs_df.collect()} == expected.keys()
        )

    expected[1005] = generate_text(1005, 90)
    rows = docs_df.collect()
    assert (
        len(rows) == len(expected)
        and {row.doc_id: row.text for row in rows} == expected
    )
    assert all(
        (row.n_chars or 0) == len(row.text or "")
        and row[CONFLICTING_COLUMNS[0]] == "my row"
        for row in rows
    )
    token_bytes_by_doc = dict.fromkeys(expected, b"")
    for piece in (
        corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir)
        .orderBy("start")
        .collect()
    ):
        token_bytes_by_doc[piece.doc_id] += piece.ids
    tokenizer = corpus_pipeline.TRAINING_TOKENIZER
    assert token_bytes_by_doc == {
        doc_id: np.array(encode_with_eos(tokenizer, text), "<u4").tobytes()
        for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("texts", [[], [(1, None)]], ids=["no rows", "no text"])
def test_pipeline_handles_empty_corpus(spark, tmp_path, texts):
    session = spark.newSession()
    assert corpus_pipeline.run(
        session, write_corpus(spark, tmp_path, texts, [], [])
    ).count() == len(texts)
    assert not any(
        session.conf.get(key, None) for key in corpus_pipeline.SMALL_BATCH_CONF
    )


def test_passage_deduplication_requires_only_id_and_text_columns(spark, tmp_path):
    docs_df = frame(
        spark,
        "doc_id long, text string",
        [(1, generate_text(0, 60)), (2, f"own {generate_text(0, 60)}")],
    )
    assert collect_sorted_tuples(
        corpus_pipeline.cut_repeated_passages(spark, docs_df, str(tmp_path))
    ) == [(1, generate_text(0, 60)), (2, "own")]
