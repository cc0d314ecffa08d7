"""Tests that compare query results on the sample tables with reference SQL or direct tokenizer output."""

import html
import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pytest

from awardlens.llm import queries, queries_sql
from tests.llm.corpora import encode_with_eos
from tests.llm.test_near_duplicates import brute_force
from tests.support import assert_same_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def database(sample):
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ("documents", "pages", "benchmark", "labels"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        yield connection


def tokenize_documents(database, tokenizer: str) -> dict[int, np.ndarray]:
    rows = database.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    return {
        doc_id: np.array(encode_with_eos(tokenizer, text), "<u4")
        for doc_id, text in rows
    }


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(queries_sql) if name[0].isupper()]
)
def test_query_matches_reference_sql(spark, sample, database, name):
    result_df = getattr(queries, name)(spark, sample)
    expected = database.sql(getattr(queries_sql, name.upper()))
    assert result_df.columns == expected.columns
    assert_same_rows(collect_sorted_tuples(result_df), expected.fetchall())


def test_rans_round_trip_preserves_all_tokens(spark, sample, database):
    tokens_by_doc = tokenize_documents(database, queries.STORAGE_TOKENIZER)
    offsets = np.cumsum([0, *map(len, tokens_by_doc.values())])
    expected = [
        (doc_id, offset, len(token_ids), zlib.crc32(token_ids))
        for (doc_id, token_ids), offset in zip(tokens_by_doc.items(), offsets)
    ]
    assert collect_sorted_tuples(queries.rans_round_trip(spark, sample)) == expected


def test_packing_preserves_all_tokens_with_under_one_percent_padding(
    spark, sample, database
):
    tokens_by_doc = tokenize_documents(database, queries.TRAINING_TOKENIZER)
    pieces = queries.packed_pieces(spark, sample).collect()
    assert all(
        piece.ids_crc32
        == zlib.crc32(tokens_by_doc[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_near_duplicates_match_brute_force(spark, sample, database):
    expected = brute_force(
        database.sql("SELECT doc_id, text FROM documents").fetchall(), 4
    )
    assert_same_rows(
        collect_sorted_tuples(queries.near_duplicate_documents(spark, sample)), expected
    )


def test_flags_only_documents_containing_benchmark_items(spark, sample, database):
    contaminated_ids = database.sql(
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    assert_same_rows(
        collect_sorted_tuples(
            queries.benchmark_leaks(spark, sample).filter("contaminated"), "doc_id"
        ),
        contaminated_ids.fetchall(),
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    scores_df = queries.toxicity_scores(spark, f"{data_root}/sf0.1").filter("held_out")
    labelled_df = scores_df.join(
        queries.read_table(spark, f"{data_root}/sf0.1", "labels"), "doc_id"
    )
    predicted, toxic = np.array(
        collect_sorted_tuples(labelled_df, "predicted", "toxic"), bool
    ).T
    assert toxic[predicted].mean() > 0.9 and predicted[toxic].mean() > 0.9


def test_extracted_page_text_matches_article_element(spark, sample, database):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (page_id, extract_article_text(page))
        for page_id, page in database.sql("SELECT page_id, html FROM pages").fetchall()
    ]
    assert_same_rows(
        collect_sorted_tuples(queries.page_texts(spark, sample), "page_id", "text"),
        expected,
    )


def test_bpe_round_trip_matches_tokenizer_and_preserves_text(spark, sample, database):
    def hash_text(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    tokens_by_doc = tokenize_documents(database, queries.TRAINING_TOKENIZER)
    texts = database.sql("SELECT doc_id, text FROM documents")
    expected = [
        (
            doc_id,
            len(tokens_by_doc[doc_id]) - 1,
            hash_text(",".join(map(str, tokens_by_doc[doc_id][:-1]))),
            hash_text(text or ""),
        )
        for doc_id, text in texts.fetchall()
    ]
    assert_same_rows(
        collect_sorted_tuples(queries.bpe_round_trip(spark, sample)), expected
    )
