"""Test tokenization, the rANS codec and the token store."""

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from awardlens.llm import rans
from awardlens.llm.token_files import (
    MAGIC,
    read_file,
    read_token_files,
    write_token_files,
)
from awardlens.llm.tokenizing import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    encode_with_eos,
    tokenizer,
    with_conflicting_columns,
)

TOKENIZER_FILE = "word_bpe_49k.json"
EDGE_CASE_CHARS = "ab sZ'.,\n\t\r1é́ \u0085 　Σİ字😀\x00\x1c"


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def named_encoder(request) -> tuple[str, Encoder]:
    return request.param, Encoder(tokenizer(request.param).to_str(), remembered=200)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text(EDGE_CASE_CHARS, max_size=30) | st.text(max_size=10),
        max_size=8,
    )
)
def test_word_splitting_preserves_token_ids(named_encoder, texts):
    tokenizer_name, encoder = named_encoder
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()), 1)
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode_with_eos(tokenizer_name, text) for text in texts
    ]


def test_skips_word_splitting_for_incompatible_tokenizer():
    tokenizer_config = json.loads(tokenizer("byte_bpe_50k.json").to_str())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    token_ids, _ = Encoder(json.dumps(tokenizer_config)).encode(
        pa.array(["so, it ends.\nNext"]), 1
    )
    assert token_ids.tolist() == encode_with_eos(
        "byte_bpe_50k.json", " so, it ends.\nNext"
    )


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 100_001])
@pytest.mark.parametrize("alphabet", [1, 2, 70_000])
def test_rans_block_round_trip(count, alphabet):
    symbols = np.random.default_rng(count).zipf(1.2, count) % alphabet
    frequency_table = rans.FrequencyTable.from_counts(np.bincount(symbols, minlength=1))
    assert np.array_equal(
        rans.decode(
            rans.encode(symbols, frequency_table),
            rans.FrequencyTable.from_bytes(frequency_table.to_bytes()),
        ),
        symbols,
    )


def test_rans_block_size_is_close_to_entropy():
    symbols = np.random.default_rng(0).zipf(1.1, 500_000) % 50_000
    counts = np.bincount(symbols)
    entropy_bytes = -np.log2(counts[symbols] / len(symbols)).sum() / 8
    assert (
        len(rans.encode(symbols, rans.FrequencyTable.from_counts(counts)))
        < 1.02 * entropy_bytes
    )


def test_rans_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError, match="no slot"):
        rans.encode(np.array([1]), rans.FrequencyTable.from_counts(np.array([4, 0, 4])))


def stored(spark, store_dir, **options) -> list[tuple]:
    rows = read_token_files(spark, str(store_dir), **options).orderBy("start").collect()
    return [
        (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in rows
    ]


def test_store_round_trip_preserves_documents_and_order(spark, tmp_path):
    rows = [
        (None, "no id"),
        (-5, generate_text(0, 30_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (7, "also"),
        (7, "twice"),
        (7, "twice"),
    ]
    rows += [(2**40 + i, generate_text(i, i)) for i in range(200)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = with_conflicting_columns(documents(session, rows))
    write_token_files(
        docs_df, str(tmp_path / "my store"), TOKENIZER_FILE, block_tokens=2000
    )

    encoded_docs = [encode_with_eos(TOKENIZER_FILE, text) for _, text in rows]
    starts = np.cumsum([0, *map(len, encoded_docs)])
    expected = [
        (doc_id, start, len(token_ids), token_ids)
        for (doc_id, _), start, token_ids in zip(rows, starts, encoded_docs)
    ]
    assert stored(session, tmp_path / "my store") == expected
    assert stored(session, tmp_path / "my store", doc_ids=range(2, 5)) == expected[4:7]


def test_data_files_sorted_by_name_reconstruct_corpus(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.files.minPartitionNum", "3")
    rows = [(doc_id, generate_text(doc_id, doc_id * 37 % 101)) for doc_id in range(300)]
    write_token_files(
        documents(session, rows), str(tmp_path), TOKENIZER_FILE, block_tokens=500
    )
    blocks = (
        block
        for path in sorted(tmp_path.glob("data/*.rans"))
        for block in read_file(pa.memory_map(str(path)))
    )
    docs = pa.Table.from_batches(blocks).to_pydict()
    assert docs["doc_id"] == list(range(300))
    assert (
        docs["start"]
        == np.cumsum(
            [0, *(len(encode_with_eos(TOKENIZER_FILE, text)) for _, text in rows[:-1])]
        ).tolist()
    )


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), TOKENIZER_FILE)
    assert stored(spark, tmp_path) == []


def test_ignores_orphan_files_and_detects_corruption(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, generate_text(1, 500))]), str(tmp_path), TOKENIZER_FILE
    )
    (data_file,) = tmp_path.glob("data/*.rans")
    content = bytearray(data_file.read_bytes())
    assert content.startswith(MAGIC) and content.endswith(MAGIC)
    # Simulate a truncated file left by a failed task, then a bit flip in the committed file.
    (data_file.parent / "lost.rans").write_bytes(content[:-200])
    assert len(stored(spark, tmp_path)) == 1
    content[-200] ^= 1
    data_file.write_bytes(content)
    with pytest.raises(Exception, match="checksum"):
        stored(spark, tmp_path)
