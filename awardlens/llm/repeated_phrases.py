"""Remove passages that occur earlier in the corpus, using Aho-Corasick matching.

1. Link each word window to an earlier window with the same fingerprint.
2. Extract chains of consecutive linked windows from the source document as candidate passages.
3. Scan each shard of documents with automata built from that shard's candidate passages. Automaton
   size is independent of corpus size, and a document is scanned only by its own shard's automata.

Only automaton matches are removed. They compare the actual words, so a fingerprint collision
can never cause a false removal.
"""

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from awardlens.llm import tasks
from awardlens.llm.frames import (
    WORD_PATTERN,
    nest_row,
    prefilter_by_bitmap,
    short_lived_shuffles,
    unnest_row,
)
from awardlens.llm.repeated_windows import BUCKET_BYTES, repeat_chains
from awardlens.llm.tasks import Batches, map_batches
from awardlens.llm.words import Words, expand_counts
from awardlens.sources.scratch import stash

# Passage characters per automaton. Each character uses about 60 bytes of memory.
AUTOMATON_CHARS = 1_000_000

# Maximum automaton key length. Longer passages are indexed by suffix and verified by direct comparison.
_KEY_CHARS = 4096
_PASSAGES = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_id": pa.int64(),
        "start": pa.int64(),
        "phrase": pa.string(),
    }
)
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(_SPAN),
    }
)

Spans = list[tuple[int, int]]


def remove_repeated_phrases(
    docs: DataFrame,
    window: int = 20,
    automaton_chars: int = AUTOMATON_CHARS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position. Matching runs on the original input,
    so the first occurrence is always kept. ``text`` retains its spacing. Adds the columns
    ``n_words`` (input word count), ``n_removed`` and ``removed`` (the removed word spans).

    Null text stays null and, like empty text, has zero words. Long texts are searched without
    truncation. Rows with a null id cannot be ordered, so they are neither modified nor used as sources.
    Duplicate rows with the same id get the same result, since neither precedes the other. Empty input
    produces empty output.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    texts = docs.select(doc_id, F.col("text").alias("text")).where(
        F.col("doc_id").isNotNull()
    )
    with short_lived_shuffles(docs.sparkSession):
        chains = stash(repeat_chains(texts, window, bucket_bytes))
    chains_by_source = chains.groupBy("source_id").agg(
        F.collect_set(F.struct("doc_id", "start", "length")).alias("chains")
    )
    candidate_sources = prefilter_by_bitmap(
        texts.withColumnRenamed("doc_id", "source_id"), chains, "source_id"
    )
    sources = candidate_sources.join(chains_by_source.hint("merge"), "source_id")
    passages = (
        map_batches(sources, _extract_passages, from_arrow_schema(_PASSAGES))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("source_id", "start", "phrase")).alias("passages"))
    )

    @F.arrow_udf(from_arrow_type(_RESULT))
    def deduplicate_batch(
        doc_ids: pa.Array, texts: pa.Array, passages: pa.Array
    ) -> pa.Array:
        shards = (
            (doc_ids[span], texts[span], passages[span])
            for span in tasks.slice_texts(texts)
        )
        return pa.concat_arrays(
            [_deduplicate_shard(*shard, automaton_chars) for shard in shards]
        )

    joined = nest_row(docs, doc_id).join(passages.hint("merge"), "doc_id", "left")
    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it a second time.
    cleaned = joined.withColumn(
        "result",
        deduplicate_batch.asNondeterministic()("doc_id", "row.text", "passages"),
    )
    return unnest_row(
        cleaned, **{field.name: F.col("result")[field.name] for field in _RESULT}
    )


def _extract_passages(batches: Batches) -> Batches:
    """Extract the text of each chain from its source document."""
    for chunk in tasks.chunk_text_batches(batches):
        words = Words.of(chunk["text"])
        chains = np.array(
            [
                pc.list_parent_indices(chunk["chains"]),
                *chunk["chains"].flatten().flatten(),
            ]
        )
        # Drop chains that extend past the end of the text, which only happens when rows share an id.
        row_indices, doc_ids, starts, lengths = chains[
            :, chains[2] + chains[3] <= words.counts[chains[0]]
        ]
        for span in tasks.slice_by_size(lengths, tasks.CHUNK_BYTES):
            passage_indices, word_offsets = expand_counts(lengths[span])
            positions = (words.offsets[row_indices[span]] + starts[span])[
                passage_indices
            ] + word_offsets
            phrases = _pad_words_with_spaces(
                Words(
                    words.values.take(positions),
                    tasks.lengths_to_offsets(lengths[span]),
                )
            )
            source_ids = chunk["source_id"].take(row_indices[span])
            yield pa.record_batch(
                [doc_ids[span], source_ids, starts[span], phrases], schema=_PASSAGES
            )


def _pad_words_with_spaces(words: Words) -> pa.Array:
    """Join and surround each text's words with single spaces so that matches align with word boundaries."""
    word_lists = pa.ListArray.from_arrays(
        words.offsets.astype(np.int32), words.values.cast(pa.string())
    )
    return pc.binary_join_element_wise("", pc.binary_join(word_lists, " "), "", " ")


def _deduplicate_shard(
    doc_ids: pa.Array, texts: pa.Array, passages: pa.Array, automaton_chars: int
) -> pa.Array:
    words = Words.of(texts)
    docs = list(zip(doc_ids.to_pylist(), _pad_words_with_spaces(words).to_pylist()))
    doc_spans: list[Spans] = [[] for _ in docs]
    for automaton in _build_automata(passages.flatten(), automaton_chars):
        for i, (doc_id, padded_text) in enumerate(docs):
            if doc_id is not None:
                doc_spans[i] = _merge_spans(
                    [
                        *doc_spans[i],
                        *_find_later_occurrences(automaton, doc_id, padded_text),
                    ]
                )
    results = [
        (
            _remove_spans(text, spans, n_words),
            n_words,
            sum(end - start for start, end in spans),
            spans,
        )
        for text, n_words, spans in zip(
            texts.to_pylist(), words.counts.tolist(), doc_spans
        )
    ]
    return pa.array(results, _RESULT)


def _build_automata(
    passages: pa.StructArray, automaton_chars: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield automata that together index every distinct phrase with its earliest source position."""
    origins: dict[str, tuple[int, int]] = {}
    for source_id, start, phrase in sorted(
        zip(*(field.to_pylist() for field in passages.flatten()))
    ):
        origins.setdefault(phrase, (source_id, start))
    phrases_by_key: dict[str, list] = {}
    for phrase, origin in origins.items():
        phrases_by_key.setdefault(phrase[-_KEY_CHARS:], []).append(
            (phrase, phrase.count(" ") - 1, origin)
        )
    keys = sorted(phrases_by_key)
    for span in tasks.slice_by_size(
        np.fromiter(map(len, keys), np.int64), automaton_chars
    ):
        automaton = ahocorasick.Automaton()
        for key in keys[span]:
            automaton.add_word(key, phrases_by_key[key])
        automaton.make_automaton()
        yield automaton


def _find_later_occurrences(
    automaton: ahocorasick.Automaton, doc_id: int, padded_text: str
) -> Iterator[tuple[int, int]]:
    """Yield the word span of each match that occurs after its phrase's source position."""
    cursor, words_read = 1, 0
    for end_index, phrases in automaton.iter(padded_text):
        words_read += padded_text.count(" ", cursor, end_index + 1)
        cursor = end_index + 1
        for phrase, length, origin in phrases:
            if origin < (doc_id, words_read - length) and padded_text.endswith(
                phrase, 0, cursor
            ):
                yield words_read - length, words_read


def _merge_spans(spans: Spans) -> Spans:
    merged: Spans = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: str | None, spans: Spans, n_words: int) -> str | None:
    """Remove word spans from the text. For interior spans, keep the adjacent separator with more newlines."""
    if not spans:
        return text
    prefix, *parts = (
        re.split(f"({WORD_PATTERN})", text) if spans != [(0, n_words)] else [""]
    )
    output_parts, cursor = [prefix], 0
    for start, end in spans:
        output_parts += parts[cursor : max(2 * start - 1, 0)]
        if start and end < n_words:
            output_parts.append(
                max(
                    parts[2 * start - 1],
                    parts[2 * end - 1],
                    key=lambda sep: sep.count("\n"),
                )
            )
        cursor = 2 * end
    return "".join(output_parts + parts[cursor:])
