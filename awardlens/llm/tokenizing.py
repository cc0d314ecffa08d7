"""Encode full texts as token ids, caching results so that each distinct word is tokenized only once."""

import os
from itertools import islice
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from awardlens.llm.tasks import from_binary, kept, to_binary

# Maximum words cached per worker, at about 150 bytes each. Words over the length limit are not worth caching.
WORD_CACHE_SIZE = 1_000_000
_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 1000

# Covers every kind of split boundary, adjacent to characters that tokenizers treat specially.
_PROBE_TEXT = " It's  a test, e.g. of CUTS...\n\nHere:\tthey'll  meet 1,024.5 (café é́ ΟΔΟΣ. 字 ) , 'd \r\n x.\ny,z "


def broadcast_tokenizer(
    spark: SparkSession, path: str, remembered: int = WORD_CACHE_SIZE
) -> Broadcast:
    """Broadcast a tokenizer's JSON file to the executors. Relative paths are resolved against ``$TOKENIZER_DIR``."""
    tokenizer_json = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text("utf-8")
    return spark.sparkContext.broadcast((tokenizer_json, remembered))


def get_encoder(tokenizer: Broadcast) -> "Encoder":
    """Return the worker's cached encoder, so that its word cache is reused across tasks."""
    return kept(Encoder, *tokenizer.value)


class Encoder:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Most tokenizers never merge across word boundaries, so texts are split there and each segment
    is looked up in a cache. If splitting changes the ids of a probe text, the encoder falls back to
    tokenizing whole texts. Special-token strings inside a text are treated as ordinary text.
    """

    def __init__(self, tokenizer_json: str, remembered: int = WORD_CACHE_SIZE):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.vocabulary_size <= 2**16 else "<u4")
        self._remembered = remembered
        self._known: dict[bytes, bytes] = {}
        self._cuts_are_safe = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._cuts_are_safe = (
            self.encode(pa.array([_PROBE_TEXT]), 0)[0][:-1].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, with ``end_id`` after each text. Nulls are treated as empty."""
        data, text_offsets = from_binary(texts, np.uint8)
        is_boundary = (
            _find_word_boundaries(data)
            if self._cuts_are_safe
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary(data, boundaries).dictionary_encode()
        packed_ids = self._ids_of(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, segment_offsets = from_binary(
            pa.array(packed_ids, pa.binary()).take(segments.indices), self.dtype
        )
        offsets = segment_offsets[np.searchsorted(boundaries, text_offsets)]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids_of(self, segments: list[bytes]) -> list[bytes]:
        cache, format_char = self._known, self.dtype.char
        packed_ids = list(map(cache.get, segments))
        misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(misses), _WORDS_PER_CALL):
            indices = misses[start : start + _WORDS_PER_CALL]
            words = [segments[i].decode(errors="replace") for i in indices]
            for i, encoding in zip(
                indices,
                self._tokenizer.encode_batch_fast(words, add_special_tokens=False),
            ):
                packed_ids[i] = pack(f"<{len(encoding)}{format_char}", *encoding.ids)
        cache.update(
            (segments[i], packed_ids[i])
            for i in misses
            if len(segments[i]) <= _MAX_CACHED_WORD_LENGTH
        )
        if len(cache) > self._remembered:
            # Evict the newest entries: frequent words are cached first, so later ones are least likely to be reused.
            for segment in list(
                islice(reversed(cache), len(cache) - self._remembered * 7 // 8)
            ):
                del cache[segment]
        return packed_ids


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark UTF-8 byte offsets where whitespace follows a visible character, or a comma or period follows a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    prev, curr = data[:-1], data[1:]
    is_visible = (prev > 0x20) & (prev < 0x7F)
    # Two-byte characters from U+00C0 onwards are never whitespace either.
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    is_letter = ((prev | 0x20) >= ord("a")) & ((prev | 0x20) <= ord("z"))
    is_boundary[1:-1] = is_visible & (
        (curr == ord(" ")) | (curr == ord("\n"))
    ) | is_letter & ((curr == ord(",")) | (curr == ord(".")))
    return is_boundary
