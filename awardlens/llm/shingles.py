"""Word shingle sets: sizes, digests, MinHash signatures and exact Jaccard similarity."""

from fractions import Fraction
from functools import reduce
from itertools import pairwise
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from awardlens.llm import tasks
from awardlens.llm.tasks import Batches, map_batches
from awardlens.llm.words import Words, expand_counts, mix64, hash_ngrams

# Each signature element stores the low bits of a minimum hash value.
SIGNATURE_DTYPE = np.dtype("<u2")
# Number of hash values computed at once, sized to fit in the CPU cache.
_HASHES_PER_BATCH = 1 << 17
# Minimum bitmap bits per shingle. The total width is rounded up to a power of two.
_BITS_PER_SHINGLE = 2


def compute_minhash_sketches(
    docs: DataFrame, shingle_words: int, digits: int
) -> DataFrame:
    """Return each ``doc_id`` with the ``size``, 128-bit ``digest`` and MinHash ``signature`` of its shingle set."""
    return map_batches(
        docs,
        _sketch_batches,
        "doc_id long, size long, digest binary, signature binary",
        shingle_words,
        digits,
    )


def build_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``doc_id`` with its ``shingles`` as sorted 64-bit hashes and a compact parity ``bitmap``."""
    return map_batches(
        docs,
        _build_shingle_set_batches,
        "doc_id long, shingles array<long>, bitmap binary",
        shingle_words,
    )


def meets_jaccard_threshold(
    distance: np.ndarray | int, total_size: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    """Check the Jaccard threshold given two sets' symmetric difference size (``distance``) and summed sizes."""
    size_weight = threshold.denominator - threshold.numerator
    distance_weight = threshold.denominator + threshold.numerator
    return distance * distance_weight <= total_size * size_weight


def filter_pairs_by_bitmap(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Prefilter candidate pairs ``a``, ``b`` using ``a_bitmap``, ``a_size``, ``b_bitmap`` and ``b_size``.

    The Hamming distance between the bitmaps is a lower bound on the size of the sets' symmetric difference
    (Sandes et al., 2020), so there are no false negatives.
    """
    total_size = (F.col("a_size") + F.col("b_size")).alias("sizes")
    return map_batches(
        pairs.select("a", "b", "a_bitmap", "b_bitmap", total_size),
        _filter_batches_by_bitmap,
        "a long, b long",
        threshold,
    )


def filter_pairs_by_jaccard(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs ``a``, ``b`` whose ``a_shingles`` and ``b_shingles`` meet the Jaccard threshold."""
    return map_batches(
        pairs.select("a", "b", "a_shingles", "b_shingles"),
        _filter_batches_by_jaccard,
        "a long, b long",
        threshold,
    )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Non-empty texts shorter than a shingle produce one hash."""
    words = Words.of(pc.ascii_lower(texts))
    lengths = np.clip(words.counts, 1, shingle_words)
    row_indices, starts = expand_counts(counts := words.counts - lengths + 1)
    hashes = hash_ngrams(
        words.hashes(), words.offsets[row_indices] + starts, lengths[row_indices]
    ).view(np.int64)
    sorted_hashes = (
        np.sort(hashes[start:end])
        for start, end in pairwise(tasks.lengths_to_offsets(counts))
    )
    return [
        doc_hashes[tasks.find_run_offsets(doc_hashes)[:-1]]
        for doc_hashes in sorted_hashes
    ]


def _sketch_batches(batches: Batches, shingle_words: int, digits: int) -> Batches:
    # The 32-bit hashes are already well mixed, so an odd multiplier is sufficient as a permutation.
    multipliers = (
        mix64(np.arange(1, digits + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )[None, :]
    step = max(1, _HASHES_PER_BATCH // digits)
    for chunk in tasks.chunk_text_batches(batches):
        shingle_sets = _hash_shingles(chunk["text"], shingle_words)
        signatures = np.full((len(shingle_sets), digits), 2**32 - 1, np.uint32)
        for shingles, signature in zip(shingle_sets, signatures):
            values = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(values), step):
                np.minimum(
                    signature,
                    (values[start : start + step] * multipliers).min(axis=0),
                    out=signature,
                )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "size": np.fromiter(map(len, shingle_sets), np.int64),
                "digest": pa.array(
                    [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
                    pa.binary(),
                ),
                "signature": tasks.to_binary(
                    signatures.astype(SIGNATURE_DTYPE),
                    np.arange(len(shingle_sets) + 1) * digits,
                ),
            }
        )


def _build_shingle_set_batches(batches: Batches, shingle_words: int) -> Batches:
    for chunk in tasks.chunk_text_batches(batches):
        shingle_sets = _hash_shingles(chunk["text"], shingle_words)
        offsets = tasks.lengths_to_offsets(list(map(len, shingle_sets))).astype(
            np.int32
        )
        shingles = pa.ListArray.from_arrays(offsets, np.concatenate(shingle_sets))
        bitmaps = pa.array(map(_bitmap, shingle_sets), pa.binary())
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "shingles": shingles, "bitmap": bitmaps}
        )


def _bitmap(shingles: np.ndarray) -> bytes:
    width = max(64, 1 << (_BITS_PER_SHINGLE * len(shingles)).bit_length())
    return np.packbits(
        np.bincount(shingles & (width - 1), minlength=width).astype(np.uint8) & 1
    ).tobytes()


def _filter_batches_by_bitmap(batches: Batches, threshold: Fraction) -> Batches:
    def xor_fold(bitmap: bytes, length: int) -> int:
        return reduce(
            xor,
            (
                int.from_bytes(bitmap[start : start + length])
                for start in range(0, len(bitmap), length)
            ),
        )

    def hamming_distance(left: bytes, right: bytes) -> int:
        length = min(len(left), len(right))
        return (xor_fold(left, length) ^ xor_fold(right, length)).bit_count()

    for batch in batches:
        distances = np.fromiter(
            map(
                hamming_distance,
                batch["a_bitmap"].to_pylist(),
                batch["b_bitmap"].to_pylist(),
            ),
            np.int64,
        )
        yield batch.select(["a", "b"]).filter(
            meets_jaccard_threshold(distances, batch["sizes"].to_numpy(), threshold)
        )


def _filter_batches_by_jaccard(batches: Batches, threshold: Fraction) -> Batches:
    def is_similar(left: pa.ListScalar, right: pa.ListScalar) -> bool:
        merged = np.sort(
            np.concatenate([left.values.to_numpy(), right.values.to_numpy()]),
            kind="stable",
        )
        intersection_size = int(np.count_nonzero(merged[1:] == merged[:-1]))
        return intersection_size >= threshold * (len(merged) - intersection_size)

    for batch in batches:
        mask = list(map(is_similar, batch["a_shingles"], batch["b_shingles"]))
        yield batch.select(["a", "b"]).filter(pa.array(mask, pa.bool_()))
