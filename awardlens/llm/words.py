"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from awardlens.llm.tasks import lengths_to_offsets

# Odd 64-bit multipliers: the golden ratio constant and the SplitMix64 finalizer constants.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. The words of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        values = tokens.flatten()
        is_nonempty = pc.binary_length(values).to_numpy() > 0
        return cls(
            values.filter(is_nonempty),
            lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position within that text for each sliding window of ``size`` words."""
        return expand_counts(np.maximum(self.counts - size + 1, 0))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, raw), np.uint64, len(raw))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(counts)[parent_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(MIX_MULTIPLIERS[0])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(MIX_MULTIPLIERS[1])
    return values ^ (values >> np.uint64(31))


def hash_ngrams(
    hashes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    base: int = GOLDEN_RATIO_64,
) -> np.ndarray:
    """Return a hash of each n-gram that depends on word order but not on the n-gram's position.

    Uses a polynomial rolling hash with an odd ``base``, computed from prefix sums, so the cost per
    n-gram is independent of its length.
    """
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _compute_powers(base, len(hashes)), out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts])
        * _compute_powers(pow(base, -1, 2**64), len(hashes))[starts]
    )


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
