"""SimHash (Charikar, 2002) of windows of text and multi-index Hamming search (Norouzi et al., 2012).

All of it is built-in functions. Votes are counted sixteen to a number: lane ``k`` of a block holds,
four bits each, how many of its features have bit ``k``, bit ``k + 4`` and so on. They are summed
once per block, so a window only adds up a few blocks, in counters widened to a byte.
"""

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from itertools import combinations, starmap
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LANES = 4
_SIGN_BIT = -(2**63)
_ONE_PER_NIBBLE = 0x1111111111111111
_ONE_PER_BYTE = 0x0101010101010101


class WindowShape(NamedTuple):
    """Windows of ``blocks`` blocks, each of ``stride`` features, that start at every block."""

    stride: int
    blocks: int

    @property
    def size(self) -> int:
        return self.stride * self.blocks

    @property
    def reach(self) -> int:
        """Any stretch of this many features holds one whole window."""
        return self.size + self.stride - 1


# By size. No stride may exceed 15, or a count would not fit its four bits. Every window costs
# as many additions as the shape with the most blocks, so none has more than two.
WINDOW_SHAPES = tuple(
    starmap(WindowShape, [(1, 1), (1, 2), (2, 2), (4, 2), (8, 2), (12, 2)])
)


def window_fingerprints(
    rows: DataFrame, shapes: Sequence[WindowShape], exact: Sequence[Column] = ()
) -> DataFrame:
    """A row for each window of the 64-bit hashes in ``features``: its ``size``, ``start`` and ``fingerprint``.

    The hashes in each array of ``exact`` come out of the same pass unchanged, as fingerprints of size 0.
    """
    others = [name for name in rows.columns if name != "features"]
    strides = sorted({shape.stride for shape in shapes})
    # Blocks of one feature need no summing, so the windows count the features' own bits.
    direct = strides == [1]
    for stride in strides:
        finer = max(
            (other for other in strides if other < stride and stride % other == 0),
            default=None,
        )
        rows = rows.withColumn(
            f"votes_{stride}",
            F.col("features") if direct else _block_votes(stride, finer),
        )

    def layer(
        stride: int,
        blocks: int,
        votes: Column | None = None,
        hashes: Column | None = None,
    ) -> Column:
        size = stride * blocks
        # Adding this to the counts carries those above half the size into bit 6 of their byte.
        carry = (63 - size // 2) * _ONE_PER_BYTE
        fields = {
            "stride": stride,
            "blocks": blocks,
            "size": size,
            "carry": carry,
            "votes": votes,
        }
        named = (F.lit(value).alias(name) for name, value in fields.items())
        return F.struct(*named, F.lit(hashes).cast("array<long>").alias("hashes"))

    by_shape = [
        layer(stride, blocks, F.col(f"votes_{stride}")) for stride, blocks in shapes
    ]
    by_shape += [layer(1, 0, hashes=hashes) for hashes in exact]
    last = F.coalesce(
        F.array_size("hashes") - 1, F.array_size("votes") - F.col("blocks")
    )
    windows = rows.select(*others, F.inline_outer(F.array(*by_shape))).withColumn(
        "block", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))
    )
    # Fetching each block once, and never as null, keeps the generated method small enough for the JVM to compile.
    zero = F.lit(0).cast("long")
    no_votes = zero if direct else _make_vote_struct([zero] * _LANES)
    places = [
        F.col("block"),
        *(
            F.col("block") + step
            for step in range(1, max(shape.blocks for shape in shapes))
        ),
    ]
    blocks = {
        f"block_{step}": F.coalesce(
            F.when(F.col("blocks") > step, F.get("votes", place)), no_votes
        )
        for step, place in enumerate(places)
    }
    windows = windows.withColumns({"start": F.col("stride") * F.col("block"), **blocks})
    widened = partial(_bits, mask=_ONE_PER_BYTE) if direct else _widen_vote_counts
    counts = (
        reduce(add, (widened(F.col(block), bit) for block in blocks))
        for bit in range(8)
    )
    bits = (
        F.shiftleft(_bits(count + F.col("carry"), 6, _ONE_PER_BYTE), bit)
        for bit, count in enumerate(counts)
    )
    majority = reduce(lambda some, more: some.bitwiseOR(more), bits)
    # Were it nullable, a join on it would put a second copy of all this into a null check.
    fingerprint = F.coalesce(F.get("hashes", F.col("block")), majority, F.lit(0))
    return windows.select(*others, "size", "start", fingerprint.alias("fingerprint"))


def _bits(value: Column, shift: int, mask: int) -> Column:
    return (F.shiftright(value, shift) if shift else value).bitwiseAND(mask)


def _make_vote_struct(lanes: Iterable[Column]) -> Column:
    return F.struct(
        *(
            F.coalesce(counts, F.lit(0)).alias(f"lane_{lane}")
            for lane, counts in enumerate(lanes)
        )
    )


def _widen_vote_counts(votes: Column, bit: int) -> Column:
    """The counts of bits ``bit``, ``bit + 8`` and so on, one per byte."""
    return _bits(votes[f"lane_{bit % _LANES}"], bit - bit % _LANES, 0xF * _ONE_PER_BYTE)


def _block_votes(stride: int, finer: int | None) -> Column:
    """The votes of each whole block, from those of a finer stride or else from the features."""
    parts = F.col(f"votes_{finer}" if finer else "features")
    count = stride // (finer or 1)

    def counts(part: Column, lane: int) -> Column:
        return part[f"lane_{lane}"] if finer else _bits(part, lane, _ONE_PER_NIBBLE)

    def summed(start: Column) -> Column:
        own = [F.get(parts, start + step if step else start) for step in range(count)]
        lanes = ([counts(part, lane) for part in own] for lane in range(_LANES))
        if stride < 8:
            return _make_vote_struct(reduce(add, terms) for terms in lanes)
        # The top count may reach the sign bit, so that is flipped meanwhile lest the sum overflow.
        return _make_vote_struct(
            reduce(add, rest, first.bitwiseXOR(_SIGN_BIT)).bitwiseXOR(_SIGN_BIT)
            for first, *rest in lanes
        )

    starts = F.sequence(F.lit(0), F.size(parts) - count, F.lit(count))
    return F.transform(F.when(F.size(parts) >= count, starts), summed)


def block_keys(fingerprint: Column, size: Column, parts: int) -> list[Column]:
    """One join key for each of the fingerprint's ``parts``, which only windows of the same size can share."""
    width = 64 // parts
    return [
        F.shiftleft(
            F.shiftleft(size.cast("long"), parts.bit_length()).bitwiseOR(part), width
        ).bitwiseOR(_bits(fingerprint, part * width, 2**width - 1))
        for part in range(parts)
    ]


def multiprobe_masks(radius: int, parts: int) -> list[int]:
    """The masks by which an index widens its keys.

    Two fingerprints within the radius differ in at most ``radius // parts`` bits of some part, so
    with these no such pair is missed.
    """
    chosen = (
        bits
        for count in range(radius // parts + 1)
        for bits in combinations(range(64 // parts), count)
    )
    return [sum(1 << bit for bit in bits) for bits in chosen]
