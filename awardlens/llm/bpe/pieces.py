"""Pre-tokenization: split UTF-8 text into the pieces within which byte-level BPE merges apply.

A piece is an English contraction, a run of whitespace, or a run of letters, numbers or other
characters with an optional leading space. Boundary detection is vectorized across many texts.
"""

import sys
from functools import cache
from itertools import chain

import numpy as np
from tokenizers import Regex, normalizers

OTHER, LETTER, NUMBER, SPACE = range(4)
# Suffixes that can follow the apostrophe in a contraction.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@cache
def character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version of ``tokenizers``, which differs from Python's."""
    characters = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, exclude_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        members = normalizers.Replace(Regex(exclude_pattern), "").normalize_str(
            characters
        )
        char_classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return char_classes


def find_piece_boundaries(
    data: np.ndarray, is_text_boundary: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return a boolean mask marking the first byte of each piece and the end of the data.

    ``is_text_boundary`` is the equivalent mask for texts; no rule matches across a text boundary.
    """
    byte_classes = _classify_bytes(data, char_classes)
    is_piece_boundary = is_text_boundary.copy()
    is_piece_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next piece.
    last_whitespace = np.flatnonzero(
        (byte_classes[:-1] == SPACE)
        & (byte_classes[1:] != SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_piece_boundary[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation
    is_piece_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_piece_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_piece_boundary[matches + 1] = False
        is_piece_boundary[matches + 1 + len(suffix)] = True
    return is_piece_boundary


def _classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return the character class for each byte of valid UTF-8 data."""
    byte_classes = char_classes[data]
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_positions[widths == width]
        code_points = data[starts].astype(np.int32) & (0x7F >> width)
        for offset in range(1, width):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        byte_classes[starts[:, None] + np.arange(width)] = char_classes[
            code_points, None
        ]
    return byte_classes
