"""Reading a byte-level BPE from a JSON file of the ``tokenizers`` library."""

import json
import os
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa

from awardlens.llm.bpe.pair_index import MergeTable
from awardlens.llm.bpe.pieces import character_classes

# The bytes that a vocabulary writes as their Latin-1 character. The others are numbered from U+0100 on.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """All that tasks need of a tokenizer. Its size depends on the file alone: 3 MB for 50,000 ids."""

    byte_ids: np.ndarray
    merges: MergeTable
    special_ids: dict[bytes, int]
    spellings: pa.Array
    classes: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """A bare name is looked up in ``$TOKENIZER_DIR``. Any other kind of tokenizer raises a ``ValueError``."""
    definition = json.loads(
        Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text("utf-8")
    )
    if unsupported := _find_unsupported_options(definition):
        raise ValueError(
            f"{path} is no plain byte-level BPE; it differs in: {', '.join(unsupported)}"
        )
    ids = definition["model"]["vocab"]
    stand_ins = count(0x100)
    byte_of = {
        byte if byte in PRINTABLE_BYTES else next(stand_ins): byte
        for byte in range(256)
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in definition["model"]["merges"]
    )
    special_ids = {
        token["content"].encode(): token["id"] for token in definition["added_tokens"]
    }
    spellings = {
        number: token.translate(byte_of).encode("latin-1", "replace")
        for token, number in ids.items()
    }
    spellings |= {number: spelling for spelling, number in special_ids.items()}
    return Vocabulary(
        byte_ids=np.array([ids[chr(character)] for character in byte_of], np.int32),
        merges=MergeTable.of(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        ),
        special_ids=special_ids,
        spellings=pa.array(
            map(spellings.get, range(max(spellings) + 1)), pa.large_binary()
        ),
        classes=character_classes(),
    )


def _find_unsupported_options(definition: dict) -> list[str]:
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    differs = {
        "model": model["type"] != "BPE",
        "normalizer": definition["normalizer"],
        "pre_tokenizer": splitter.get("type") != "ByteLevel"
        or not splitter.get("use_regex", True),
        "add_prefix_space": splitter.get("add_prefix_space"),
        "decoder": (definition["decoder"] or {}).get("type") != "ByteLevel",
        "added_tokens": any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or not token["special"]
            for token in definition["added_tokens"]
        ),
    }
    return [name for name, value in differs.items() if value] + [
        name for name in options if model.get(name)
    ]
