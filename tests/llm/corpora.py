"""Small test corpora. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import frame

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "start",
    "key",
    "count",
    "size",
    "part",
    "digest",
    "result",
    "words",
    "host",
    "a.b",
    "odd `name`",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünï code  字 😀 \x00\x1c end\n\n",
    "<|endoftext|> it's",
)


def generate_text(seed: int, num_words: int, vocab_size: int = 50_000) -> str:
    """Generate a text of synthetic words. Texts with different seeds share no phrases."""
    rng = random.Random(seed)
    octal_ids = (f"{rng.randrange(vocab_size):o}" for _ in range(num_words))
    syllables = dict(
        zip(map(ord, "01234567"), ("ka", "lo", "mi", "ne", "pu", "ra", "so", "ti"))
    )
    return " ".join(octal_ids).translate(syllables)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return frame(spark, "doc_id long, text string", rows).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


@cache
def tokenizer(name: str) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def encode_with_eos(name: str, text: str | None) -> list[int]:
    """Encode the full text with the reference tokenizer and append the EOS token id."""
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]
