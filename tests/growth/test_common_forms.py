"""Tests that the fast paths for common values match the general parsers. Malformed inputs are synthetic."""

import random
import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from awardlens.functions.contractors import contractor_label
from awardlens.functions.dates import parse_timestamp
from tests.support import evaluate


def generate_corrupted_variants(valid_texts: list[str], characters: str) -> set[str]:
    rng, texts = random.Random(3), set(valid_texts)
    for _ in range(4000):
        text = rng.choice(valid_texts)
        pos = rng.randint(0, len(text))
        texts.add(
            text[:pos] + rng.choice(["", *characters]) + text[pos + rng.randint(0, 2) :]
        )
    return texts


def test_parses_wrapped_epochs_around_thirteen_digits(spark):
    def reference_parse(text: str) -> datetime | None:
        if not (match := re.fullmatch(r"/Date\((-?[0-9]++).*\)/", text, re.S)):
            return None
        epoch = int(match[1])
        try:
            return datetime(1970, 1, 1) + timedelta(
                milliseconds=epoch if abs(epoch) > 10**12 else epoch * 1000
            )
        except OverflowError:
            return None

    texts = generate_corrupted_variants(
        [
            "/Date(1735790400000)/",
            "/Date(1000000000000-0400)/",
            "/Date(1735790400+0400)/",
        ],
        "019 .+-)/e\n",
    )
    assert evaluate(spark, parse_timestamp, texts) == {
        text: reference_parse(text) for text in texts
    }


def test_contractor_label_fast_path_matches_json_parser(spark):
    valid_texts = [
        '[{"Name": "A \\"B\\", C", "Role": "x"}]',
        '{"name":"ñ]","Nme":"B"}',
        '[{"Name":"A"}, {"name":"$1","Names":"C"},"[D, "]',
        '["A","B"]',
    ]
    texts = generate_corrupted_variants(valid_texts, '[]{}",: \\\taN')
    # A leading space does not change the JSON value, but bypasses the fast path and forces a full parse.
    parsed = evaluate(
        spark, lambda text: contractor_label(F.concat(F.lit(" "), text)), texts
    )
    expected = {
        text: text if label == f" {text}" else label for text, label in parsed.items()
    }
    assert evaluate(spark, contractor_label, texts) == expected
    assert [expected[text] for text in valid_texts] == [
        'A "B", C',
        "ñ]",
        "A; $1; [D, ",
        "A; B",
    ]
