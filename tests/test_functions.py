"""Test column functions against hand-computed values. Malformed inputs are synthetic."""

import json
import random
import re
from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest

from awardlens.functions import dates, keys, numbers
from awardlens.functions.contractors import contractor_label
from awardlens.functions.firm_names import firm_key
from awardlens.functions.free_dates import free_text_timestamp
from awardlens.functions.page_bodies import page_counts
from tests.support import evaluate


def assert_evaluates_to(
    spark, function, expected: dict, data_type: str = "string"
) -> None:
    assert evaluate(spark, function, expected, data_type) == expected


def test_wrapped_epoch_unit_is_inferred_from_magnitude(spark):
    expected = {
        "/Date(1735790400000)/": datetime(2025, 1, 2, 4),
        "/Date(1735790400123-0400)/": datetime(2025, 1, 2, 4, 0, 0, 123000),
        "/Date(1735790400)/": datetime(2025, 1, 2, 4),
        "/Date(-1100000000000)/": datetime(1935, 2, 22, 12, 26, 40),
        "/Date(1000000000001)/": datetime(2001, 9, 9, 1, 46, 40, 1000),
        "/Date(253402300799999)/": datetime(9999, 12, 31, 23, 59, 59, 999000),
        "/Date(-62135596800)/": datetime(1, 1, 1),
    }
    unparseable = [
        "/Date(253402300800000)/",
        "/Date(-62135596801)/",
        "/Date(946684800000)/",
        "/Date(abc)/",
        "/Date(1)",
    ]
    assert_evaluates_to(
        spark,
        dates.parse_timestamp,
        expected | dict.fromkeys([*unparseable, "/Date(-9223372036854775808)/"]),
    )


def test_parse_timestamp_accepts_explicit_epoch_unit(spark):
    assert_evaluates_to(
        spark,
        partial(dates.parse_timestamp, unit="ms"),
        {"/Date(946684800000)/": datetime(2000, 1, 1)},
    )
    assert_evaluates_to(
        spark, partial(dates.parse_timestamp, unit="s"), {"/Date(1735790400000)/": None}
    )
    with pytest.raises(ValueError, match="days"):
        dates.parse_timestamp("given", "days")


def test_numeric_epochs_are_truncated_toward_zero(spark):
    expected = {
        1.9: datetime(1970, 1, 1, 0, 0, 1),
        -1.9: datetime(1969, 12, 31, 23, 59, 59),
        float("inf"): None,
    }
    assert_evaluates_to(spark, dates.epoch_timestamp, expected, "double")


def test_date_strings_preserve_wall_clock_time(spark):
    expected = {
        "03/04/2025": datetime(2025, 3, 4),
        "25/12/2025": datetime(2025, 12, 25),
        "2025-01-02T23:30:00-04:00": datetime(2025, 1, 2, 23, 30),
        "2024-09-08 00:30:00.1234567": datetime(2024, 9, 8, 0, 30, 0, 123456),
    }
    unparseable = [
        "2025",
        "2025-1-2",
        " 2025-01-02",
        "0000-01-01",
        "2025-01-02T24:00:00",
        "31/02/2020",
        "",
        None,
    ]
    assert_evaluates_to(
        spark, dates.parse_timestamp, expected | dict.fromkeys(unparseable)
    )


def test_iso_formatting_is_idempotent(spark):
    expected = {
        "/Date(1735790400120-0400)/": "2025-01-02T04:00:00.120000",
        "2025-01-02 04:00:00.000Z": "2025-01-02T04:00:00+00:00",
        "2025-01-02T04:00:00-0430": "2025-01-02T04:00:00-04:30",
        "1/2/0025": "0025-01-02T00:00:00",
        "junk": "junk",
    }
    expected |= {text: text for text in expected.values()}
    assert_evaluates_to(
        spark, lambda text: dates.iso_text(text, dates.parse_timestamp(text)), expected
    )
    expected_changed = {text: text != formatted for text, formatted in expected.items()}
    assert_evaluates_to(
        spark,
        lambda text: dates.differs_from_iso_text(text, dates.parse_timestamp(text)),
        expected_changed,
    )


def test_free_text_dates(spark):
    expected = {
        "Apr 14, 2016": datetime(2016, 4, 14),
        "1-Apr-2016 3:15 PM": datetime(2016, 4, 1, 15, 15),
        "2009.01.29": datetime(2009, 1, 29),
        "Tuesday, the 3rd of March 2020 at 12am": datetime(2020, 3, 3),
        "miércoles 4 de diciembre de 2019, 12:05:09 p. m.": datetime(
            2019, 12, 4, 12, 5, 9
        ),
        "Thu, 02 Jan 2025 04:00:00 -0400": datetime(2025, 1, 2, 4),
        "Thu Jan 2 04:00:00 AST 2025": datetime(2025, 1, 2, 4),
        "2025-1-2T04:30Z": datetime(2025, 1, 2, 4, 30),
        "25.12.99": datetime(1999, 12, 25),
        "3/4/25 23:59:59.5": datetime(2025, 3, 4, 23, 59, 59, 500000),
        "20250102": datetime(2025, 1, 2),
        "20250102T043000Z": datetime(2025, 1, 2, 4, 30),
        "14 Apr 2016 10:30 CET": datetime(2016, 4, 14, 10, 30),
        "10:30 Apr 14 2016": datetime(2016, 4, 14, 10, 30),
        "April 14, 2016 at noon": datetime(2016, 4, 14, 12),
        "Apr 14 2012 midnight": datetime(2012, 4, 14),
        "Apr 14 2016 3.15 pm": datetime(2016, 4, 14, 15, 15),
        "14ABR2016": datetime(2016, 4, 14),
    }
    unparseable = [
        "pendiente",
        "N/D",
        "",
        "31/02/2020",
        "00/00/0000",
        "April 2016",
        "/Date(99)/",
        "1 May 2020 25:00",
    ]
    unparseable += ["lot 1 2 2020", "1 May 2020 13:00 pm", None]
    assert_evaluates_to(
        spark, free_text_timestamp, expected | dict.fromkeys(unparseable)
    )


def test_contractor_labels(spark):
    expected = {
        '[{"Name":"A"},{"name":"B"}]': "A; B",
        '{"Name":"A"}': "A",
        '"A"': "A",
        '[{"Name":"","name":"b"}]': "b",
        '[{"name":""}]': "",
        '[{"Name":"old","Name":"new"}]': "new",
        '[{"Name":"A"},"{\\"Name\\":\\"B\\"}"]': 'A; {"Name":"B"}',
        '["A",7,null,true,["x"]]': 'A; 7; true; ["x"]',
        ' [ {"Name": 12} ]\n': "12",
        " 123 ": "123",
        '["A",100.10,1.0,-0,2E+3,"1.50"]': "A; 100.10; 1.0; -0; 2E+3; 1.50",
        '[{"Name":12345678.5}]': "12345678.5",
        '["A",[{"b":0.50,"a":2}]]': 'A; [{"b":0.50,"a":2}]',
        '["A",{"Name":"B","x":1,"x":2}]': "A; B",
        ' [{"Name":"B","x":1,"x":2}]': "B",
        '["\\u007b}"]': "{}",
    }
    missing_names = ['[{"Name":""}]', '{"NAME":"A"}', "[]", "{}", "null", None]
    invalid_json = [
        "Acme Inc",
        "123 Corp",
        "007",
        "",
        '"A","B"',
        '["A"] x',
        '["A"]]',
        "['A']",
        "[NaN]",
        '[{"Name":"A"',
    ]
    invalid_json += [
        '{"Name":"A"}]],"closed":true} junk',
        '"A"],"x":["B"',
        '"A"],"value":["B"',
        '"A"]}}',
        "{1.5:2}",
        "01.5",
    ]
    assert_evaluates_to(
        spark,
        contractor_label,
        expected | dict.fromkeys(missing_names) | {text: text for text in invalid_json},
    )


def _reference_label(text: str) -> str | None:
    try:
        value = json.loads(text)
    except ValueError:
        return text
    names = []
    for item in value if isinstance(value, list) else [value]:
        if isinstance(item, dict):
            item = item.get("name") if item.get("Name") in (None, "") else item["Name"]
        if item is not None:
            names.append(
                item
                if isinstance(item, str)
                else json.dumps(item, separators=",:", ensure_ascii=False)
            )
    return "; ".join(names) if names else None


def test_contractor_labels_match_stdlib_on_fuzzed_json(spark):
    rng = random.Random(6)
    valid_json = [
        '[{"Name": "A"}]',
        '[{"Name":"","name":"b\\n"},{"Name":"ñ"}]',
        '["A",7,null,true]',
        '{"name":"A"}',
        '"A"',
    ]
    fuzzed_inputs = set()
    for _ in range(5000):
        text = rng.choice(valid_json)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'[]{}",: \\\n\t0x'])
                + text[pos + rng.randint(0, 2) :]
            )
        fuzzed_inputs.add(text)
    assert_evaluates_to(
        spark,
        contractor_label,
        {text: _reference_label(text) for text in fuzzed_inputs},
    )


def test_match_key_agrees_with_python_unicode_lowercasing(spark):
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code <= 0xDFFF]
    names = [
        "".join(characters[start : start + 64])
        for start in range(0, len(characters), 64)
    ]
    assert_evaluates_to(
        spark,
        keys.match_key,
        {name: re.sub("[^0-9a-z]", "", name.lower()) for name in names},
    )


def test_match_keys(spark):
    expected_keys = {
        "Acme Consulting, LLC": ("acmeconsultingllc", "acmeconsulting, llc"),
        "Peña & Hijos": ("peahijos", "pea & hijos"),
        "Pen\N{COMBINING TILDE}a Í": ("pena", "pena í"),
        "A &amp; B": ("aampb", "aamp; b"),
        "İ\N{KELVIN SIGN}_x": ("ikx", "ik_x"),
        "\N{KELVIN SIGN}": ("k", "k"),
        "---": ("", ""),
        None: ("", ""),
    }
    assert_evaluates_to(
        spark, keys.match_key, {name: full for name, (full, _) in expected_keys.items()}
    )
    assert_evaluates_to(
        spark,
        keys.first_run_key,
        {name: first for name, (_, first) in expected_keys.items()},
    )
    assert_evaluates_to(
        spark,
        keys.has_match_key,
        {name: full != "" for name, (full, _) in expected_keys.items()},
    )


def test_firm_keys(spark):
    expected = {
        "Peña & Hijos, Inc.": "penahijos",
        "PEÑA Y HIJOS INCORPORADO": "penahijos",
        "Pena-Hijos Co., C.S.P.": "penahijos",
        "Pena Hijos Crp": "penahijos",
        "Corp Zinc": "corpzinc",
        "澜柯栩 LLC": "澜柯栩",
    }
    assert_evaluates_to(spark, firm_key, expected)


def test_amounts_round_half_up_to_cents(spark):
    plain_amounts = {
        " 1.005 ": Decimal("1.01"),
        "-0.005": Decimal("-0.01"),
        "1e3": None,
        "$5": None,
        "9" * 17: None,
    }
    assert_evaluates_to(spark, numbers.parse_plain_amount, plain_amounts)
    assert_evaluates_to(
        spark,
        numbers.parse_json_amount,
        {"2.5E3": Decimal(2500), "1e300": None, "NaN": None, "": None},
    )


def test_page_counts(spark):
    expected = {
        '{"recordsTotal": 9, "recordsFiltered": 7, "data": [{"a": 1}, null, {}]}': (
            7,
            3,
        ),
        '{"recordsTotal": 9, "recordsFiltered": 0, "data": [1, "x", [2]]}': (9, 3),
        '{"recordsTotal": 9, "recordsFiltered": "7", "data": "[1]"}': (9, 0),
        '{"recordsTotal": 9.0, "data": {"a": 1}}': (0, 0),
        " {} ": (0, 0),
    }
    unparseable = ["[{}]", "null", '""', "{} {}", '{"data": [', "<html>", "", None]
    assert_evaluates_to(spark, page_counts, expected | dict.fromkeys(unparseable))
