"""Tests for applying corrections from rule files and the review log."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from awardlens.operators.corrections import apply_corrections
from awardlens.operators.reviews import apply_decisions
from awardlens.schema import CONTRACTS, REVIEW_DECISIONS, RULE_FILES
from awardlens.sources.rule_files import read_rule_files
from tests.support import assert_same_rows, frame, collect_sorted_tuples

SCHEMA = "id long, amt decimal(18,2), svc string"
ONE, TWO, NO_ID = ROWS = [(1, 100, "a"), (2, 200, "b"), (None, 300, "c")]


def corrected(spark, rules: dict | str, rows=ROWS, schema=SCHEMA) -> list[tuple]:
    rule_files_df = frame(
        spark, RULE_FILES, [(1, rules if isinstance(rules, str) else json.dumps(rules))]
    )
    return collect_sorted_tuples(
        apply_corrections(frame(spark, schema, rows), rule_files_df)
    )


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        ({"Drop": {"ID": 1}}, [TWO, NO_ID]),
        (
            {
                "Drop": [{"id": None}, {}, None, {"amt": 100.001}, {"id": 1, "ID": 2}],
                "Fix": {"id": 1},
            },
            ROWS,
        ),
        ({"Fix": {"svc_new": "z"}}, [(1, 100, "z"), (2, 200, "z"), (None, 300, "z")]),
        (
            {"Fix": [{"amt": 100, "amt_new": 200}, {"amt": 200, "amt_new": 5}]},
            [(1, 5, "a"), (2, 5, "b"), NO_ID],
        ),
        (
            {"Fix": {"amt": 100, "amt_new": 1, "svc_new": "z"}},
            [(1, 1, "a"), TWO, NO_ID],
        ),
        (
            {"Fix": {"amt": 1e2, "svc_new": None, "amt_new": 1}},
            [(1, 1, None), TWO, NO_ID],
        ),
        (
            {"Fix": {"id": 1, "amt_new": 200}, "Drop": {"amt": 200}},
            [(1, 200, "a"), NO_ID],
        ),
    ],
)
def test_rules_run_in_order(spark, rules, expected):
    assert corrected(spark, rules) == expected


@pytest.mark.parametrize(
    ("rules", "message"),
    [
        (
            {"Drop": {"colour": 1}, "Fix": {"size_new": 2}},
            "unknown columns: colour, size",
        ),
        ({"Fix": {"amt_new": "much"}}, "do not fit the columns amt"),
        ({"Fix": [1]}, "Rule file 1"),
        ('{"Fix": [{"id": 1', "Rule file 1"),
    ],
)
def test_invalid_rules_raise(spark, rules, message):
    with pytest.raises(Exception, match=message):
        corrected(spark, rules)


def test_thousands_of_rules_run_as_joins(spark):
    rules = {"Fix": [{"id": n, "amt": n, "amt_new": -n} for n in range(5000)]}
    rows = [(n, n, "a") for n in range(4990, 5010)]
    assert corrected(spark, rules, rows) == [
        (n, -n if n < 5000 else n, "a") for n in range(4990, 5010)
    ]


def _apply_rules_sequentially(
    rows: list[dict], drops: list[dict], fixes: list[dict]
) -> list[tuple]:
    def matches(rule: dict, row: dict) -> bool:
        return all(
            value is not None and row[name] == value
            for name, value in rule.items()
            if name in row
        )

    remaining_rows = [
        dict(row)
        for row in rows
        if not any(rule and matches(rule, row) for rule in drops)
    ]
    for rule in fixes:
        for name, value in rule.items():
            for row in remaining_rows:
                if name.endswith("_new") and matches(rule, row):
                    row[name.removesuffix("_new")] = value
    return [tuple(row.values()) for row in remaining_rows]


def _rules_strategy(keys: list[str], **kwargs):
    return st.lists(
        st.dictionaries(
            st.sampled_from(keys), st.sampled_from([1, 2, 1, 2, None]), min_size=2
        ),
        **kwargs,
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    drops=_rules_strategy(["a", "b", "c"], max_size=2),
    fixes=_rules_strategy(["a", "b", "c", "b_new", "c_new"], min_size=6),
)
def test_generated_rules_match_sequential_application(spark, drops, fixes):
    rows = [
        {"a": a, "b": b, "c": c}
        for a in (1, 2, None)
        for b in (1, 2, None)
        for c in (1, 2, None)
    ]
    actual = corrected(
        spark, {"Fix": fixes, "Drop": drops}, rows, "a long, b int, c long"
    )
    assert_same_rows(actual, _apply_rules_sequentially(rows, drops, fixes))


def test_rule_file_numbers_are_parsed_from_file_names(spark, tmp_path):
    for name in ("020-later.json", "3.json", "general.json"):
        (tmp_path / name).write_text(f'{{\n"note": "{name}"\n}}')
    file_names = {
        file_no: json.loads(body)["note"]
        for file_no, body in collect_sorted_tuples(
            read_rule_files(spark, str(tmp_path))
        )
    }
    assert file_names == {0: "general.json", 3: "3.json", 20: "020-later.json"}
    (tmp_path / "20.json").write_text("{}")
    with pytest.raises(ValueError, match="20"):
        read_rule_files(spark, str(tmp_path))


def test_zero_byte_rule_file_raises(spark, tmp_path):
    (tmp_path / "my rules.json").touch()
    with pytest.raises(ValueError, match="my rules.json"):
        read_rule_files(spark, str(tmp_path))


@pytest.mark.parametrize("history_limit", [3, 1000])
def test_review_fixes_chain_in_log_order_regardless_of_history_limit(
    spark, history_limit
):
    choice = random.Random(4).choice
    amounts = [1, 2, 3, 4, 5]
    fixes = [
        (7001 * i, choice([1, 1, 1, 2]), choice(amounts), choice(amounts))
        for i in range(80)
    ]
    fixes += [(10**6, 2, 1, None), (10**6 + 1, 2, None, 9), (10**6 + 2, 3, 1, 2)]
    fixes += [(2 * 10**6 + i, 4, 1, 1) for i in range(9)]
    review_log = [
        (review_id, contract_id, "acme", old, "fix", new)
        for review_id, contract_id, old, new in fixes
    ]
    review_log += [
        (-1, 4, "acme", None, "drop"),
        (-2, 3, "other", 1, "drop"),
        (-3, None, "acme", 1, "drop"),
    ]
    input_rows = [
        (contract_id, amount)
        for contract_id in (1, 2, 3, 4, None)
        for amount in [*amounts, 1, None]
    ]

    expected = []
    for contract_id, amount in input_rows:
        fixes_applied = 0
        for _, target_id, old, new in fixes:
            if target_id == contract_id and amount is not None and amount == old:
                amount, fixes_applied = new, fixes_applied + 1
        expected += [(contract_id, amount, fixes_applied)] * (contract_id != 4)

    df = frame(
        spark,
        CONTRACTS,
        [
            {"contractid": c, "contractors": "ACME", "amounttopay": a}
            for c, a in input_rows
        ],
    )
    reviewed_df = apply_decisions(
        df, frame(spark, REVIEW_DECISIONS, review_log[::-1]), history_limit
    )
    assert_same_rows(
        collect_sorted_tuples(
            reviewed_df.selectExpr("contractid", "int(amounttopay)", "fixes_applied")
        ),
        expected,
    )
