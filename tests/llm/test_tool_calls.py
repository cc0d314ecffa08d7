"""Test tool call linking. All chat messages are synthetic."""

import json
import random
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from awardlens.llm import canonical_json
from awardlens.llm.argument_schemas import require_supported_schema, iter_violations
from awardlens.llm.tool_calls import link_tool_calls, build_transcripts
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import frame, get_physical_plan, collect_sorted_tuples

MESSAGES_SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
TOOLS = {"add": {"type": "object", "properties": {"n": {"type": "integer"}}}}


def make_assistant_message(turn, *calls, conv_id=1) -> tuple:
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_message(turn, call_id, text="ok", conv_id=1) -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def make_dependent_call(call_id: str, dependency_id: str) -> tuple:
    return call_id, "add", json.dumps({"n": {"$result": dependency_id}})


def test_transcript_lists_calls_in_dependency_order_with_results(spark):
    rows = [
        (1, 0, "user", 'Add "é"', None, None),
        make_assistant_message(
            1,
            make_dependent_call("c", "b"),
            make_dependent_call("b", "a"),
            ("a", "add", ' {"z": 1.50, "n": 2.0}'),
        ),
        *(
            make_tool_message(turn, call_id, call_id.upper())
            for turn, call_id in ((2, "c"), (3, "a"), (900, "b"))
        ),
        make_tool_message(2, "a", "other", conv_id=2),
    ]
    steps_df = link_tool_calls(frame(spark, MESSAGES_SCHEMA, rows), TOOLS)
    assert "ShuffledHashJoin" in get_physical_plan(steps_df)
    assert collect_sorted_tuples(build_transcripts(steps_df)) == [
        (
            1,
            0,
            '[{"content":"Add \\"é\\"","role":"user"},{"content":null,"role":"assistant"},'
            '{"arguments":{"n":2,"z":1.5},"id":"a","name":"add","result":"A"},'
            '{"arguments":{"n":{"$result":"a"}},"id":"b","name":"add","result":"B"},'
            '{"arguments":{"n":{"$result":"b"}},"id":"c","name":"add","result":"C"}]',
            True,
        ),
        (2, 0, '[{"content":"other","role":"tool","tool_call_id":"a"}]', False),
    ]


def test_reports_all_validation_errors_without_dropping_calls(spark):
    rows = [
        make_assistant_message(
            1,
            make_dependent_call("x", "y"),
            make_dependent_call("y", "x"),
            ("free", "add", None),
        ),
        make_assistant_message(
            2,
            make_dependent_call("early", "late"),
            make_dependent_call("lost", "nowhere"),
            None,
            (None, None, ""),
        ),
        make_assistant_message(
            3,
            ("late", "add", '{"n": "2"}'),
            ("cut", "add", '{"n":'),
            ("twice", "add", "{}"),
            ("twice", "add", "{}"),
        ),
        *(
            make_tool_message(9, call_id)
            for call_id in ("x", "y", "free", "early", "lost", "late", "twice", "free")
        ),
        make_tool_message(0, "cut"),
        make_tool_message(10, "late"),
    ]
    calls_df = link_tool_calls(frame(spark, MESSAGES_SCHEMA, rows), TOOLS).filter(
        "kind = 'call'"
    )
    assert [
        row[2:]
        for row in collect_sorted_tuples(
            calls_df, "turn", "step", "call_id", "problems"
        )
    ] == [
        ("free", []),
        ("x", ["circular use"]),
        ("y", ["circular use"]),
        ("early", ["uses later call late"]),
        ("lost", ["uses unknown call nowhere"]),
        (None, ["no id", "unknown tool", "no result"]),
        ("late", ["$.n: type", "several results"]),
        ("cut", ["arguments are not JSON", "result before call"]),
        ("twice", ["repeated id"]),
        ("twice", ["repeated id"]),
    ]


def test_calls_use_first_topological_order_and_earliest_result(spark):
    def is_topological_order(order: tuple, dependencies: dict) -> bool:
        return all(
            dependencies[call_id] in (None, *order[:i])
            for i, call_id in enumerate(order)
        )

    rng, rows, expected = random.Random(0), [], []
    for conv_id in range(80):
        call_ids = rng.sample("abcde", rng.randint(1, 5))
        dependencies = {
            call_id: rng.choice([None, *call_ids[:i]])
            for i, call_id in enumerate(call_ids)
        }
        rng.shuffle(call_ids)
        calls = [
            (
                make_dependent_call(call_id, dependencies[call_id])
                if dependencies[call_id]
                else (call_id, "add", "{}")
            )
            for call_id in call_ids
        ]
        results = [
            (turn, rng.choice(call_ids), f"result {turn}") for turn in range(2, 7)
        ]
        rows += [
            make_assistant_message(1, *calls, conv_id=conv_id),
            *(make_tool_message(*result, conv_id) for result in results),
        ]
        for step, call_id in enumerate(
            next(
                order
                for order in permutations(call_ids)
                if is_topological_order(order, dependencies)
            ),
            1,
        ):
            call_results = [
                text for _, result_call_id, text in results if result_call_id == call_id
            ]
            call = {
                "arguments": json.loads(calls[call_ids.index(call_id)][2]),
                "id": call_id,
                "name": "add",
            }
            call_json = json.dumps(
                call | ({"result": call_results[0]} if call_results else {}),
                separators=(",", ":"),
            )
            expected.append(
                (
                    conv_id,
                    step,
                    call_json,
                    {0: ["no result"], 1: []}.get(
                        len(call_results), ["several results"]
                    ),
                )
            )
    rng.shuffle(rows)
    calls_df = link_tool_calls(frame(spark, MESSAGES_SCHEMA, rows), TOOLS).filter(
        "kind = 'call'"
    )
    assert (
        collect_sorted_tuples(calls_df, "conv_id", "step", "json", "problems")
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (None,) * 6,
        *[make_assistant_message(None, ("a", "add", "{}"), conv_id=None)] * 2,
        make_tool_message(None, "a", long_text, conv_id=None),
    ]
    steps_df = link_tool_calls(
        with_conflicting_columns(frame(spark, MESSAGES_SCHEMA, rows)), TOOLS
    )
    assert collect_sorted_tuples(steps_df, "json", "problems") == [
        (f'{{"arguments":{{}},"id":"a","name":"add","result":"{long_text}"}}', []),
        ('{"content":null,"role":"assistant"}', []),
        ('{"content":null,"role":null}', []),
    ]
    assert link_tool_calls(frame(spark, MESSAGES_SCHEMA, []), TOOLS).collect() == []


def test_canonical_json_number_format_and_key_order_match_spec():
    input_json = (
        '{"\\ufb33": [333333333.33333329, 1E30, 4.50, 2e-3, 1e-27, -0.0, 1e20, 1e-6],'
    )
    input_json += ' "\\ud83d\\ude00": "\\u000f\\/"}'
    assert canonical_json.dumps(canonical_json.parse(input_json)) == (
        '{"😀":"\\u000f/","\ufb33":[333333333.3333333,1e+30,4.5,0.002,1e-27,0,100000000000000000000,0.000001]}'
    )


@pytest.mark.parametrize(
    "text",
    ['{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"', "{} x", "[" * 5000 + "]" * 5000],
    ids=range(6),
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        canonical_json.parse(text)


SCALARS = st.none() | st.booleans() | st.integers() | st.floats(-1e15, 1e15) | st.text()


@given(
    st.recursive(
        SCALARS,
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
        max_leaves=10,
    )
)
def test_canonical_json_round_trip(value):
    assert canonical_json.parse(canonical_json.dumps(value)) == value


def test_validates_schema_keywords_and_rejects_unsupported_ones():
    schema = {
        "required": ["q"],
        "additionalProperties": False,
        "properties": {
            "tags": {"maxItems": 2, "items": {"type": "string", "pattern": "^[a-z]+$"}},
            "size": {
                "anyOf": [{"type": "null"}, {"type": "number", "exclusiveMinimum": 0}]
            },
            "flag": {"enum": [0, 1]},
        },
    }
    assert list(
        iter_violations(
            {"tags": ["ok", "NO", 3], "size": 0, "flag": True, "more": 1}, schema
        )
    ) == [
        "$.q: required",
        "$.tags: maxItems",
        "$.tags[1]: pattern",
        "$.tags[2]: type",
        "$.size: anyOf",
        "$.flag: enum",
        "$.more: not allowed",
    ]
    with pytest.raises(ValueError, match="oneOf"):
        require_supported_schema({"properties": {"a": {"oneOf": []}}})
