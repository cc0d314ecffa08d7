"""Convert chat logs with tool use into training transcripts by validating, ordering and joining calls to results.

A message has a ``conv_id``, a ``turn``, a ``role`` and a ``text``. It may contain ``tool_calls``, a
list of ``id``, ``name`` and ``arguments`` (JSON), or respond to a call through its ``tool_call_id``.
An argument ``{"$result": id}`` references the result of another call, which must come first.

Calls from earlier turns are already ordered, so only calls within a message need sorting. Everything
else is a hash join on conversation and call id, and no task ever holds a whole conversation.
"""

import heapq
from collections.abc import Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from awardlens.llm import argument_schemas, canonical_json, tasks
from awardlens.llm.tasks import Batches, map_batches
from awardlens.sources.scratch import stash

_STEP_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "step": pa.int32(),
        "kind": pa.string(),
        "call_id": pa.string(),
        "tool": pa.string(),
        "uses": pa.list_(pa.string()),
        "problems": pa.list_(pa.string()),
        "json": pa.string(),
        "content": pa.string(),
    }
)


def link_tool_calls(messages: DataFrame, tools: Mapping[str, dict]) -> DataFrame:
    """Join tool calls to their results and return transcript steps, to be read in ``turn``, ``step`` order.

    ``tools`` maps each tool to the JSON Schema of its arguments. A step's ``kind`` is ``message``
    (step 0), ``call`` (from step 1, in dependency order) or ``result``. A call's canonical ``json``
    includes its first result, logged at ``result_turn``; a result is a separate step only if it
    matches no call. ``problems`` lists all validation errors for a step.

    Rows are deduplicated on the message columns, and other columns are ignored. Null is a valid
    conversation id, role or text. A call without an id has no result, null or blank arguments
    default to ``{}``, and a null turn is neither before nor after any other. Calls with duplicate
    ids share their result and are flagged. Texts are never truncated, and empty input produces no
    steps.
    """
    for schema in tools.values():
        argument_schemas.require_supported_schema(schema)
    columns = ["conv_id", "turn", "role", "text", "tool_calls", "tool_call_id"]
    distinct_messages = messages.select(*columns).toDF(*columns).distinct()
    steps = stash(
        map_batches(
            distinct_messages,
            _extract_steps,
            from_arrow_schema(_STEP_SCHEMA),
            dict(tools),
        )
    )
    steps = steps.withColumn("key", _build_call_key(F.col("call_id")))
    message_steps, calls, results = (
        steps.where(F.col("kind") == kind) for kind in ("message", "call", "result")
    )
    call_stats = calls.groupBy("key").agg(
        F.min("turn").alias("first_turn"), F.count("*").alias("calls")
    )
    first_result = F.min(F.struct(F.col("turn").alias("result_turn"), "content")).alias(
        "answer"
    )
    result_stats = results.groupBy("key").agg(
        first_result, F.count("*").alias("results")
    )

    linked = calls
    for right_df in (
        call_stats,
        result_stats,
        _find_unresolved_dependencies(calls, call_stats),
    ):
        linked = linked.join(right_df.hint("shuffle_hash"), "key", "left")
    checks = {
        "repeated id": F.col("calls") > 1,
        "no result": F.col("results").isNull(),
        "several results": F.col("results") > 1,
        "result before call": F.col("answer.result_turn") < F.col("turn"),
    }
    problems = F.array_compact(
        F.array(*(F.when(condition, problem) for problem, condition in checks.items()))
    )
    # "result" sorts after the call's other keys, so the object stays canonical.
    json_with_result = F.concat(
        F.left("json", F.length("json") - 1),
        F.lit(',"result":'),
        "answer.content",
        F.lit("}"),
    )
    linked = linked.withColumns(
        {
            "result_turn": F.col("answer.result_turn"),
            "problems": F.concat("problems", problems, F.coalesce("unmet", F.array())),
            "json": F.coalesce(json_with_result, "json"),
        }
    )
    other_steps = message_steps.unionByName(
        results.join(call_stats.hint("shuffle_hash"), "key", "left_anti")
    )
    return linked.unionByName(other_steps, allowMissingColumns=True).select(
        "conv_id",
        "turn",
        "step",
        "kind",
        "call_id",
        "tool",
        "result_turn",
        "problems",
        "json",
    )


def build_transcripts(steps: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Aggregate steps into one JSON array per conversation ``part``, marked ``valid`` if no step has problems."""
    sorted_json = F.array_sort(F.collect_list(F.struct("turn", "step", "json")))["json"]
    return steps.groupBy(
        "conv_id", F.floor(F.col("turn") / turns_per_part).alias("part")
    ).agg(
        F.concat(F.lit("["), F.array_join(sorted_json, ","), F.lit("]")).alias("json"),
        F.every(F.size("problems") == 0).alias("valid"),
    )


def _build_call_key(call_id: Column) -> Column:
    """Build the join key as a struct so null conversation ids match. Calls without an id get a surrogate key."""
    surrogate_id = F.when(call_id.isNull(), F.xxhash64("turn", "step", "json"))
    return F.struct("conv_id", call_id.alias("call_id"), surrogate_id.alias("apart"))


def _find_unresolved_dependencies(calls: DataFrame, call_stats: DataFrame) -> DataFrame:
    dependencies = calls.withColumn("used", F.explode("uses")).select(
        F.col("key").alias("user"),
        "turn",
        "used",
        _build_call_key(F.col("used")).alias("key"),
    )
    is_later = F.col("first_turn") > F.col("turn")
    problem = F.concat(
        F.when(F.col("calls").isNull(), "uses unknown call ").when(
            is_later, "uses later call "
        ),
        "used",
    )
    unresolved = dependencies.join(
        call_stats.hint("shuffle_hash"), "key", "left"
    ).where(problem.isNotNull())
    return unresolved.groupBy(F.col("user").alias("key")).agg(
        F.array_sort(F.collect_set(problem)).alias("unmet")
    )


def _extract_steps(batches: Batches, tools: dict[str, dict]) -> Batches:
    for chunk in tasks.chunk_text_batches(batches):
        steps = [
            message | step
            for message in chunk.to_pylist()
            for step in _parse_message_steps(message, tools)
        ]
        yield pa.RecordBatch.from_pylist(steps, _STEP_SCHEMA)


def _parse_message_steps(message: dict, tools: dict[str, dict]) -> Iterator[dict]:
    payload = {"role": message["role"], "content": message["text"]}
    if (tool_call_id := message["tool_call_id"]) is None:
        yield {
            "step": 0,
            "kind": "message",
            "problems": [],
            "json": canonical_json.dumps(payload),
        }
    else:
        yield {
            "step": 0,
            "kind": "result",
            "call_id": tool_call_id,
            "problems": ["no call"],
            "json": canonical_json.dumps(payload | {"tool_call_id": tool_call_id}),
            "content": canonical_json.dumps(message["text"]),
        }
    calls = [
        _validate_call(call, tools) for call in message["tool_calls"] or () if call
    ]
    for step, call in enumerate(_sort_topologically(calls), 1):
        yield call | {"step": step}


def _validate_call(call: dict, tools: dict[str, dict]) -> dict:
    problems = ["no id"] * (call["id"] is None) + ["unknown tool"] * (
        call["name"] not in tools
    )
    try:
        arguments = canonical_json.parse((call["arguments"] or "").strip() or "{}")
    except ValueError:
        arguments = call["arguments"]
        problems.append("arguments are not JSON")
    else:
        problems += argument_schemas.iter_violations(
            arguments, tools.get(call["name"], True)
        )
    return {
        "kind": "call",
        "call_id": call["id"],
        "tool": call["name"],
        "uses": sorted(set(argument_schemas.iter_references(arguments))),
        "problems": problems,
        "json": canonical_json.dumps(
            {"arguments": arguments, "id": call["id"], "name": call["name"]}
        ),
    }


def _sort_topologically(calls: list[dict]) -> Iterator[dict]:
    """Yield calls in dependency order, breaking ties by log order. Calls blocked by a cycle come last."""
    index_by_id = {
        call["call_id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    pending = dict(enumerate(calls))
    graph = TopologicalSorter()
    for index, call in pending.items():
        graph.add(
            index,
            *(
                index_by_id[dependency]
                for dependency in call["uses"]
                if dependency in index_by_id
            ),
        )
    with suppress(CycleError):
        graph.prepare()
    ready = sorted(graph.get_ready())
    while ready:
        graph.done(index := heapq.heappop(ready))
        yield pending.pop(index)
        for unblocked in graph.get_ready():
            heapq.heappush(ready, unblocked)
    for call in pending.values():
        yield call | {"problems": [*call["problems"], "circular use"]}
