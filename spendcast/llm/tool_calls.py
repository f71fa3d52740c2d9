"""Linking tool calls with their results for chat-format training data."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.scratch import Scratch

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}


def argument_errors(arguments: Any, schema: Mapping[str, Any]) -> list[str]:
    """Departures of parsed arguments from a JSON object schema: required, types, choices, unknown names."""
    if not isinstance(arguments, dict):
        return ["arguments are not an object"]
    properties = schema.get("properties", {})
    errors = [f"missing {name}" for name in schema.get("required", []) if name not in arguments]
    for name in sorted(arguments):
        value, wanted = arguments[name], properties.get(name)
        if wanted is None:
            errors += [f"unknown {name}"] if schema.get("additionalProperties") is False else []
            continue
        kind = wanted.get("type")
        if kind in _TYPES and (not isinstance(value, _TYPES[kind]) or (kind in ("integer", "number") and isinstance(value, bool))):
            errors.append(f"{name} is not {kind}")
        elif "enum" in wanted and value not in wanted["enum"]:
            errors.append(f"{name} is none of its choices")
    return errors


def canonical_json(value: Any) -> str:
    """JSON with sorted names and no optional white space, so that equal values are equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def checked_arguments(text: str | None, schema: Mapping[str, Any] | None) -> tuple[Any, list[str]]:
    """A call's arguments parsed, and what is wrong with them; unreadable arguments stay text.

    Readable means strict JSON (no ``NaN``) that can be written again: not nested too deeply for the parser, and
    without half characters such as a lone ``\\ud800``.
    """
    try:
        arguments = json.loads(text, parse_constant=_no_number) if text is not None else None
        canonical_json(arguments).encode()
    except UnicodeEncodeError:
        return text, ["arguments hold half characters"]
    except ValueError:
        return text, ["arguments are not JSON"]
    except RecursionError:
        return text, ["arguments are nested too deeply"]
    return arguments, ["unknown tool"] if schema is None else argument_errors(arguments, schema)


def _depths(calls: DataFrame, scratch: Scratch) -> DataFrame:
    """Number of earlier calls each call builds on, null on a cycle.

    Every round doubles the distance a call looks back, so a chain of any length takes few rounds.
    """
    keys = ["conversation", "call"]
    known = calls.select(*keys)
    parents = known.select("conversation", F.col("call").alias("after"), F.lit(True).alias("there"))
    jumps = scratch.save(calls.select(*keys, "after").join(parents, ["conversation", "after"], "left").select(
        *keys, F.when(F.col("there"), F.col("after")).alias("back"), F.when(F.col("there"), 1).otherwise(0).cast("long").alias("depth")))
    total, reach = jumps.count(), 1
    while reach <= total and jumps.where("back IS NOT NULL").limit(1).count():
        further = jumps.select("conversation", F.col("call").alias("back"), F.col("back").alias("next"), F.col("depth").alias("more"))
        following = scratch.save(jumps.join(further, ["conversation", "back"], "left").select(
            *keys, F.col("next").alias("back"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")))
        scratch.drop(jumps)
        jumps, reach = following, reach * 2
    return jumps.select(*keys, F.when(F.col("back").isNull(), F.col("depth")).alias("step"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping[str, Any]]) -> DataFrame:
    """Every call with its result, place and checked arguments, as one canonical JSON message.

    ``calls(conversation, call, tool, arguments, after)``: ``arguments`` is JSON text and ``after`` the
    call whose result it builds on, or null. ``results(conversation, call, content)``. Other columns
    are ignored. Returns ``conversation, call, step, status, errors, message``.

    Calls and results are joined on conversation and call id. ``step`` orders them: a call comes
    after the one it builds on, and an unknown one counts as none. ``status`` is ``answered``,
    ``pending`` (no result), ``orphan`` (a result without a call) or ``cyclic``. Repeated ids count once,
    with their smallest values; rows without a conversation or call id are left out. ``errors`` lists
    unreadable JSON, unknown tools and departures from the tool's schema.
    """
    scratch = Scratch(calls.sparkSession)
    keys = ["conversation", "call"]
    calls = scratch.save(calls.where("conversation IS NOT NULL AND call IS NOT NULL").groupBy(*keys).agg(
        F.min(F.struct("tool", "arguments", "after")).alias("c")).select(*keys, "c.*"))
    results = results.where("conversation IS NOT NULL AND call IS NOT NULL").groupBy(*keys).agg(
        F.min("content").alias("content"), F.lit(True).alias("answered"))
    joined = calls.join(_depths(calls, scratch), keys).withColumn("called", F.lit(True)).join(results, keys, "full")
    status = (F.when(F.col("called").isNull(), "orphan").when(F.col("step").isNull(), "cyclic")
              .when(F.col("answered").isNull(), "pending").otherwise("answered"))
    rows = joined.select(*keys, "step", status.alias("status"), F.col("call").cast("string").alias("name"), "tool", "arguments", "content")
    id_types = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors, messages = [], []
            for status, name, tool, text, content in zip(*[c.to_pylist() for c in batch.columns[3:]]):
                found, arguments = [], None
                if status != "orphan":
                    arguments, found = checked_arguments(text, schemas.get(tool))
                errors.append(found)
                messages.append(canonical_json({"id": name, "tool": tool, "arguments": arguments, "result": content}))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(errors, pa.list_(pa.string())), pa.array(messages, pa.string())],
                names=[*keys, "step", "status", "errors", "message"])

    return rows.mapInArrow(write, f"{id_types}, step long, status string, errors array<string>, message string")
