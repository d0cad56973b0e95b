"""Tool calls in chat data: link calls with their results, order them, check
their arguments and write them as canonical JSON.

A call's id joins it to its result. A call may name the call whose result it
builds on; its level is the number of calls before it in that chain, found by
jumping twice as far each round, so a chain of a thousand calls takes ten
rounds. Sorting a conversation by level, turn and id puts every call after
the one it builds on.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.session import cut_lineage

KEY = ["conv_id", "call_id"]
# How a JSON value's type shows in Spark's description of it.
_TYPES = {
    "string": "^STRING$",
    "integer": "^BIGINT$",
    "number": r"^(BIGINT|DOUBLE|DECIMAL\(.*\))$",
    "boolean": "^BOOLEAN$",
    "array": "^ARRAY<",
    "object": "^OBJECT<",
}


@dataclass(frozen=True)
class Parameter:
    name: str
    type: str  # a JSON type: string, integer, number, boolean, array or object
    required: bool = True
    values: tuple[str, ...] = ()  # the allowed ones, if limited


def _same(a: DataFrame, b: DataFrame, left: Sequence[str], right: Sequence[str]) -> Column:
    on = a[left[0]].eqNullSafe(b[right[0]])
    for x, y in zip(left[1:], right[1:]):
        on = on & a[x].eqNullSafe(b[y])
    return on


def call_levels(calls: DataFrame) -> DataFrame:
    """``calls``: conv_id, call_id (together unique) and after_id. Adds
    ``level``: 0 for calls that build on none or on an unknown one, null for
    those in or behind a circle."""
    first = calls.select(*KEY, F.lit(0).cast("long").alias("level"), F.col("after_id").alias("ahead"))
    known = calls.select(F.col("conv_id").alias("c"), F.col("call_id").alias("i"))
    joined = first.join(known, _same(first, known, ["conv_id", "ahead"], ["c", "i"]) & F.col("ahead").isNotNull(), "left")
    state = cut_lineage(
        joined.select(*KEY, F.when(F.col("i").isNotNull(), 1).otherwise(0).cast("long").alias("level"), F.col("i").alias("ahead"))
    )
    waiting = state.where("ahead is not null").count()
    while waiting:
        there = state.select(F.col("conv_id").alias("c"), F.col("call_id").alias("i"), F.col("level").alias("l"), F.col("ahead").alias("a"))
        jumped = state.join(there, _same(state, there, ["conv_id", "ahead"], ["c", "i"]) & F.col("ahead").isNotNull(), "left")
        state = cut_lineage(
            jumped.select(*KEY, (F.col("level") + F.coalesce("l", F.lit(0))).alias("level"), F.col("a").alias("ahead"))
        )
        left = state.where("ahead is not null").count()
        if left == waiting:  # only circles are left
            break
        waiting = left
    return state.select(*KEY, F.when(F.col("ahead").isNull(), F.col("level")).alias("level"))


def argument_problems(name: Column, arguments: Column, tools: dict[str, Sequence[Parameter]]) -> Column:
    """What is wrong with a call's arguments (a VARIANT), as texts in the
    order of the tool's parameters; empty if nothing is."""
    is_object = F.coalesce(F.schema_of_variant(arguments).startswith("OBJECT<"), F.lit(False))
    out = F.array(F.lit("unknown tool"))
    for tool, parameters in tools.items():
        found = []
        for p in parameters:
            value = F.variant_get(arguments, f"$['{p.name}']", "variant")
            wrong = ~F.schema_of_variant(value).rlike(_TYPES[p.type])
            if p.values:
                wrong = wrong | ~F.to_json(value).isin([f'"{v}"' if p.type == "string" else v for v in p.values])
            missing = F.lit(f"missing {p.name}") if p.required else F.lit(None).cast("string")
            found.append(F.when(value.isNull(), missing).when(wrong, F.lit(f"wrong {p.name}")))
        others = F.array_except(F.json_object_keys(F.to_json(arguments)), F.array(*[F.lit(p.name) for p in parameters]).cast("array<string>"))
        unknown = F.transform(others, lambda k: F.concat(F.lit("unknown "), k))
        own = F.concat(F.array_compact(F.array(*found).cast("array<string>")), unknown)
        out = F.when(name == tool, F.when(is_object, own).otherwise(F.array(F.lit("arguments are no object")))).otherwise(out)
    return out


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: dict[str, Sequence[Parameter]]) -> DataFrame:
    """Link ``calls`` (conv_id, call_id, after_id, turn, name, arguments as
    JSON text) with ``results`` (conv_id, call_id, turn, content).

    One row per call id, and per result without a call: conv_id, call_id,
    level, turn, problems, and the messages ``call`` and ``result`` as JSON
    with sorted keys and no spaces. Of calls, or results, that share an id in
    a conversation the earliest counts and the problem "repeated call" or
    "repeated result" is noted. Arguments that are no JSON object are kept as
    text. Rows without a call id are one unknown call of their conversation.
    Other columns are ignored.
    """

    def earliest(rows: DataFrame, columns: list[str], count: str) -> DataFrame:
        first = F.min(F.struct("turn", *columns)).alias("first")
        return rows.groupBy(*KEY).agg(first, F.count("*").alias(count)).select(*KEY, "first.*", count)

    own = cut_lineage(earliest(calls, ["after_id", "name", "arguments"], "calls"))
    theirs = earliest(results, ["content"], "results").select(
        F.col("conv_id").alias("c"), F.col("call_id").alias("i"), F.col("turn").alias("result_turn"), "content", "results"
    )
    levels = call_levels(own).select(F.col("conv_id").alias("lc"), F.col("call_id").alias("li"), "level")
    ordered = own.join(levels, _same(own, levels, KEY, ["lc", "li"]))
    linked = ordered.join(theirs.hint("shuffle_hash"), _same(ordered, theirs, KEY, ["c", "i"]), "full")
    called = F.col("calls").isNotNull()
    parsed = linked.select(
        F.when(called, F.col("conv_id")).otherwise(F.col("c")).alias("conv_id"),
        F.when(called, F.col("call_id")).otherwise(F.col("i")).alias("call_id"),
        "level", F.coalesce("turn", "result_turn").alias("turn"), "calls", "results", "name", "arguments", "content",
        F.try_parse_json("arguments").alias("parsed"),
    )
    called = F.col("calls").isNotNull()
    noted = F.array_compact(
        F.array(
            F.when(~called, "no call"),
            F.when(F.col("results").isNull(), "no result"),
            F.when(F.col("calls") > 1, "repeated call"),
            F.when(F.col("results") > 1, "repeated result"),
            F.when(called & F.col("level").isNull(), "circular"),
        )
    )
    problems = F.when(called, F.concat(noted, argument_problems(F.col("name"), F.col("parsed"), tools))).otherwise(noted)
    text = F.to_json(F.struct(F.coalesce("arguments", F.lit("")).alias("t")))
    arguments = F.coalesce(F.to_json("parsed"), F.regexp_extract(text, r'(?s)^\{"t":(.*)\}$', 1))
    head = F.to_json(F.struct(F.col("call_id").alias("id"), F.col("name").alias("name")))
    return parsed.select(
        "conv_id", "call_id", "level", "turn", problems.alias("problems"),
        F.when(called, F.concat(F.lit('{"arguments":'), arguments, F.when(head == "{}", "}").otherwise(F.concat(F.lit(","), F.substr(head, F.lit(2)))))).alias("call"),
        F.when(F.col("results").isNotNull(), F.to_json(F.struct("content", F.lit("tool").alias("role"), F.col("call_id").alias("tool_call_id")))).alias("result"),
    )
