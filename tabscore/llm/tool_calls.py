"""Link tool calls in conversations to their results and write them as canonical JSON.

Calls and results are joined on conversation and call id. A call may use the result of
another one by naming it in its arguments as ``"$<call id>"``. The calls are put in
topological order by levels: a call comes one level after the last of those it uses, so the
calls of a level don't depend on each other. Levels are found by repeated Spark joins, and no
conversation is gathered in one task. Calls that use one other call form chains. These are
followed in steps of doubling length, so a chain of a thousand calls takes ten rounds.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.llm.storage import shared_folder, stored

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}
COLUMNS = "conv_id bigint, turn bigint, call_id string, name string, arguments string, problem string, uses array<string>"


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces and characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def problem_of(name: str | None, arguments: object, schemas: dict[str, dict]) -> str | None:
    """First fault of a call under its tool's schema, or nothing.

    A schema has ``properties`` (each with a ``type`` and perhaps an ``enum``) and
    ``required``. Other keys are not allowed. A ``"$..."`` string may stand for any type.
    """
    if name not in schemas:
        return "unknown tool"
    if not isinstance(arguments, dict):
        return "arguments are not an object"
    known = schemas[name]["properties"]
    for key in sorted(schemas[name].get("required", [])):
        if key not in arguments:
            return f"missing {key}"
    for key, value in sorted(arguments.items()):
        if key not in known:
            return f"unexpected {key}"
        if isinstance(value, str) and value.startswith("$"):
            continue
        kind = known[key]["type"]
        if not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind != "boolean":
            return f"{key} is not of type {kind}"
        if "enum" in known[key] and value not in known[key]["enum"]:
            return f"{key} is not an allowed value"
    return None


def _used(value: object) -> Iterator[str]:
    """Call ids that an argument names."""
    if isinstance(value, str) and value.startswith("$"):
        yield value[1:]
    elif isinstance(value, (list, dict)):
        for item in value.values() if isinstance(value, dict) else value:
            yield from _used(item)


def _check(batches: Iterable[pa.RecordBatch], schemas: dict[str, dict]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for name, raw in zip(batch.column("name").to_pylist(), batch.column("arguments").to_pylist()):
            try:
                value = json.loads(raw or "")
                written = canonical(value)
                written.encode()
                out.append((written, problem_of(name, value, schemas), sorted(set(_used(value)))))
            except UnicodeEncodeError:
                out.append((None, "arguments hold half a character", []))
            except (ValueError, RecursionError):
                out.append((None, "arguments are not JSON", []))
        kinds = (pa.string(), pa.string(), pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("conv_id", "turn", "call_id", "name")),
             *(pa.array([row[k] for row in out], kind) for k, kind in enumerate(kinds))],
            names=["conv_id", "turn", "call_id", "name", "arguments", "problem", "uses"])


def _serialise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("call_id", "name", "arguments", "result")))
        text = [canonical({"id": i, "name": n, "arguments": None if a is None else json.loads(a), "result": r}) for i, n, a, r in rows]
        keep = [c for c in batch.schema.names if c not in ("arguments", "result", "name")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(text, pa.string())], names=[*keep, "call"])


def link_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call: ``conv_id, call_id, turn, level, answered, problem, call``.

    ``calls`` has ``conv_id, turn, call_id, name, arguments`` and ``results`` has ``conv_id,
    turn, call_id, content``. Of calls or results that repeat an id, the earliest counts.
    ``level`` is null for calls in a circle of uses and those that wait for one; ids that
    name no call are ignored. ``problem`` is the first fault of the arguments, ``call`` the
    canonical JSON of id, name, arguments and result. Arguments that are not JSON, among them
    those with NaN or infinite numbers, or hold half of a surrogate pair are null there. Rows with a null conversation or call
    id cannot be linked and are left out.
    """
    first = lambda rows, *values: rows.where("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", *values)).alias("x")).select("conv_id", "call_id", "x.*")
    checked = stored(first(calls, "name", "arguments").select("conv_id", "turn", "call_id", "name", "arguments").mapInArrow(
        partial(_check, schemas=schemas), COLUMNS), "calls")
    answers = first(results.select("conv_id", "turn", "call_id", "content"), "content").select(
        "conv_id", "call_id", F.col("content").alias("result"), F.lit(True).alias("answered"))
    placed = _levels(checked)
    linked = checked.drop("uses").join(answers, ["conv_id", "call_id"], "left").join(placed, ["conv_id", "call_id"], "left")
    return linked.select("conv_id", "call_id", "turn", "level", F.coalesce("answered", F.lit(False)).alias("answered"), "problem",
                         "name", "arguments", "result").mapInArrow(
        _serialise, "conv_id bigint, call_id string, turn bigint, level int, answered boolean, problem string, call string")


def _levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level`` of all calls but those in circles and those that wait for one."""
    names = calls.select("conv_id", F.col("call_id").alias("used"))
    uses = stored(calls.select("conv_id", "call_id", F.explode("uses").alias("used")).join(names, ["conv_id", "used"]), "uses")
    number = stored(uses.groupBy("conv_id", "call_id").agg(F.count("*").alias("n"), F.first("used").alias("used")), "use-counts")
    chained = _follow_chains(number.where("n = 1").select("conv_id", "call_id", "used", F.lit(1).alias("far")))
    ends = chained.select("conv_id", F.col("call_id").alias("used"), F.col("used").alias("end"), "far")
    waits = stored(uses.join(number.where("n > 1").select("conv_id", "call_id"), ["conv_id", "call_id"]).join(ends, ["conv_id", "used"], "left").select(
        "conv_id", "call_id", F.coalesce("end", "used").alias("used"), (F.coalesce("far", F.lit(0)) + 1).alias("far")), "waits")
    # All levels lie in one table, so that the plan of a round does not grow with their number.
    folder = f"{shared_folder(calls.sparkSession)}/levels-{uuid.uuid4().hex}"
    newest = calls.select("conv_id", "call_id").join(number, ["conv_id", "call_id"], "left_anti").withColumn("level", F.lit(0))
    placed = newest
    while True:
        newest.write.mode("append").parquet(folder)
        placed = calls.sparkSession.read.schema(placed.schema).parquet(folder)
        reached = waits.join(placed, ["conv_id", "call_id"], "left_anti").join(
            placed.select("conv_id", F.col("call_id").alias("used"), "level"), ["conv_id", "used"], "left")
        newest = stored(reached.groupBy("conv_id", "call_id").agg(
            F.bool_and(F.col("level").isNotNull()).alias("ready"), F.max(F.col("level") + F.col("far")).alias("level")).where("ready").drop("ready"), "level")
        if newest.isEmpty():
            break
    return placed.unionByName(chained.join(placed.select("conv_id", F.col("call_id").alias("used"), "level"), ["conv_id", "used"]).select(
        "conv_id", "call_id", (F.col("level") + F.col("far")).alias("level")))


def _follow_chains(steps: DataFrame) -> DataFrame:
    """Move ``used`` and ``far`` of calls that use one other to the end of their chain.

    A chain has at most as many calls as its conversation. One that hasn't ended after as many
    steps runs in a circle, and its ``used`` stays a call of the chain.
    """
    steps = stored(steps, "chains")
    longest = steps.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    for _ in range(longest.bit_length()):
        ahead = steps.select("conv_id", F.col("call_id").alias("used"), F.col("used").alias("next"), F.col("far").alias("more"))
        steps = stored(steps.join(ahead, ["conv_id", "used"], "left").select(
            "conv_id", "call_id", F.coalesce("next", "used").alias("used"), (F.col("far") + F.coalesce("more", F.lit(0))).alias("far")), "chains")
    return steps
