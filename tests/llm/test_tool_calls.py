"""Tool calls linked to results. The conversations are made up for the test."""

from __future__ import annotations

import json
import random

from tabscore.llm.tool_calls import link_calls

SCHEMAS = {"find": {"properties": {"query": {"type": "string"}, "limit": {"type": "integer"}}, "required": ["query"]}}
CALLS = "conv_id bigint, turn bigint, call_id string, name string, arguments string, level int, result string"
RESULTS = "conv_id bigint, turn bigint, call_id string, content string, answered string"


def test_calls_are_linked_ordered_and_checked(spark):
    calls = [(1, 3, "c", "find", '{"query": "$b", "limit": "$a"}'), (1, 1, "a", "find", '{"limit": 2, "query": "é"}'),
             (1, 2, "b", "find", '{"query": "$a"}'), (1, 9, "a", "find", "{}"), (2, 1, "a", "find", '{"query": "$zz"}'),
             (3, 1, "x", "find", '{"query": "$y"}'), (3, 2, "y", "find", '{"query": "$x"}'), (4, 1, "p", "find", '{"limit": true, "query": ""}'),
             (4, 2, "q", "find", "not json"), (4, 3, "r", "other", "{}"), (4, 4, "s", None, None), (4, 5, "t", "find", "[1]"),
             (None, 1, "a", "find", "{}"), (5, None, None, "find", "{}")]
    results = [(1, 2, "a", "first"), (1, 4, "a", "second"), (1, 5, "c", None), (9, 1, "a", "no call"), (None, 1, None, "x")]
    out = link_calls(spark.createDataFrame([(*c, 1, "r") for c in calls], CALLS),
                     spark.createDataFrame([(*r, "y") for r in results], RESULTS), SCHEMAS).collect()
    found = {(r.conv_id, r.call_id): r for r in out}
    assert len(out) == len(found) == 11
    assert [found[1, c].level for c in "abc"] == [0, 1, 2] and found[2, "a"].level == 0
    assert found[3, "x"].level is None and found[3, "y"].level is None
    assert found[1, "a"].call == '{"arguments":{"limit":2,"query":"é"},"id":"a","name":"find","result":"first"}'
    assert found[1, "a"].problem is None and found[1, "c"].problem is None and found[1, "c"].answered and not found[1, "b"].answered
    assert [found[4, c].problem for c in "pqrst"] == ["limit is not of type integer", "arguments are not JSON", "unknown tool",
                                                      "arguments are not JSON", "arguments are not an object"]
    assert all(json.loads(r.call)["id"] == r.call_id for r in out)


def levels_by_definition(uses):
    """Level of each (conversation, call), from the calls it uses; none for circles and what waits for one."""
    level, waiting = {}, dict(uses)
    while ready := [c for c, used in waiting.items() if all(u in level for u in used)]:
        for call in ready:
            level[call] = 1 + max((level[u] for u in waiting[call]), default=-1)
        for call in ready:
            del waiting[call]
    return level | dict.fromkeys(waiting)


def test_levels_equal_the_definition(spark):
    rng = random.Random(4)
    uses = {("chain", i): [("chain", i - 1)] if i else [] for i in range(100)}
    uses |= {("pairs", i): [("pairs", j) for j in (i - 1, i - 2) if j >= 0] for i in range(9)}
    for conversation in range(20):
        uses |= {(conversation, i): [(conversation, j) for j in rng.sample(range(12), rng.choice([0, 1, 1, 1, 2]))] for i in range(12)}
    number = {c: k for k, c in enumerate(dict.fromkeys(c for c, _ in uses))}
    calls = [(number[c], i, str(i), "find", json.dumps({"query": [f"${u}" for _, u in used]}), None, None) for (c, i), used in uses.items()]
    out = link_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([], RESULTS), SCHEMAS).collect()
    assert {(r.conv_id, r.turn): r.level for r in out} == {(number[c], i): n for (c, i), n in levels_by_definition(uses).items()}


def test_arguments_that_cannot_be_written(spark):
    odd = ['{"query": "\\ud800"}', '{"query": "", "limit": NaN}', '{"limit": 1e999}', "[" * 100_000, json.dumps({"query": "long " * 400_000})]
    out = link_calls(spark.createDataFrame([(1, i, str(i), "find", a, None, None) for i, a in enumerate(odd)], CALLS),
                     spark.createDataFrame([], RESULTS), SCHEMAS).collect()
    found = {r.turn: r for r in out}
    assert [found[i].problem for i in range(5)] == ["arguments hold half a character", *["arguments are not JSON"] * 3, None]
    assert [json.loads(found[i].call)["arguments"] for i in range(4)] == [None] * 4 and len(found[4].call) > 2_000_000


def test_empty_tables(spark):
    assert link_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), SCHEMAS).collect() == []
