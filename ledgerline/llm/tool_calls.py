"""Linking of tool calls with their results, as canonical JSON for chat training."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import durable

_KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def fault(value, schema: dict, path: str = "$") -> str | None:
    """The first way in which a value departs from a JSON schema of types, properties, items and enums."""
    kind = schema.get("type")
    if kind and (not isinstance(value, _KINDS[kind]) or (isinstance(value, bool) and kind in ("integer", "number"))):
        return f"{path} is not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{path} is not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{path}.{name} is missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{path}.{name} is unknown"
            if name in known and (found := fault(value[name], known[name], f"{path}.{name}")):
                return found
    if isinstance(value, list) and "items" in schema:
        return next((f for k, x in enumerate(value) if (f := fault(x, schema["items"], f"{path}[{k}]"))), None)
    return None


def canonical(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _earliest(rows: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The earliest row of each identifier, and every other different row with a ``status``."""
    keys = ["conv_id", "call_id"]
    rows, named = rows.select(*keys, *columns), F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    # The hash passes over nulls, so where they stand is hashed too.
    content = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))
    first = rows.where(named).groupBy(*keys).agg(F.min(F.struct(*columns)).alias("r"), (F.min(content) < F.max(content)).alias("differs"))
    first = first.select(*keys, "r.*", "differs")
    differing = first.where("differs")
    conflicting = rows.join(differing.select(*keys), keys, "left_semi").subtract(differing.select(*rows.columns))
    unnamed = rows.where(~named).distinct()
    others = conflicting.withColumn("status", F.lit("conflicting")).unionByName(unnamed.withColumn("status", F.lit("unidentified")))
    return first.drop("differs"), others


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Calls with their results, by ``conv_id`` and ``call_id``: ``turn``, ``depth``, ``status``, ``problem`` and ``message``.

    ``calls`` has ``conv_id, call_id, parent_id, turn, name, arguments`` (``parent_id`` is the call
    whose result this one uses) and ``results`` has ``conv_id, call_id, turn, content``.  Sorting a
    conversation by ``depth, turn, call_id`` puts every call after those it depends on; calls in or
    behind a circle have no depth.  A parent that does not exist counts as none.

    Exact repeats count once.  Of different calls, or results, with one identifier the earliest is
    linked.  What can't be linked has a row of its own without depth: the other calls and results
    of that identifier (``conflicting``), results without a call (``uncalled``) and rows without
    an identifier (``unidentified``).
    """
    keys = ["conv_id", "call_id"]
    calls, other_calls = _earliest(calls, ["turn", "name", "arguments", "parent_id"])
    results, other_results = _earliest(results, ["turn", "content"])
    calls = durable(calls)

    # Each round doubles how far a call looks up its chain, so a chain of n calls takes log n rounds.
    known = calls.select("conv_id", F.col("call_id").alias("parent_id"), F.lit(True).alias("known"))
    chain = calls.select(*keys, "parent_id").join(known, ["conv_id", "parent_id"], "left")
    chain = durable(chain.select(*keys, F.when(F.col("known"), F.col("parent_id")).alias("up"), F.when(F.col("known"), 1).otherwise(0).cast("long").alias("depth")))
    waiting, reach, total = chain.where("up is not null").count(), 1, chain.count()
    while waiting and reach <= total:
        above = chain.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        chain = chain.join(above, ["conv_id", "up"], "left")
        chain = durable(chain.select(*keys, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")))
        waiting, reach = chain.where("up is not null").count(), 2 * reach
    depths = chain.select(*keys, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))

    def write(call_id: pd.Series, name: pd.Series, arguments: pd.Series, content: pd.Series) -> pd.DataFrame:
        rows = []
        for i, tool, given, answer in zip(call_id, name, arguments, content):
            try:
                value = json.loads(given or "")
                problem = fault(value, schemas[tool]) if tool in schemas else "the tool is unknown"
            except ValueError:
                value, problem = given, "the arguments are not JSON"
            rows.append((problem, canonical({"id": i, "name": tool, "arguments": value, "result": answer})))
        return pd.DataFrame(rows, columns=["problem", "message"])

    written = F.pandas_udf(write, "problem string, message string")("call_id", "name", "arguments", "content")
    calls = calls.join(depths, keys).withColumn("called", F.lit(True))
    results = results.withColumnRenamed("turn", "answer_turn").withColumn("answered", F.lit(True))
    linked = calls.join(results, keys, "full").withColumn("turn", F.when(F.col("called"), F.col("turn")).otherwise(F.col("answer_turn")))
    linked = linked.withColumn("status", F.when(F.col("called").isNull(), "uncalled"))
    for others, called in ((other_calls, True), (other_results, None)):
        linked = linked.unionByName(others.withColumn("called", F.lit(called).cast("boolean")), allowMissingColumns=True)
    linked = linked.withColumn("w", written).withColumn("problem", F.when(F.col("called"), F.col("w.problem")))
    status = F.when(F.col("problem").isNotNull(), "invalid").when(F.col("depth").isNull(), "circular").when(F.col("answered"), "linked").otherwise("unanswered")
    return linked.select(*keys, "turn", "depth", F.coalesce("status", status).alias("status"), "problem", "w.message")
