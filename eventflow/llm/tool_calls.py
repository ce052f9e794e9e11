"""Tool calls of conversations, linked to their results, ordered, checked and written as canonical JSON.

Calls and results meet in a hash join on the call's identifier. A call that uses what other calls
returned comes after them: each round of the ordering releases the calls that wait for nothing.
Arguments are checked against the tool's parameters. Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.session import work_path

#: The types of JSON values that a parameter type admits.
ADMITTED = {
    "string": ["STRING"],
    "integer": ["BIGINT"],
    "number": ["BIGINT", "DOUBLE", "DECIMAL", "FLOAT"],
    "boolean": ["BOOLEAN"],
    "array": ["ARRAY"],
    "object": ["OBJECT"],
}


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with JSON ``arguments`` for ``parameters`` (an array of parameter, type, required).

    Null parameters mean that the tool is unknown. Whole numbers are integers, 1.0 is not.
    """
    kinds = F.transform_values(
        F.from_json(arguments, "map<string,variant>"), lambda k, v: F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)
    )
    admitted = F.create_map(*[x for k, v in ADMITTED.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])

    def check(p: Column, kinds: Column) -> Column:
        kind = kinds[p["parameter"]]
        missing = F.when(p["required"], F.concat(F.lit("missing: "), p["parameter"]))
        wrong = F.when(~F.coalesce(F.array_contains(admitted[p["type"]], kind), F.lit(True)), F.concat(F.lit("not of type "), p["type"], F.lit(": "), p["parameter"]))
        return F.when(kind.isNull(), missing).otherwise(wrong)

    def errors(kinds: Column) -> Column:
        known = F.transform(parameters, lambda p: p["parameter"])
        extra = F.transform(F.array_except(F.map_keys(kinds), known), lambda k: F.concat(F.lit("unknown: "), k))
        return F.concat(F.array_compact(F.transform(parameters, lambda p: check(p, kinds))), F.array_sort(extra))

    is_object = F.coalesce(arguments.startswith("{"), F.lit(False))
    found = F.transform(F.array(kinds), errors)[0]
    return F.when(parameters.isNull(), F.array(F.lit("unknown tool"))).when(~is_object, F.array(F.lit("arguments are not a JSON object"))).otherwise(found)


def order_calls(needs: DataFrame, folder: str) -> DataFrame:
    """``call_id`` and ``step`` for calls that wait for others, from edges (``call_id``, ``need``).

    A call's step is one more than the greatest step among its needs; calls that are not waiting
    themselves have step 0. Calls on a circle, or behind one, get no row. One round per step; each
    is written under ``folder``.
    """
    spark = needs.sparkSession
    needs.select("call_id", "need").distinct().write.parquet(f"{folder}/waiting-0")
    waiting = spark.read.parquet(f"{folder}/waiting-0")
    done, step = None, 0
    while True:
        held = waiting.select("call_id").distinct()
        left = waiting.join(held.withColumnRenamed("call_id", "need"), "need", "left_semi").select("call_id", "need")
        step += 1
        left.write.parquet(f"{folder}/waiting-{step}")
        left = spark.read.parquet(f"{folder}/waiting-{step}")
        freed = held.join(left, "call_id", "left_anti").withColumn("step", F.lit(step))
        done = freed if done is None else done.union(freed)
        if left.isEmpty() or freed.isEmpty():
            return done
        waiting = left


def link_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Link, order, check and serialise tool calls.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON text), needs (ids of calls whose
    results it uses). ``results``: call_id, content. ``schemas``: name, parameter, type (a key of
    ``ADMITTED``), required. Other columns are not read.

    Returns one row per distinct call: conv_id, step, turn (the order within a conversation),
    call_id, name, answered, errors (empty if the call is valid) and json: the call with its
    result, keys sorted, no white space. Of several results for one id the least text counts. Ids
    that several calls share, ids that are null, needs that name no call and circles of needs are
    errors; a call on or behind a circle has a null step. Results without a call are left out.
    """
    folder = work_path(calls.sparkSession, "tool-calls")
    fields = ["conv_id", "turn", "call_id", "name", "arguments"]
    calls = calls.select(*fields, F.array_sort(F.array_distinct(F.coalesce("needs", F.array().cast("array<string>")))).alias("needs")).distinct()
    ids = calls.where("call_id is not null").groupBy("call_id").agg(F.count("*").alias("uses"))
    needs = calls.where("call_id is not null").select("call_id", F.explode("needs").alias("need"))
    linked = needs.join(ids.select(F.col("call_id").alias("need"), F.lit(True).alias("known")), "need", "left")
    steps = order_calls(linked.where("known"), folder)
    lost = linked.where("known is null").groupBy("call_id").agg(F.min("need").alias("lost"))
    waits = linked.where("known").select("call_id").distinct().withColumn("waits", F.lit(True))
    facts = ids.join(waits, "call_id", "left").join(steps, "call_id", "left").join(lost, "call_id", "left")

    answers = results.where("call_id is not null").groupBy("call_id").agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    tools = schemas.groupBy("name").agg(F.collect_list(F.struct("parameter", "type", "required")).alias("parameters"))
    parsed = calls.withColumn("value", F.try_parse_json("arguments")).withColumn("canonical", F.to_json("value"))
    joined = parsed.join(facts, "call_id", "left").join(answers, "call_id", "left").join(tools, "name", "left")

    step = F.when(F.col("waits"), F.col("step")).otherwise(0)
    own = F.array_compact(
        F.array(
            F.when(F.col("call_id").isNull(), "no id"),
            F.when(F.col("uses") > 1, "id of several calls"),
            F.when(F.col("lost").isNotNull(), F.concat(F.lit("needs an unknown call: "), F.col("lost"))),
            F.when(step.isNull(), "needs form a circle"),
        )
    )
    record = F.struct(
        F.col("value").alias("arguments"), F.col("call_id").alias("id"), F.col("name").alias("name"), F.col("content").alias("result")
    )
    return joined.select(
        "conv_id",
        step.alias("step"),
        "turn",
        "call_id",
        "name",
        F.coalesce("answered", F.lit(False)).alias("answered"),
        F.concat(own, argument_errors(F.col("canonical"), F.col("parameters"))).alias("errors"),
        F.to_json(record).alias("json"),
    )
