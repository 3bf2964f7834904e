"""Tool calls of chats joined with their results, ordered, checked and written as JSON.

Calls and results meet in a join on the chat and the call's identifier, as chats
may number their calls alike. A call may name other calls of its chat whose
results it uses; its step is one more than the latest of
those, so that running the steps in order satisfies every call. Arguments are
checked against the tools' parameters. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import saved

# JSON types a parameter may ask for, by the names Spark gives to parsed values.
TYPES = {
    "string": ["STRING"],
    "integer": ["BIGINT"],
    "number": ["BIGINT", "DOUBLE", "FLOAT", "DECIMAL"],
    "boolean": ["BOOLEAN"],
    "array": ["ARRAY"],
    "object": ["OBJECT"],
}


# Steps after which the settled calls are written as one table, which keeps plans short.
STEPS_PER_TABLE = 16


def steps(calls: DataFrame) -> DataFrame:
    """``key, step`` for ``key, needs``: 0 for a call that needs no other, else one more than all it needs.

    Calls that need each other in a circle, or such a call, or one that does not
    exist, are left out. Each pass settles one step for all chats at once, and
    looks only at the calls settled in the pass before.
    """
    needs = saved(calls.select("key", F.explode(F.array_distinct("needs")).alias("need")), "needs")
    waiting = saved(needs.groupBy("key").agg(F.count(F.lit(1)).alias("unmet")), "waiting")
    newest = saved(calls.select("key").join(waiting, "key", "left_anti"), "steps")
    done, step = newest.withColumn("step", F.lit(0)), 0
    while not newest.isEmpty():
        step += 1
        met = needs.join(newest.withColumnRenamed("key", "need"), "need").groupBy("key").count()
        left = F.col("unmet") - F.coalesce("count", F.lit(0))
        waiting = saved(waiting.join(met, "key", "left").select("key", left.alias("unmet")), "waiting")
        newest = waiting.where("unmet = 0").select("key")
        waiting = waiting.where("unmet > 0")
        done = done.unionByName(newest.withColumn("step", F.lit(step)))
        if step % STEPS_PER_TABLE == 0:
            done = saved(done, "steps")
    return done


def _argument_problems(tool: str, parameters: dict[str, tuple[str, bool]]) -> Column:
    """What is wrong with the parsed ``arguments`` of a call of ``tool``, as an array of messages."""
    checks = []
    for name, (kind, required) in sorted(parameters.items()):
        found = F.schema_of_variant(F.try_variant_get("parsed", f"$['{name}']", "variant"))
        fits = F.regexp_extract(found, "^[A-Z]+", 0).isin(TYPES[kind])
        missing = F.lit(f"missing argument {name}" if required else None).cast("string")
        checks.append(F.when(found.isNull(), missing).when(~fits, F.lit(f"argument {name} is no {kind}")))
    given = F.coalesce(F.json_object_keys(F.to_json("parsed")), F.array().cast("array<string>"))
    known = F.array(*(F.lit(name) for name in parameters)).cast("array<string>")
    extra = F.transform(F.array_sort(F.array_except(given, known)), lambda name: F.concat(F.lit("unknown argument "), name))
    return F.when(F.col("name") == tool, F.concat(F.array_compact(F.array(*checks).cast("array<string>")), extra))


def _key(call_id: Column, repeat: Column) -> Column:
    """What tells calls apart: the chat, the id within it and how many calls before have the same."""
    return F.struct("conv_id", call_id.alias("call_id"), repeat.alias("repeat"))


def linked_tool_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict[str, tuple[str, bool]]]) -> DataFrame:
    """Each call with its step, its problems and one line of canonical JSON.

    ``calls`` hold ``conv_id, turn, call_id, name, arguments`` (JSON text) and
    ``needs`` (ids of calls of the same chat, may be null); ``results`` hold
    ``conv_id, call_id, content``. ``tools`` maps each tool to its parameters:
    JSON type and whether required.

    Returns ``conv_id, turn, call_id, step, problems, message``. The JSON has no
    spaces, its keys are sorted and absent values left out; unreadable arguments
    are absent. Of several calls of a chat with one id, results and needs mean the
    first by turn; the others are stated as repeated. Of several results of a call
    the first by content counts, and the call says so. Calls without an id are left
    out. A result without a call links to nothing. ``step`` is null where needs
    cannot be met.
    """
    same = Window.partitionBy("conv_id", "call_id").orderBy("turn", "name", "arguments", "needs")
    known = calls.where("call_id IS NOT NULL").withColumn("repeat", F.row_number().over(same) - 1)
    needs = F.transform(F.coalesce("needs", F.array().cast("array<string>")), lambda need: _key(need, F.lit(0)))
    known = known.select("conv_id", "turn", "call_id", "repeat", "name", "arguments", needs.alias("needs"))
    known = saved(known.withColumn("key", _key(F.col("call_id"), F.col("repeat"))), "calls")
    answers = results.groupBy(_key(F.col("call_id"), F.lit(0)).alias("key"))
    answers = answers.agg(F.min("content").alias("result"), F.count(F.lit(1)).alias("answers"))
    linked = known.join(steps(known), "key", "left").join(answers, "key", "left")

    linked = linked.withColumn("parsed", F.try_parse_json("arguments"))
    is_object = F.schema_of_variant("parsed").startswith("OBJECT")
    linked = linked.withColumn("parsed", F.when(is_object, F.col("parsed")))
    wrong = F.coalesce(*(_argument_problems(*tool) for tool in tools.items()), F.array(F.lit("unknown tool")))
    stated = [
        F.when(F.col("step").isNull(), "needs cannot be met"),
        F.when(F.col("repeat") > 0, "repeated call id"),
        F.when(F.col("answers").isNull(), "no result").when(F.col("answers") > 1, "several results"),
    ]
    problems = F.concat(
        F.when(F.col("parsed").isNull(), F.array(F.lit("arguments are no JSON object"))).otherwise(wrong),
        F.array_compact(F.array(*stated)),
    )
    message = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", "result", "step"))
    return linked.select("conv_id", "turn", "call_id", "step", problems.alias("problems"), message.alias("message"))
