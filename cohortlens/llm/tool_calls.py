"""Link tool calls with their results and bring them into training form.

Calls and results are logged apart and in any order.  They are joined by
conversation and call id; calls are ordered by what they wait for, their
arguments are checked against the tool's schema, and each linked pair becomes
one line of canonical JSON (sorted keys, no white space, plain numbers), so
equal calls are equal text.

Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import saved

KEY = ["conv_id", "call_id"]


def steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): 1 for a call that waits for none, else one
    more than the call it waits for.  Calls of a step can run side by side;
    the steps in turn are a topological order.  NULL for calls in or behind a
    circle.  A call that waits for an unknown one counts as waiting for none.

    Each round doubles the distance covered, so a chain of n calls takes
    about log2(n) joins, and no conversation is gathered in one task."""
    known = calls.select("conv_id", F.col("call_id").alias("ahead")).distinct()
    state = saved(calls.select(*KEY, F.col("waits_for").alias("ahead")).join(
        known.withColumn("_known", F.lit(True)), ["conv_id", "ahead"], "left")
        .select(*KEY, F.when(F.col("_known"), F.col("ahead")).alias("ahead"), F.lit(1).cast("bigint").alias("step")),
        "call-steps")
    reach, total = 1, state.count()
    while reach <= total and not state.where("ahead is not null").isEmpty():
        jump = state.select("conv_id", F.col("call_id").alias("ahead"), F.col("ahead").alias("_further"),
                            F.col("step").alias("_step"))
        state = saved(state.join(jump, ["conv_id", "ahead"], "left").select(
            *KEY, F.col("_further").alias("ahead"), (F.col("step") + F.coalesce("_step", F.lit(0))).alias("step")),
            "call-steps")
        reach *= 2
    return state.select(*KEY, F.when(F.col("ahead").isNull(), F.col("step")).alias("step"))


def json_type(value: Column) -> Column:
    """JSON Schema's name for the type of a variant."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "BIGINT", "integer").when(kind == "BOOLEAN", "boolean").when(kind == "STRING", "string")
            .when(kind == "VOID", "null").when(kind.startswith("ARRAY"), "array")
            .when(kind.startswith("OBJECT"), "object").otherwise("number"))


def problems(arguments: Column, types: Column, required: Column) -> Column:
    """What is wrong with a JSON text of arguments, as sorted messages.

    ``types`` maps each property to its JSON type, ``required`` lists those
    that must be there; both are NULL for an unknown tool."""
    given = F.from_json(arguments, "map<string,variant>")
    found = F.transform_values(given, lambda _, value: json_type(value))
    missing = F.transform(F.array_except(required, F.map_keys(given)), lambda k: F.concat(F.lit("missing "), k))
    wrong = F.transform(F.filter(F.map_entries(found), lambda e: ~F.coalesce(
        (types[e["key"]] == e["value"]) | ((types[e["key"]] == "number") & (e["value"] == "integer")), F.lit(False))),
        lambda e: F.when(types[e["key"]].isNull(), F.concat(F.lit("unknown "), e["key"]))
        .otherwise(F.concat(e["key"], F.lit(" is "), e["value"])))
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json(arguments)).startswith("OBJECT"), F.lit(False))
    return (F.when(~is_object, F.array(F.lit("arguments are no JSON object")))
            .when(types.isNull(), F.array(F.lit("unknown tool")))
            .otherwise(F.array_sort(F.concat(missing, wrong))))


def as_string(text: Column) -> Column:
    """A text as a JSON string."""
    listed = F.to_json(F.array(text))
    return F.when(text.isNotNull(), listed.substr(F.lit(2), F.length(listed) - 2))


def canonical(text: Column) -> Column:
    """JSON text in canonical form; any other text as a JSON string."""
    return F.coalesce(F.to_json(F.try_parse_json(text)), as_string(text))


def linked_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per conversation and call id, from either side.

    ``calls``: conv_id, call_id, waits_for, name, arguments; ``results``:
    conv_id, call_id, content; ``tools``: name, types, required.  Returns
    conv_id, call_id, step, name, problems, n_results, record.

    Repeated log lines count once; of differing lines with one id, the least
    stays and ``n_results`` tells how many results there were.  Calls without
    a result and results without a call are kept, with what is missing NULL.
    Rows without a conversation or call id cannot be linked and are left out."""
    has_id = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    first = F.min(F.struct("name", "arguments", "waits_for")).alias("_call")
    calls = saved(calls.where(has_id).groupBy(*KEY).agg(first).select(*KEY, "_call.*"), "calls")
    results = (results.where(has_id).select(*KEY, "content").distinct().groupBy(*KEY)
               .agg(F.min("content").alias("content"), F.count(F.lit(1)).alias("n_results")))
    checked = (calls.join(tools.select("name", "types", "required"), "name", "left")
               .select(*KEY, "name", "arguments", F.lit(True).alias("_called"),
                       problems(F.col("arguments"), F.col("types"), F.col("required")).alias("problems")))
    joined = checked.join(steps(calls), KEY, "left").join(results, KEY, "full")
    fields = {"arguments": canonical(F.col("arguments")), "call_id": as_string(F.col("call_id")),
              "name": as_string(F.col("name")), "result": canonical(F.col("content"))}
    record = F.concat(F.lit("{"), F.concat_ws(",", *[
        F.concat(F.lit(f'"{name}":'), F.coalesce(value, F.lit("null"))) for name, value in fields.items()]), F.lit("}"))
    return joined.select(*KEY, "step", "name", "problems", F.coalesce("n_results", F.lit(0)).alias("n_results"),
                         F.when(F.col("_called"), record).alias("record"))
