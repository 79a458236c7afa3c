"""Serialise conversations with tool calls as canonical JSON lines.

Tool calls are linked to their results by identifier, ordered so that a call
follows the calls whose results it uses, and checked against the tools'
parameters.  Everything is DataFrame joins and built-in functions, and no step
gathers a whole conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How an argument refers to the result of another call.
REFERENCE = r"\$\{([^}]*)\}"

# What a parameter type accepts, as prefixes of Spark's names for JSON types.
ACCEPTED = {
    "string": "STRING",
    "integer": r"BIGINT|DECIMAL\(\d+,0\)",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "boolean": "BOOLEAN",
    "object": "OBJECT",
    "array": "ARRAY",
}


# A JSON text's strings, numbers with an exponent, other numbers, and the rest.
JSON_PARTS = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?\d++(?:\.\d++)?[eE][+-]?\d++|-?\d++(?:\.\d++)?|[^"\d-]++|.'


def without_exponents(text: Column) -> Column:
    """JSON text whose numbers are written without an exponent, up to 38 digits,
    so that equal numbers read alike."""

    def plain(part: Column) -> Column:
        value = part.try_cast("double")
        whole, exact = part.try_cast("decimal(38,0)"), part.try_cast("decimal(38,18)")
        return (
            F.when(~part.rlike(r"^-?\d.*[eE]"), part)
            .when(whole.cast("double") == value, whole.cast("string"))
            .when(exact.cast("double") == value, exact.cast("string"))
            .otherwise(part)
        )

    parts = F.regexp_extract_all(text, F.lit(JSON_PARTS), F.lit(0))
    return F.when(text.rlike(r"\d[eE][+-]?\d"), F.array_join(F.transform(parts, plain), "")).otherwise(text)


def call_order(calls: DataFrame) -> DataFrame:
    """Where each call comes in its conversation so that it follows the calls it
    uses: by ``order_turn``, then ``order_level``.

    ``calls`` has one row per ``conv_id`` and ``call_id``, with ``turn``, ``place``
    in the turn, and ``uses``, the ids whose results it takes.  A call that uses
    one of a later turn moves to that turn, and ``uses_later`` is true.  Calls in
    or behind a cycle have a null level.  References to calls that do not exist
    in the conversation are ignored.

    Where every call uses earlier ones only, the calls are in order as they stand.
    Other conversations are ordered in as many steps as their longest chain."""
    at = F.struct("turn", "place")
    uses = (
        calls.select("conv_id", "call_id", at.alias("user"), F.explode("uses").alias("used_id")).distinct()
        .join(calls.select("conv_id", F.col("call_id").alias("used_id"), at.alias("used")).hint("shuffle_hash"), ["conv_id", "used_id"])
        .checkpoint(eager=True)
    )
    tangled = uses.where("used >= user").select("conv_id").distinct()
    in_order = calls.join(tangled, "conv_id", "left_anti").select(
        "conv_id", "call_id", F.col("turn").alias("order_turn"), F.col("place").alias("order_level"), F.lit(False).alias("uses_later")
    )
    uses = uses.join(tangled, "conv_id", "left_semi").checkpoint(eager=True)
    waits = uses.groupBy("conv_id", "call_id").agg(F.count("*").alias("open"), F.max(F.col("used.turn") > F.col("user.turn")).alias("uses_later"))
    state = (
        calls.join(tangled, "conv_id", "left_semi")
        .join(waits, ["conv_id", "call_id"], "left")
        .select(
            "conv_id",
            "call_id",
            F.col("turn").alias("order_turn"),
            F.when(F.col("open").isNull(), 0).alias("order_level"),
            F.coalesce("uses_later", F.lit(False)).alias("uses_later"),
            F.coalesce("open", F.lit(0)).alias("open"),
        )
        .checkpoint(eager=True)
    )
    level = 0
    while not (placed := state.where(F.col("order_level") == level)).isEmpty():
        level += 1
        settled = (
            uses.join(placed.select("conv_id", F.col("call_id").alias("used_id"), F.col("order_turn").alias("used_turn")), ["conv_id", "used_id"])
            .groupBy("conv_id", "call_id")
            .agg(F.count("*").alias("settled"), F.max("used_turn").alias("used_turn"))
        )
        left = F.col("open") - F.coalesce("settled", F.lit(0))
        state = (
            state.join(settled, ["conv_id", "call_id"], "left")
            .select(
                "conv_id",
                "call_id",
                F.greatest("order_turn", "used_turn").alias("order_turn"),
                F.when(F.col("settled").isNotNull() & (left == 0), level).otherwise(F.col("order_level")).alias("order_level"),
                "uses_later",
                left.alias("open"),
            )
            .checkpoint(eager=True)
        )
    return in_order.unionByName(state.drop("open"))


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments (JSON text), as an array of texts,
    sorted; empty if they fit ``parameters``, an array of (name, type,
    required).  Null parameters mean that the tool is unknown."""
    values = F.from_json(arguments, "map<string,variant>")
    given = F.map_keys(values)
    names = F.transform(parameters, lambda p: p["name"])
    missing = F.filter(parameters, lambda p: p["required"] & ~F.array_contains(given, p["name"]))
    accepted = F.create_map(*[F.lit(x) for kv in ACCEPTED.items() for x in kv])

    def misfits(p: Column) -> Column:
        kind = F.schema_of_variant(F.element_at(values, p["name"]))
        return F.array_contains(given, p["name"]) & ~F.coalesce(
            F.regexp_like(kind, F.concat(F.lit("^("), F.element_at(accepted, p["type"]), F.lit(")"))), F.lit(False)
        )

    found = F.concat(
        F.transform(missing, lambda p: F.concat(F.lit("missing "), p["name"])),
        F.transform(F.array_except(given, names), lambda n: F.concat(F.lit("unknown "), n)),
        F.transform(F.filter(parameters, misfits), lambda p: F.concat(F.lit("not "), p["type"], F.lit(": "), p["name"])),
    )
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(F.try_parse_json(arguments).isNull() | values.isNull(), F.array(F.lit("arguments are not a JSON object")))
        .otherwise(F.array_sort(found))
    )


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message, tool call and tool result, ready to be written as
    JSON lines.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls``
    (array of id, name and arguments as JSON text) and ``tool_call_id`` (set on
    a result).  ``tools`` has one row per tool: ``name`` and ``parameters``
    (array of name, type, required).

    Columns: ``conv_id``; ``order_turn``, ``order_level`` and ``order_part``,
    by which a conversation's rows sort into an order where each call follows
    the calls it uses and each result follows its call; ``kind`` (message, call
    or result); ``call_id``; ``problems``, an array of texts, empty if all is
    well; and ``line``, JSON without spaces whose keys are sorted at all depths.

    A call without a result, with an id used before, in a cycle of references or
    using a call of a later turn is reported, as is a result without a call; none
    is dropped.  A call that uses a later one sorts into that one's turn, calls in
    a cycle last in their own.  Null texts are written as null, equal numbers
    alike.  Repeated rows give repeated lines, empty tables an empty result, and
    other columns are ignored."""
    said = messages.where("tool_call_id is null").select(
        "conv_id",
        F.col("turn").alias("order_turn"),
        F.lit(0).alias("order_level"),
        F.lit(0).alias("order_part"),
        F.lit("message").alias("kind"),
        F.lit(None).cast("string").alias("call_id"),
        F.array().cast("array<string>").alias("problems"),
        F.struct(F.col("text").alias("content"), F.col("role").alias("role")).alias("body"),
    ).withColumn("line", F.to_json("body", {"ignoreNullFields": "false"})).drop("body")

    calls = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call")).select(
        "conv_id",
        "turn",
        "place",
        F.col("call.id").alias("call_id"),
        F.col("call.name").alias("name"),
        F.col("call.arguments").alias("arguments"),
    ).withColumn("json", without_exponents(F.col("arguments")))
    # Both sides of the link, reduced to one row per identifier.
    made = calls.where("call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", "place")).alias("first_call"),
        F.array_distinct(F.flatten(F.collect_set(F.regexp_extract_all("arguments", F.lit(REFERENCE))))).alias("uses"),
    )
    results = messages.where("tool_call_id is not null").withColumnRenamed("tool_call_id", "call_id")
    answered = results.select("conv_id", "call_id").distinct().withColumn("answered", F.lit(True))
    order = call_order(made.select("conv_id", "call_id", "first_call.*", "uses"))
    # One row per identifier, so a hash table of them is never skewed.
    links = (
        made.drop("uses")
        .join(answered.hint("shuffle_hash"), ["conv_id", "call_id"], "left")
        .join(order.hint("shuffle_hash"), ["conv_id", "call_id"], "left")
        .checkpoint(eager=True)
        .hint("shuffle_hash")
    )

    last = F.lit((1 << 31) - 1)
    called = (
        calls.join(links, ["conv_id", "call_id"], "left")
        .join(tools.select("name", "parameters"), "name", "left")
        .withColumn("again", F.struct("turn", "place") != F.col("first_call"))
    )
    faults = F.concat(
        argument_problems(F.col("json"), F.col("parameters")),
        F.when(F.col("call_id").isNull(), F.array(F.lit("no identifier"))).otherwise(F.array().cast("array<string>")),
        F.when(F.col("again"), F.array(F.lit("repeated identifier"))).otherwise(F.array().cast("array<string>")),
        F.when(F.col("answered").isNull(), F.array(F.lit("no result"))).otherwise(F.array().cast("array<string>")),
        F.when(F.col("call_id").isNotNull() & F.col("order_level").isNull(), F.array(F.lit("cyclic reference")))
        .when(F.col("uses_later"), F.array(F.lit("uses a call of a later turn")))
        .otherwise(F.array().cast("array<string>")),
    )
    # A variant keeps an object's keys sorted; text that is no JSON stays text.
    call_body = F.struct(
        F.coalesce(F.try_parse_json("json"), F.to_variant_object(F.struct(F.col("arguments").alias("text")))).alias("arguments"),
        F.col("call_id").alias("id"),
        F.col("name").alias("name"),
    )
    call_rows = called.select(
        "conv_id",
        F.greatest("turn", "order_turn").alias("order_turn"),
        F.coalesce("order_level", last).alias("order_level"),
        F.lit(1).alias("order_part"),
        F.lit("call").alias("kind"),
        "call_id",
        faults.alias("problems"),
        F.to_json(call_body, {"ignoreNullFields": "false"}).alias("line"),
    )
    linked = results.join(links, ["conv_id", "call_id"], "left")
    orphan = F.col("first_call").isNull()
    early = F.col("turn") < F.col("first_call.turn")
    result_rows = linked.select(
        "conv_id",
        F.coalesce("order_turn", "turn").alias("order_turn"),
        F.when(orphan, 0).otherwise(F.coalesce("order_level", last)).alias("order_level"),
        F.lit(2).alias("order_part"),
        F.lit("result").alias("kind"),
        "call_id",
        F.when(orphan, F.array(F.lit("no call")))
        .when(early, F.array(F.lit("before its call")))
        .otherwise(F.array().cast("array<string>"))
        .alias("problems"),
        F.to_json(
            F.struct(F.col("text").alias("content"), F.col("role").alias("role"), F.col("call_id").alias("tool_call_id")),
            {"ignoreNullFields": "false"},
        ).alias("line"),
    )
    return said.unionByName(call_rows).unionByName(result_rows)
