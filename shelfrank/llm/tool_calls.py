"""Conversations with their tool calls and results, linked, ordered, checked and written as canonical JSON.

Built-in functions only.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.json_schema import find_violations
from shelfrank.llm.numbering import with_row_number
from shelfrank.operators.skew import broadcast_or_salted_join
from shelfrank.runtime import materialize

_NULL_TURN_SENTINEL = 2**63 - 1
_MAX_LEVEL = 2**31 - 1
_TURN, _CALL, _RESULT = range(3)


def format_conversations(
    turns: DataFrame,
    calls: DataFrame,
    results: DataFrame,
    tools: Mapping[str, Mapping],
    max_messages: int = 1024,
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``problems`` and ``json``.

    The inputs are ``turns(conv_id, turn, role, text)``, ``calls(conv_id, turn, call_id, name, arguments,
    depends_on)`` and ``results(conv_id, call_id, content)``; ``tools`` maps names to JSON Schemas of arguments.
    After each turn come the calls that wait for no other, then their results, then the calls that waited for
    those, and so on. The JSON has sorted keys, also within arguments, and no optional white space.

    Nothing is dropped. What is wrong is named in the ``problems`` of the message and of the row: ``unknown_tool``,
    ``malformed_arguments``, a broken schema rule, ``missing_result``, ``orphan_result``, ``duplicate_call``,
    ``duplicate_result``, ``unknown_dependency``, ``forward_dependency`` or ``cyclic_dependency``. Calls in or behind
    a cycle end their turn, and orphans end the conversation. A conversation of more than ``max_messages`` goes on
    in further parts, so that no task gathers it. Texts of any length stay whole.

    A null ``conv_id`` is a conversation, a null turn is the last, a null ``call_id`` links with nothing, null
    arguments are ``{}``, and other nulls are left out of the JSON. Repeated rows count once, and ties go by id and
    then by JSON. Other columns are not read, and empty tables give an empty one.
    """
    calls = materialize(
        calls.select(
            "conv_id", _turn_sort_key(), "call_id", "name", "arguments", "depends_on"
        ).distinct()
    )
    results = materialize(results.select("conv_id", "call_id", "content").distinct())
    links = _join_calls_and_results(calls, results).hint("shuffle_hash")

    spoken = _build_messages(
        turns.withColumns({"turn": _turn_sort_key(), "level": F.lit(0)}),
        _TURN,
        content="text",
        role="role",
    )
    tool_messages = _build_call_messages(calls, links, tools).union(
        _build_result_messages(results, links)
    )
    messages = _split_long_conversations(
        spoken.union(materialize(tool_messages)), max_messages
    )

    ordered = F.col("messages")
    gathered = messages.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set("message")).alias("messages")
    )
    return gathered.select(
        "conv_id",
        "part",
        F.size(ordered).cast("long").alias("n_messages"),
        F.size(F.filter(ordered.kind, lambda kind: kind == _CALL))
        .cast("long")
        .alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten(ordered.problems))).alias("problems"),
        F.concat(
            F.lit('{"messages":['), F.array_join(ordered.json, ","), F.lit("]}")
        ).alias("json"),
    )


def _turn_sort_key() -> Column:
    return F.coalesce(F.col("turn").cast("long"), F.lit(_NULL_TURN_SENTINEL)).alias(
        "turn"
    )


def _call_key(call_id: str = "call_id") -> Column:
    """A call's id within its conversation. Structs compare null fields as equal, as a null ``conv_id`` needs."""
    return F.when(
        F.col(call_id).isNotNull(), F.struct("conv_id", F.col(call_id).alias("call_id"))
    )


def _collect_flags(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _join_calls_and_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """One row per called ``id``: its first turn, its level, its calls and results, and faults of its dependencies.

    Both sides are counted before they are joined, so an id that is used over and over multiplies no rows.
    """
    calls, results = (
        rows.withColumn("id", _call_key()).where("id is not null")
        for rows in (calls, results)
    )
    called = materialize(
        calls.groupBy("id").agg(
            F.min("turn").alias("call_turn"), F.count("*").alias("n_calls")
        )
    )
    answered = results.groupBy("id").agg(F.count("*").alias("n_results"))

    needs = calls.select(
        "conv_id", "id", "turn", F.explode("depends_on").alias("needed")
    )
    needed = called.select(
        F.col("id").alias("needed"), F.col("call_turn").alias("needed_turn")
    )
    needs = materialize(
        needs.withColumn("needed", _call_key("needed")).join(
            needed.hint("shuffle_hash"), "needed", "left"
        )
    )
    faults = needs.groupBy("id").agg(
        F.bool_or(F.isnull("needed_turn")).alias("needs_unknown"),
        F.bool_or(F.col("needed_turn") > F.col("turn")).alias("needs_later"),
    )
    levels = _topological_levels(
        needs.where(F.col("needed_turn") == F.col("turn")).select("id", "needed")
    )
    for more in (answered, faults, levels):
        called = called.join(more.hint("shuffle_hash"), "id", "left")
    return materialize(called)


def _topological_levels(waits: DataFrame) -> DataFrame:
    """The longest chain that each call waits for, by Kahn's method: each pass frees the calls that wait for none."""
    levels = waits.select("id", F.lit(1).alias("level"))
    level = 1
    n_waits = waits.count()
    while n_waits:
        blocked = waits.select(F.col("id").alias("needed")).distinct()
        waits = materialize(waits.join(blocked, "needed", "left_semi"))
        n_before = n_waits
        n_waits = waits.count()
        level = level + 1 if n_waits < n_before else _MAX_LEVEL
        levels = levels.union(waits.select("id", F.lit(level)))
        if level == _MAX_LEVEL:
            break
    return levels.groupBy("id").agg(F.max("level").alias("level"))


def _build_messages(
    rows: DataFrame, kind: int, problems: Column | None = None, **fields: Column | str
) -> DataFrame:
    """``conv_id`` and a ``message`` that sorts into its place and holds the JSON of the given fields."""
    problems = (
        F.array().cast("array<string>")
        if problems is None
        else F.sort_array(F.array_distinct(problems))
    )
    fields = {
        name: F.col(field) if isinstance(field, str) else field
        for name, field in fields.items()
    }
    fields["problems"] = F.when(F.size("problems") > 0, F.col("problems"))
    text = F.to_json(
        F.struct(*(fields[name].alias(name) for name in sorted(fields))),
        {"ignoreNullFields": "true"},
    )
    call_id = fields.get("id", F.lit(None)).cast("string").alias("call_id")
    message = F.struct(
        "turn",
        "level",
        F.lit(kind).alias("kind"),
        call_id,
        text.alias("json"),
        "problems",
    )
    return rows.withColumn("problems", problems).select(
        "conv_id", message.alias("message")
    )


def _build_call_messages(
    calls: DataFrame, links: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    linked = calls.withColumn("id", _call_key()).join(links, "id", "left")
    parsed = F.col("parsed")
    broken = [
        F.when(F.col("name") == name, find_violations(parsed, schema))
        for name, schema in tools.items()
    ]
    faults = _collect_flags(
        malformed_arguments=parsed.isNull(),
        missing_result=F.isnull("n_results"),
        duplicate_call=F.col("n_calls") > 1,
        unknown_dependency=F.col("needs_unknown"),
        forward_dependency=F.col("needs_later"),
        cyclic_dependency=F.col("level") == _MAX_LEVEL,
    )
    arguments = F.try_parse_json(F.coalesce("arguments", F.lit("{}")))
    return _build_messages(
        linked.withColumns({"parsed": arguments, "level": F.zeroifnull("level")}),
        _CALL,
        F.concat(faults, F.coalesce(*broken, F.array(F.lit("unknown_tool")))),
        arguments=parsed,
        id="call_id",
        name="name",
        raw_arguments=F.when(parsed.isNull(), F.col("arguments")),
        role=F.lit("tool_call"),
    )


def _build_result_messages(results: DataFrame, links: DataFrame) -> DataFrame:
    linked = results.withColumn("id", _call_key()).join(links, "id", "left")
    is_orphan = F.isnull("call_turn")
    place = {
        "turn": F.coalesce("call_turn", F.lit(_NULL_TURN_SENTINEL)),
        "level": F.when(is_orphan, _MAX_LEVEL).otherwise(F.zeroifnull("level")),
    }
    faults = _collect_flags(
        orphan_result=is_orphan, duplicate_result=F.col("n_results") > 1
    )
    return _build_messages(
        linked.withColumns(place),
        _RESULT,
        faults,
        content="content",
        id="call_id",
        role=F.lit("tool"),
    )


def _split_long_conversations(messages: DataFrame, max_messages: int) -> DataFrame:
    """Add the ``part`` of each message. Only the messages of long conversations have to be numbered for that."""
    messages = messages.withColumn("conversation", F.struct("conv_id"))
    long_ones = materialize(
        messages.groupBy("conversation").count().where(F.col("count") > max_messages)
    )
    first_part = F.lit(0).cast("long").alias("part")
    if long_ones.isEmpty():
        return messages.select("conv_id", "message", first_part)

    marked = broadcast_or_salted_join(
        messages, long_ones, ["conversation"], spread_by="message", how="left"
    )
    ranked = with_row_number(
        materialize(marked.where("count is not null").distinct()),
        "conversation",
        "message",
    )
    firsts = materialize(
        ranked.groupBy("conversation").agg(F.min("row_no").alias("first_no"))
    )
    part = F.floor((F.col("row_no") - F.col("first_no")) / max_messages)
    parted = broadcast_or_salted_join(
        ranked, firsts, ["conversation"], spread_by="row_no"
    ).select("conv_id", "message", part)
    return (
        marked.where("count is null")
        .select("conv_id", "message", first_part)
        .union(parted)
    )
