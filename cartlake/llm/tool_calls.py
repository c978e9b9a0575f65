"""Convert chat logs with tool use into ordered, validated transcripts in canonical JSON, using only Spark built-ins.

A transcript has one row per *item*: a message, a tool call or a tool result. No step collects a conversation
into a single row or task. Items are linked and numbered without their text, which is shuffled once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    expr,
    lit,
    struct,
    to_json,
    try_parse_json,
    when,
)

from cartlake.llm.json_schema import find_schema_violations
from cartlake.llm.tables import workspace
from cartlake.operators.joins import lookup
from cartlake.operators.running import running_totals
from cartlake.scratch import materialize

_CALL_TYPE = (
    "struct<id: string, name: string, arguments: string, depends_on: array<string>>"
)
_ITEM_KEY = ["message_key", "slot"]

# Kahn's algorithm: each pass emits the calls with no pending dependencies. Any left over are blocked by a cycle.
_HAS_PENDING_DEPENDENCY_SQL = (
    "coalesce(arrays_overlap(call.depends_on, plan.waiting.id), false)"
)
_TOPOLOGICAL_SORT_SQL = f"""aggregate(
    calls,
    named_struct('placed', slice(calls, 1, 0), 'waiting', calls),
    (plan, _) -> IF(size(plan.waiting) = 0, plan, named_struct(
        'placed', concat(plan.placed, filter(plan.waiting, call -> NOT {_HAS_PENDING_DEPENDENCY_SQL})),
        'waiting', filter(plan.waiting, call -> {_HAS_PENDING_DEPENDENCY_SQL})
    ))
)"""


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return each item's ``conv_id``, 1-based ``position``, ``type``, ``call_id``, sorted ``problems`` and ``json``.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` and ``tool_call_id``. ``tool_calls`` is
    a JSON array of objects with ``id``, ``name``, ``arguments`` (an object or its JSON string) and optionally
    ``depends_on``, a list of ids. A message with role ``tool`` is the result of the call it references. ``tools`` has
    each tool's ``name`` and the JSON Schema of its ``parameters``.

    Messages are ordered by turn. Each is followed by its calls in topological order, with ties kept in list order, and
    each result immediately follows its call. The JSON has recursively sorted keys, no whitespace and no top-level null
    fields. Invalid items are kept, and ``problems`` lists any of:

    - ``unknown_tool``, ``unreadable_arguments``, ``unreadable_tool_calls``, and errors from ``find_schema_violations``;
    - ``cyclic_dependency``, and ``unmet_dependency`` when a required call does not appear earlier;
    - ``no_result``, ``no_call``, and ``repeated_id`` for every call or result after the first with the same id.

    Rows are deduplicated. Null turns sort last, and tied turns get an arbitrary but deterministic order. Rows with a
    null ``conv_id`` form one conversation, null call ids never match, and a null text or role is omitted from the JSON.
    If a tool has several schemas, the lexicographically first is used. Other columns are ignored, and empty input
    produces empty output.
    """
    parsed = _parse_messages(messages)
    calls = _explode_calls(parsed)
    with workspace(messages.sparkSession) as scratch_dir:
        metadata = materialize(_build_item_metadata(parsed, calls), scratch_dir)
        numbered = running_totals(
            _resolve_links(metadata, scratch_dir),
            ["anchor", "follows"],
            {"position": "1"},
            ["conv_id"],
        )
        positions = materialize(
            numbered.select(
                *_ITEM_KEY, "conv_id", "position", "type", "call_id", "problems"
            )
        )
    serialized = _serialize_items(parsed, calls, tools).dropDuplicates(_ITEM_KEY)
    return positions.join(serialized, _ITEM_KEY).selectExpr(
        "conv_id",
        "position",
        "type",
        "call_id",
        "array_sort(concat(problems, faults)) AS problems",
        "json",
    )


def _collect_problems(**conditions: str) -> Column:
    """Return an array of the problem names whose SQL condition is true."""
    return array_compact(
        array(*[when(expr(condition), name) for name, condition in conditions.items()])
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Convert each message to an item in slot 0, with its parsed tool calls in ``listed``."""
    columns = "conv_id, turn, role, text, tool_calls, tool_call_id"
    parsed = messages.selectExpr(
        *columns.split(", "),
        f"unhex(md5(to_json(struct({columns})))) AS message_key",
        f"IF(try_parse_json(tool_calls) IS NULL, NULL, from_json(tool_calls, 'array<{_CALL_TYPE}>')) AS listed",
        "0 AS slot",
        "IF(role = 'tool', 'tool_result', 'message') AS type",
        "IF(role = 'tool', tool_call_id, NULL) AS call_id",
    )
    return parsed.withColumn(
        "problems",
        _collect_problems(
            unreadable_tool_calls="tool_calls IS NOT NULL AND listed IS NULL"
        ),
    )


def _explode_calls(parsed: DataFrame) -> DataFrame:
    """Explode each message's tool calls into items in topological order, with slots starting at 1."""
    with_calls = parsed.where("tool_calls IS NOT NULL").withColumn(
        "calls", array_compact("listed")
    )
    with_plan = with_calls.withColumn("plan", expr(_TOPOLOGICAL_SORT_SQL))
    return with_plan.selectExpr(
        "*", "posexplode(concat(plan.placed, plan.waiting)) AS (earlier, call)"
    ).select(
        "conv_id",
        "turn",
        "message_key",
        "call.name",
        "call.arguments",
        "call.depends_on",
        expr("earlier + 1 AS slot"),
        expr("'tool_call' AS type"),
        expr("call.id AS call_id"),
        _collect_problems(cyclic_dependency="earlier >= size(plan.placed)").alias(
            "problems"
        ),
    )


def _build_item_metadata(parsed: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the distinct items without their text. ``place`` is the sort key within a conversation."""
    sort_key_sql = (
        "struct(turn IS NULL AS unnumbered, turn, message_key, slot) AS place"
    )
    items = parsed.unionByName(calls, allowMissingColumns=True)
    return items.selectExpr(
        *_ITEM_KEY, "conv_id", sort_key_sql, "type", "call_id", "depends_on", "problems"
    ).distinct()


def _link_key(call_id_col: str) -> Column:
    """Build a join key from the conversation id and call id that also matches when ``conv_id`` is null."""
    return to_json(array(col("conv_id").cast("string"), call_id_col)).alias("link")


def _resolve_links(metadata: DataFrame, scratch_dir: str) -> DataFrame:
    """Link calls to their results and dependencies, and record any problems.

    ``anchor`` is the item's own sort key, or that of its call if the item is a result that ``follows`` one.
    """
    keyed_items = metadata.where("call_id IS NOT NULL").select(
        "*", _link_key("call_id")
    )

    def find_first(item_type: str, alias: str) -> DataFrame:
        return (
            keyed_items.where(col("type") == item_type)
            .groupBy("link")
            .agg(F.min("place").alias(alias))
        )

    pairs = find_first("tool_call", "call_at").join(
        find_first("tool_result", "result_at").hint("shuffle_hash"), "link", "full"
    )
    links = materialize(pairs, scratch_dir)
    linked = lookup(keyed_items, links, "link", spread_by="place").unionByName(
        metadata.where("call_id IS NULL"), allowMissingColumns=True
    )

    dependencies = metadata.selectExpr("*", "explode(depends_on) AS needed").select(
        *_ITEM_KEY, "place", _link_key("needed")
    )
    unmet = lookup(dependencies, links, "link", spread_by="place").where(
        "call_at IS NULL OR call_at >= place"
    )
    flagged = linked.join(
        unmet.selectExpr(*_ITEM_KEY, "true AS waits").distinct(), _ITEM_KEY, "left"
    )

    follows_call_sql = "call_at IS NOT NULL AND place <=> result_at"
    link_problems = _collect_problems(
        no_result="type = 'tool_call' AND result_at IS NULL",
        no_call="type = 'tool_result' AND call_at IS NULL",
        repeated_id="place != IF(type = 'tool_call', call_at, result_at)",
        unmet_dependency="waits",
    )
    resolved = flagged.withColumn(
        "problems", concat("problems", link_problems)
    ).selectExpr(
        *_ITEM_KEY,
        "conv_id",
        "type",
        "call_id",
        "problems",
        f"IF({follows_call_sql}, call_at, place) AS anchor",
        f"{follows_call_sql} AS follows",
    )
    return materialize(resolved, scratch_dir)


def _serialize_items(
    parsed: DataFrame, calls: DataFrame, tools: DataFrame
) -> DataFrame:
    """Serialize each item to ``json``, with call validation errors in ``faults``. VARIANT keeps object keys sorted."""

    def to_canonical_json(*fields: str) -> Column:
        return to_json(struct(*sorted(fields)), {"ignoreNullFields": "true"}).alias(
            "json"
        )

    schemas = tools.groupBy("name").agg(
        F.min("parameters").alias("parameters"), lit(True).alias("is_known")
    )
    normalized_calls = lookup(
        calls, schemas, "name", spread_by="message_key"
    ).withColumns(
        {
            "arguments": expr("try_parse_json(coalesce(arguments, '{}'))"),
            "raw_arguments": expr(
                "IF(try_parse_json(arguments) IS NULL, arguments, NULL)"
            ),
            "depends_on": expr(
                "IF(size(depends_on) > 0, array_sort(array_distinct(depends_on)), NULL)"
            ),
        }
    )
    validation_errors = concat(
        _collect_problems(
            unknown_tool="is_known IS NULL", unreadable_arguments="arguments IS NULL"
        ),
        find_schema_violations(col("arguments"), try_parse_json("parameters")),
    )
    call_json = to_canonical_json(
        "type", "call_id", "name", "arguments", "raw_arguments", "depends_on"
    )
    messages = parsed.withColumnRenamed("text", "content")
    return normalized_calls.select(
        *_ITEM_KEY, validation_errors.alias("faults"), call_json
    ).union(
        messages.select(
            *_ITEM_KEY, array(), to_canonical_json("type", "call_id", "role", "content")
        )
    )
