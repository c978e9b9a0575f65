"""Validate JSON values against JSON Schemas stored in a column, using Spark's variant and array functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    create_map,
    flatten,
    format_string,
    left,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    sequence,
    struct,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

# Maps the first character of a JSON value to its type. Any other character indicates a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# A list of types is read as JSON text. Substring matching is safe because no type name contains another.
_KEYWORDS_SCHEMA = """struct<
    type: string, enum: array<variant>, minimum: double, maximum: double, minLength: long, maxLength: long,
    required: array<string>, properties: map<string, variant>, additionalProperties: variant, items: variant
>"""


def find_schema_violations(value: Column, schema: Column) -> Column:
    """The sorted faults of a variant, each as a path and a keyword such as ``$.limit: maximum``.

    ``type``, ``enum``, ``minimum``, ``maximum``, ``minLength``, ``maxLength``, ``required``, ``properties``,
    ``additionalProperties`` and ``items`` are checked, at any depth, and other keywords are ignored. A null value or
    schema has no faults. Value and schema are walked down together, one level for each object in the schema at most.
    """

    def validate_level(state: Column, _: Column) -> Column:
        return struct(
            _read(flatten(transform(state["level"], _get_child_nodes))).alias("level"),
            concat(
                state["faults"],
                flatten(transform(state["level"], _find_node_violations)),
            ).alias("faults"),
        )

    root = _read(array(_pair(lit("$"), value, schema)))
    initial_state = struct(
        root.alias("level"), array().cast("array<string>").alias("faults")
    )
    levels = sequence(
        lit(0), coalesce(regexp_count(to_json(schema), lit(r"\{")), lit(0))
    )
    return aggregate(
        levels, initial_state, validate_level, lambda state: array_sort(state["faults"])
    )


def _pair(path: Column, value: Column, schema: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _read(pairs: Column) -> Column:
    """Parse the pairs that have a non-null value and schema into nodes.

    Spark does not eliminate common subexpressions inside a lambda, so each pair is parsed once up front.
    """
    type_map = create_map(
        *[lit(part) for entry in _TYPE_BY_FIRST_CHAR.items() for part in entry]
    )

    def parse_node(pair: Column) -> Column:
        first_char = left(to_json(pair["value"]), lit(1))
        typed_pair = pair.withField(
            "type", coalesce(try_element_at(type_map, first_char), lit("number"))
        )
        return typed_pair.withField(
            "rules", try_variant_get(pair["schema"], "$", _KEYWORDS_SCHEMA)
        )

    return transform(
        F.filter(
            pairs, lambda pair: pair["value"].isNotNull() & pair["schema"].isNotNull()
        ),
        parse_node,
    )


def _cast_if_type(node: Column, json_type: str, spark_type: str) -> Column:
    return when(
        node["type"] == json_type, try_variant_get(node["value"], "$", spark_type)
    )


def _get_object_members(node: Column) -> Column:
    return _cast_if_type(node, "object", "map<string, variant>")


def _get_child_nodes(node: Column) -> Column:
    """Pair each object member or array element with its subschema."""
    rules = node["rules"]

    def pair_member(entry: Column) -> Column:
        schema = coalesce(
            try_element_at(rules["properties"], entry["key"]),
            rules["additionalProperties"],
        )
        return _pair(concat_ws(".", node["path"], entry["key"]), entry["value"], schema)

    def pair_element(value: Column, index: Column) -> Column:
        return _pair(
            concat(node["path"], lit("["), index.cast("string"), lit("]")),
            value,
            rules["items"],
        )

    elements = transform(_cast_if_type(node, "array", "array<variant>"), pair_element)
    return coalesce(
        transform(map_entries(_get_object_members(node)), pair_member),
        elements,
        array(),
    )


def _find_node_violations(node: Column) -> Column:
    """Return a node's violations, excluding its children's. Checks for absent keywords short-circuit before reading the value."""
    rules = node["rules"]
    number = _cast_if_type(node, "number", "double")
    length = F.length(_cast_if_type(node, "string", "string"))
    matches_integer_type = rules["type"].contains("integer") & (number % 1).eqNullSafe(
        0
    )
    enum_values = transform(rules["enum"], lambda enum_value: to_json(enum_value))
    violation_conditions = {
        "not allowed": rules.isNull() & (to_json(node["schema"]) == "false"),
        "type": ~(rules["type"].contains(node["type"]) | matches_integer_type),
        "enum": ~array_contains(enum_values, to_json(node["value"])),
        "minimum": rules["minimum"] > number,
        "maximum": rules["maximum"] < number,
        "minLength": rules["minLength"] > length,
        "maxLength": rules["maxLength"] < length,
    }
    value_violations = array(
        *[
            when(condition, concat(node["path"], lit(f": {keyword}")))
            for keyword, condition in violation_conditions.items()
        ]
    )
    missing_keys = array_except(rules["required"], map_keys(_get_object_members(node)))
    required_violations = transform(
        missing_keys, lambda name: format_string("%s.%s: required", node["path"], name)
    )
    return concat(
        array_compact(value_violations), coalesce(required_violations, array())
    )
