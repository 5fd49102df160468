"""Validate JSON values against per-row JSON Schemas using only Spark SQL expressions.

Values and schemas are both VARIANT columns. The supported keywords are ``type``, ``enum``,
``const``, ``minimum``, ``maximum``, ``minLength``, ``maxLength``, ``minItems``, ``maxItems``,
``required``, ``properties``, ``additionalProperties`` and ``items``, at any nesting depth. Other
keywords are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NODE_TYPE = "struct<path: string, value: variant, text: string, rule: variant>"


def schema_violations(value: Column, schema: Column) -> Column:
    """The sorted faults of a value, each as a path and a keyword, such as ``$.days: maximum``.

    The value is walked level by level. A schema cannot be deeper than it has opening braces.
    """

    def validate_level(state: Column, _: Column) -> Column:
        violations = F.concat(
            state["faults"], F.flatten(F.transform(state["nodes"], _faults))
        )
        return _traversal_state(
            F.flatten(F.transform(state["nodes"], _children)), violations
        )

    levels = F.sequence(F.lit(0), F.regexp_count(F.to_json(schema), F.lit(r"\{")))
    initial_state = _traversal_state(
        F.array(_node(F.lit("$"), value, schema)), F.array()
    )
    return F.aggregate(
        levels,
        initial_state,
        validate_level,
        lambda state: F.sort_array(state["faults"]),
    )


def _traversal_state(nodes: Column, violations: Column) -> Column:
    return F.struct(nodes, violations).cast(
        f"struct<nodes: array<{_NODE_TYPE}>, faults: array<string>>"
    )


def _node(path: Column, value: Column, subschema: Column) -> Column:
    return F.struct(path, value, F.to_json(value), subschema).cast(_NODE_TYPE)


def _get_keyword(node: Column, keyword: str, data_type: str = "variant") -> Column:
    return F.try_variant_get(node["rule"], f"$.{keyword}", data_type)


def _object_members(node: Column) -> Column:
    return F.try_variant_get(node["value"], "$", "map<string, variant>")


def _array_elements(node: Column) -> Column:
    return F.try_variant_get(node["value"], "$", "array<variant>")


def _or_empty(array: Column) -> Column:
    return F.coalesce(array, F.array())


def _children(node: Column) -> Column:
    """Return child nodes for the object members and array elements that have a subschema."""

    def build_member_node(entry: Column) -> Column:
        property_schema = F.try_element_at(
            _get_keyword(node, "properties", "map<string, variant>"), entry["key"]
        )
        subschema = F.coalesce(
            property_schema, _get_keyword(node, "additionalProperties")
        )
        return _node(
            F.concat_ws(".", node["path"], entry["key"]), entry["value"], subschema
        )

    def build_element_node(value: Column, index: Column) -> Column:
        return _node(
            F.format_string("%s[%d]", node["path"], index),
            value,
            _get_keyword(node, "items"),
        )

    members = _or_empty(
        F.transform(F.map_entries(_object_members(node)), build_member_node)
    )
    elements = _or_empty(F.transform(_array_elements(node), build_element_node))
    return F.filter(
        F.concat(members, elements), lambda child: child["rule"].isNotNull()
    )


def _faults(node: Column) -> Column:
    """Return the violations for a single node, without descending into its children."""
    json_text = node["text"]
    number = node["text"].try_cast("double")
    first_char = F.left(json_text, F.lit(1))
    is_number = F.lit("-0123456789").contains(first_char)
    actual_types = (
        F.when(first_char == "{", F.lit(["object"]))
        .when(first_char == "[", F.lit(["array"]))
        .when(first_char == '"', F.lit(["string"]))
        .when(first_char == "n", F.lit(["null"]))
        .when(~is_number, F.lit(["boolean"]))
        .when(number % 1 == 0, F.lit(["number", "integer"]))
        .otherwise(F.lit(["number"]))
    )
    allowed_types = F.coalesce(
        _get_keyword(node, "type", "array<string>"),
        F.array(_get_keyword(node, "type", "string")),
    )
    enum_values = F.transform(
        _get_keyword(node, "enum", "array<variant>"), lambda value: F.to_json(value)
    )
    n_chars = F.when(first_char == '"', F.length(node["value"].cast("string")))
    violation_conditions = {
        "not allowed": F.to_json(node["rule"]) == "false",
        "type": ~F.arrays_overlap(actual_types, allowed_types),
        "enum": ~F.array_contains(enum_values, json_text),
        "const": F.to_json(_get_keyword(node, "const")) != json_text,
        "minimum": is_number & (number < _get_keyword(node, "minimum", "double")),
        "maximum": is_number & (number > _get_keyword(node, "maximum", "double")),
        "minLength": _get_keyword(node, "minLength", "long") > n_chars,
        "maxLength": _get_keyword(node, "maxLength", "long") < n_chars,
        "minItems": _get_keyword(node, "minItems", "long")
        > F.array_size(_array_elements(node)),
        "maxItems": _get_keyword(node, "maxItems", "long")
        < F.array_size(_array_elements(node)),
    }
    value_violations = (
        F.when(is_violated, F.concat(node["path"], F.lit(f": {keyword}")))
        for keyword, is_violated in violation_conditions.items()
    )
    missing_keys = F.array_except(
        _get_keyword(node, "required", "array<string>"),
        F.map_keys(_object_members(node)),
    )
    required_violations = F.transform(
        missing_keys, lambda key: F.format_string("%s.%s: required", node["path"], key)
    )
    return F.concat(
        F.array_compact(F.array(*value_violations)), _or_empty(required_violations)
    )
