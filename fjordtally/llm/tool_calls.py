"""Link tool calls in chat logs to their results, using only built-in Spark functions.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. A message that calls tools also has
``tool_calls``, a JSON array of ``id``, ``name``, ``arguments`` and optionally ``depends_on``, the
ids of the calls whose results it needs. A result message references its call through
``tool_call_id``.

Conversations are never collected into a single row. Turns already order calls across messages, so
only the calls within a message need sorting. Calls and results are hash-joined on conversation id
and call id, and plain text messages are not shuffled at all.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjordtally.functions.cells import row_hash
from fjordtally.llm.json_schema import schema_violations
from fjordtally.operators.lookup import join_lookup
from fjordtally.sources.tables import stage

_MESSAGE_COLUMNS = ["conv_id", "turn", "role", "text", "tool_calls", "tool_call_id"]
_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
_CALL_KEYS = ["conv_id", "message", "place"]
_CALL_ID_KEYS = ["conv_id", "call_id"]
_IS_RESULT = "role <=> 'tool' OR tool_call_id IS NOT NULL"


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per text, call and result, with its canonical ``json`` and ``problems``.

    Sorting a conversation by ``turn``, ``message`` and ``step`` puts each call after its
    dependencies and directly before its result. Canonical JSON has sorted keys, no whitespace and
    no null fields. ``tools`` maps each ``name`` to a JSON Schema in ``parameters``. If a name has
    several schemas, the maximum is used. A null or unparseable schema accepts any arguments.

    No rows are dropped, and identical rows give identical output. Valid rows have no ``problems``:

    - A call may be flagged with ``duplicate_id`` (all but the first), ``unknown_tool``,
      ``no_result``, ``malformed_arguments``, schema violations such as ``$.days: maximum``,
      ``unknown_dependency`` or ``later_dependency``. A call in or downstream of a cycle gets
      ``dependency_cycle`` and sorts last in its message. Missing arguments default to ``{}``.
    - A result with no matching call is an ``orphan_result`` and keeps its turn. Otherwise it may
      be a ``duplicate_result`` (all but the first) or a ``result_before_call``.
    - A message with unparseable ``tool_calls`` keeps them as text and gets ``malformed_calls``.

    Null conversation and call ids never match, null turns sort first, and ties on turn are broken
    by ``message``, a hash of the row. Texts are never truncated, extra columns are ignored, and
    empty input gives empty output.
    """
    typed = messages.select(_MESSAGE_COLUMNS).withColumn(
        "turn", F.col("turn").cast("long")
    )
    parsed = typed.withColumns(
        {
            "message": row_hash(_MESSAGE_COLUMNS),
            "calls": F.from_json("tool_calls", _CALLS_SCHEMA),
        }
    )
    calls = _sort_calls_topologically(parsed)
    results = parsed.where(_IS_RESULT).withColumnRenamed("tool_call_id", "call_id")
    call_metadata = stage(calls.drop("arguments"), "calls")
    call_index = stage(_build_call_index(call_metadata, results), "ledger").hint(
        "shuffle_hash"
    )
    linked = calls.join(call_index, _CALL_ID_KEYS, "left")
    linked = join_lookup(
        linked, _find_unmet_dependencies(call_metadata, call_index), _CALL_KEYS, "left"
    )
    result_events = _validate_results(results.join(call_index, _CALL_ID_KEYS, "left"))
    return _texts(parsed).union(_validate_calls(linked, tools)).union(result_events)


def _sort_calls_topologically(messages: DataFrame) -> DataFrame:
    """Return each message's calls, numbered by ``place`` in topological order (Kahn's algorithm).

    Each iteration moves the calls with no pending dependencies to the sorted list.
    """

    def dequeue_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return F.arrays_overlap(
                call["depends_on"], state["waiting"]["id"]
            ).eqNullSafe(True)

        ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
        return make_state(
            F.concat(state["sorted"], ready), F.filter(state["waiting"], is_blocked)
        )

    def make_state(sorted_calls: Column, pending_calls: Column) -> Column:
        return F.struct(sorted_calls.alias("sorted"), pending_calls.alias("waiting"))

    final_state = F.aggregate(
        "calls", make_state(F.slice("calls", 1, 0), F.col("calls")), dequeue_ready_calls
    )
    message_cols = ["conv_id", "turn", "message", "role"]
    ordered = messages.where("tool_calls IS NOT NULL").select(
        *message_cols, F.inline(F.array(final_state))
    )
    calls = ordered.select(
        *message_cols,
        "sorted",
        F.posexplode(F.concat("sorted", "waiting")).alias("place", "call"),
    )
    return calls.selectExpr(
        *message_cols,
        "place",
        "place >= size(sorted) AS in_cycle",
        "call.id AS call_id",
        "call.name",
        "call.arguments",
        "call.depends_on",
    )


def _position() -> Column:
    return F.struct("turn", "message", "place")


def _build_call_index(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first call and result for each call id, one row per key to avoid join fan-out."""
    entries = calls.select(
        "conv_id", "call_id", _position().alias("call"), "name"
    ).unionByName(
        results.select(
            "conv_id", "call_id", F.struct("turn", "message").alias("result")
        ),
        allowMissingColumns=True,
    )
    return entries.groupBy("conv_id", "call_id").agg(
        F.min("call").alias("first_call"),
        F.min_by("name", "call").alias("first_name"),
        F.min("result").alias("first_result"),
    )


def _flags(**conditions: Column | str) -> Column:
    """Return an array column with the names of the conditions that are true."""
    predicates = {
        name: F.expr(cond) if isinstance(cond, str) else cond
        for name, cond in conditions.items()
    }
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in predicates.items()))
    )


def _to_events(
    df: DataFrame, kind: str, step: Column, problems: Column, **fields: Column
) -> DataFrame:
    canonical = F.struct(*(fields[name].alias(name) for name in sorted(fields)))
    return df.select(
        "conv_id",
        "turn",
        "message",
        step.cast("long").alias("step"),
        F.lit(kind).alias("kind"),
        "call_id",
        F.sort_array(problems).alias("problems"),
        F.to_json(canonical, {"ignoreNullFields": "true"}).alias("json"),
    )


def _texts(messages: DataFrame) -> DataFrame:
    unparsed_calls = F.when(F.col("calls").isNull(), F.col("tool_calls"))
    has_only_calls = F.expr("text IS NULL AND (array_size(calls) > 0) <=> true")
    texts = messages.where(
        ~F.expr(_IS_RESULT) & ~has_only_calls | unparsed_calls.isNotNull()
    )
    return _to_events(
        texts.withColumn("call_id", F.lit(None).cast("string")),
        "text",
        F.lit(0),
        _flags(malformed_calls=unparsed_calls.isNotNull()),
        content=F.col("text"),
        role=F.col("role"),
        tool_calls=unparsed_calls,
    )


def _find_unmet_dependencies(calls: DataFrame, call_index: DataFrame) -> DataFrame:
    """Return the calls that depend on a missing or later call, with the problems in ``unmet``."""
    dependencies = calls.select(
        *_CALL_KEYS, "turn", F.explode("depends_on").alias("call_id")
    )
    unmet = _flags(
        unknown_dependency="first_call IS NULL",
        later_dependency="(first_call.turn, first_call.message) > (turn, message)",
    )
    violations = dependencies.join(call_index, _CALL_ID_KEYS, "left").withColumn(
        "fault", F.explode(unmet)
    )
    return violations.groupBy(_CALL_KEYS).agg(F.collect_set("fault").alias("unmet"))


def _validate_calls(linked: DataFrame, tools: DataFrame) -> DataFrame:
    tools_by_name = tools.where("name IS NOT NULL").groupBy("name")
    schemas = tools_by_name.agg(
        F.coalesce(F.max("parameters"), F.lit("{}")).alias("parameters")
    )
    parsed_args = F.try_parse_json(F.coalesce("arguments", F.lit("{}")))
    parsed = join_lookup(linked, schemas, ["name"], "left").withColumn(
        "value", parsed_args
    )
    problems = _flags(
        duplicate_id=F.col("first_call") != _position(),
        unknown_tool="parameters IS NULL",
        no_result="first_result IS NULL",
        malformed_arguments="value IS NULL",
        dependency_cycle="in_cycle",
    )
    schema_errors = schema_violations(F.col("value"), F.try_parse_json("parameters"))
    return _to_events(
        parsed,
        "call",
        2 * F.col("place") + 1,
        F.concat(
            problems,
            *(
                F.coalesce(errors, F.array())
                for errors in (F.col("unmet"), schema_errors)
            ),
        ),
        arguments=F.coalesce("value", F.col("arguments").cast("variant")),
        depends_on=F.sort_array(F.array_distinct("depends_on")),
        name=F.col("name"),
        role=F.col("role"),
        tool_call_id=F.col("call_id"),
    )


def _validate_results(linked: DataFrame) -> DataFrame:
    problems = _flags(
        orphan_result="first_call IS NULL",
        duplicate_result="first_call IS NOT NULL AND first_result != (turn, message)",
        result_before_call="turn < first_call.turn",
    )
    sort_keys = {
        key: F.expr(f"if(first_call IS NULL, {key}, first_call.{key})")
        for key in ("turn", "message")
    }
    return _to_events(
        linked.withColumn("problems", problems).withColumns(sort_keys),
        "result",
        F.coalesce(2 * F.col("first_call.place") + 2, F.lit(0)),
        F.col("problems"),
        content=F.coalesce(F.try_parse_json("text"), F.col("text").cast("variant")),
        name=F.col("first_name"),
        role=F.col("role"),
        tool_call_id=F.col("call_id"),
    )
