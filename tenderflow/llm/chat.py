"""Convert logged chat messages with tool calls into canonical JSON training records.

A message has ``conv_id``, ``turn``, ``role`` and ``text``, and optionally ``tool_calls`` matching
``TOOL_CALLS_SCHEMA``. A message with role ``tool`` holds the result of the call ``tool_call_id``.
The module uses only DataFrame operations. Calls are validated map-side, so only their positions
and validation errors are shuffled alongside the messages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.documents import materialize_lookup_table, uniform
from tenderflow.llm.json_schema import find_schema_violations
from tenderflow.session import materialize

# ``arguments`` is a JSON string; ``depends_on`` lists the IDs of calls whose results are required.
TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

# Sentinel wave (topological level) for calls blocked by a dependency cycle.
_UNREACHABLE_WAVE = 2**31 - 1


def format_conversations(
    messages: DataFrame,
    tools: DataFrame,
    turns_per_record: int = 1_000,
    messages_per_record: int = 10_000,
) -> DataFrame:
    """Join tool calls to their results, then order, validate and serialise each conversation.

    Each row of ``tools`` has a ``name`` and a JSON schema in ``parameters``.

    Messages are ordered by turn. The calls of a message are grouped into waves (topological
    levels), so each call follows the results it depends on. Each result is placed directly after
    its call's wave, regardless of where it was logged. ``record`` is compact JSON with sorted keys
    and no nulls.

    Invalid rows are flagged, not dropped. ``problems`` lists each call with a
    ``duplicate_call_id``, ``missing_result``, ``unknown_tool``, ``malformed_arguments``,
    ``invalid_arguments``, ``dependency_cycle``, or an ``unmet_dependency`` on a missing or later
    call. It also lists each ``orphan_result`` and ``duplicate_result``; these keep their own turn.

    Conversations are chunked so they need not fit in one task. A new record starts every
    ``turns_per_record`` turns, and a chunk with more than ``messages_per_record`` messages is split
    by turn and then by ``piece``. To read records in order, sort by ``first_turn`` (nulls last)
    and ``piece``.

    Rows with a null ``conv_id`` form one conversation, and null turns form a final record. Ties are
    broken by message hash, identical rows are deduplicated, and text is never truncated. A null
    call ID matches nothing, a tool without a parseable schema is treated as unknown, and empty
    input produces no records.
    """
    ordered_messages = _with_message_order(messages)
    chat_messages = ordered_messages.filter("NOT is_result").withColumn(
        "waves", _compute_topological_waves(F.col("calls"))
    )
    results = ordered_messages.filter("is_result").withColumn(
        "place", _make_position(F.lit(0), F.lit(0))
    )
    results = results.withColumn("link", _call_join_key(F.col("call_id")))
    calls = _explode_tool_calls(chat_messages)
    call_index = materialize(_build_call_index(calls, results), "tool-links")

    entries = (
        _build_message_entries(chat_messages)
        .unionByName(
            _build_linked_entries(results, calls, call_index), allowMissingColumns=True
        )
        .unionByName(
            _validate_tool_calls(calls, call_index, tools), allowMissingColumns=True
        )
    )
    entry = F.struct("place", "json", F.coalesce("n_calls", F.lit(0)).alias("n_calls"))
    records = _group_by_record(
        entries, messages, turns_per_record, messages_per_record
    ).agg(
        F.sort_array(F.collect_set(F.when(F.isnotnull("json"), entry))).alias(
            "messages"
        ),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("problems")))).alias(
            "problems"
        ),
    )
    record_json = F.concat(
        F.lit('{"messages":['), F.array_join("messages.json", ","), F.lit("]}")
    )
    return records.select(
        "stretch.*",
        "piece",
        F.size("messages").alias("n_messages"),
        F.aggregate("messages.n_calls", F.lit(0), lambda acc, x: acc + x).alias(
            "n_calls"
        ),
        (F.size("problems") == 0).alias("valid"),
        "problems",
        record_json.alias("record"),
    )


def _with_message_order(messages: DataFrame) -> DataFrame:
    """Select the required columns and add ``moment``, the sort key within a conversation."""

    def col_or_null(name: str, data_type: str) -> Column:
        return (F.col(name) if name in messages.columns else F.lit(None)).cast(
            data_type
        )

    normalized = messages.select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.col("role").eqNullSafe("tool").alias("is_result"),
        col_or_null("tool_call_id", "string").alias("call_id"),
        F.coalesce(col_or_null("tool_calls", TOOL_CALLS_SCHEMA), F.array()).alias(
            "calls"
        ),
    )
    tiebreaker = uniform("role", "text", "call_id", "calls")
    sort_key = F.struct(
        F.isnull("turn").alias("is_last"), "turn", tiebreaker.alias("tie")
    )
    return normalized.withColumn("moment", sort_key)


def _make_position(wave: Column, slot: Column) -> Column:
    """Build an entry's sort key. A wave's message has slot 0; its results follow in call order."""
    return F.struct("moment", wave.alias("wave"), slot.alias("slot"))


def _call_join_key(call_id: Column) -> Column:
    return F.struct("conv_id", call_id.alias("call_id"))


def _compute_topological_waves(calls: Column) -> Column:
    """Compute each call's wave (topological level) within its message using Kahn's algorithm."""

    def schedule_ready_calls(waves: Column, wave: Column) -> Column:
        pending_ids = F.filter(
            calls["id"], lambda _, index: waves[index] == _UNREACHABLE_WAVE
        )

        def assign_wave(call: Column, call_wave: Column) -> Column:
            is_blocked = F.arrays_overlap(call["depends_on"], pending_ids)
            return F.when(
                (call_wave < _UNREACHABLE_WAVE) | is_blocked, call_wave
            ).otherwise(wave)

        made_progress = (wave == 0) | F.array_contains(waves, wave - 1)
        return F.when(made_progress, F.zip_with(calls, waves, assign_wave)).otherwise(
            waves
        )

    wave_numbers = F.transform(calls, lambda _, index: index)
    return F.aggregate(
        wave_numbers,
        F.array_repeat(F.lit(_UNREACHABLE_WAVE), F.size(calls)),
        schedule_ready_calls,
    )


def _explode_tool_calls(chat_messages: DataFrame) -> DataFrame:
    """Return one row per call. ``needs`` lists its dependencies outside its own message."""
    exploded = chat_messages.withColumn("ids", F.col("calls.id")).select(
        "conv_id",
        "moment",
        "waves",
        "ids",
        F.posexplode("calls").alias("index", "call"),
    )
    return exploded.select(
        "conv_id",
        F.col("call.id").alias("call_id"),
        _call_join_key(F.col("call.id")).alias("link"),
        _make_position(F.get("waves", "index"), F.col("index") + 1).alias("place"),
        "call.name",
        "call.arguments",
        F.array_except("call.depends_on", F.array_compact("ids")).alias("needs"),
    )


def _build_call_index(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the positions of each call ID's first call and first result, and flag reused IDs."""
    occurrences = calls.selectExpr("link", "place AS called").unionByName(
        results.selectExpr("link", "moment AS answered"), allowMissingColumns=True
    )
    with_call_id = occurrences.filter("link.call_id IS NOT NULL")
    return with_call_id.groupBy("link").agg(
        F.min("called").alias("called"),
        F.min("answered").alias("answered"),
        (F.max("called") != F.min("called")).alias("is_reused"),
    )


def _collect_errors(
    error_conditions: dict[str, Column], extra_errors: Column | None = None
) -> Column:
    """Return the names of true conditions plus ``extra_errors``, each prefixed with the call ID."""
    errors = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in error_conditions.items())
        )
    )
    errors = errors if extra_errors is None else F.concat(errors, extra_errors)
    return F.transform(errors, lambda error: F.concat_ws(": ", "call_id", error))


def _build_message_entries(chat_messages: DataFrame) -> DataFrame:
    """Serialise one message per wave, with the text only in the first.

    Arguments are parsed as variants, which keep their keys sorted.
    """

    def canonicalize_call(call: Column) -> Column:
        raw_arguments = call["arguments"]
        arguments = F.coalesce(
            F.try_parse_json(raw_arguments), raw_arguments.cast("variant")
        ).alias("arguments")
        return F.struct(arguments, call["id"].alias("id"), call["name"].alias("name"))

    exploded = chat_messages.withColumn(
        "wave", F.explode_outer(F.array_distinct("waves"))
    )
    wave = F.col("wave")
    wave_calls = F.filter("calls", lambda _, index: F.col("waves")[index] == wave)
    message = F.struct(
        F.when(wave.eqNullSafe(F.array_min("waves")), F.col("text")).alias("content"),
        "role",
        F.when(wave.isNotNull(), F.transform(wave_calls, canonicalize_call)).alias(
            "tool_calls"
        ),
    )
    return exploded.select(
        "conv_id",
        _make_position(F.coalesce(wave, F.lit(0)), F.lit(0)).alias("place"),
        F.to_json(message).alias("json"),
        F.size(wave_calls).alias("n_calls"),
    )


def _build_linked_entries(
    results: DataFrame, calls: DataFrame, call_index: DataFrame
) -> DataFrame:
    """Resolve results and dependencies in a single hash join, since both reference a call ID."""
    message = F.struct(
        F.col("text").alias("content"), "role", F.col("call_id").alias("tool_call_id")
    )
    dependencies = calls.withColumn("needed", F.explode("needs"))
    dependencies = dependencies.select(
        _call_join_key(F.col("needed")).alias("link"), "call_id", "place"
    )
    references = results.select("link", "call_id", "place", "role", "text")
    references = references.unionByName(dependencies, allowMissingColumns=True)

    is_result = F.isnotnull("role")
    is_unmatched = F.isnull("called")
    sort_key = F.col("place.moment")
    error_conditions = {
        "orphan_result": is_result & is_unmatched,
        "duplicate_result": is_result & (sort_key != F.col("answered")),
        "unmet_dependency": ~is_result
        & (is_unmatched | (F.col("called.moment") > sort_key)),
    }
    is_first_matched_result = (
        is_result & ~is_unmatched & (sort_key == F.col("answered"))
    )
    return references.join(call_index.hint("shuffle_hash"), "link", "left").select(
        "link.conv_id",
        F.when(is_first_matched_result, F.col("called"))
        .otherwise(F.col("place"))
        .alias("place"),
        F.when(is_result, F.to_json(message)).alias("json"),
        _collect_errors(error_conditions).alias("problems"),
    )


def _validate_tool_calls(
    calls: DataFrame, call_index: DataFrame, tools: DataFrame
) -> DataFrame:
    """Return one row per validation error. Only reused or unanswered call IDs need a lookup."""
    schemas = materialize_lookup_table(
        tools.groupBy("name").agg(F.max("parameters").alias("schema")), "tools"
    )
    invalid_links = call_index.filter(
        "called IS NOT NULL AND (is_reused OR answered IS NULL)"
    )
    joined = calls.join(
        materialize_lookup_table(invalid_links, "faulty-links"), "link", "left"
    )
    parsed = joined.join(schemas, "name", "left").withColumns(
        {name: F.try_parse_json(name) for name in ("arguments", "schema")}
    )
    error_conditions = {
        "duplicate_call_id": F.col("place") != F.col("called"),
        "missing_result": F.isnull("call_id")
        | (F.isnotnull("called") & F.isnull("answered")),
        "unknown_tool": F.isnull("schema"),
        "malformed_arguments": F.isnull("arguments"),
        "dependency_cycle": F.col("place.wave") == _UNREACHABLE_WAVE,
    }
    violations = F.transform(
        find_schema_violations(F.col("arguments"), F.col("schema")),
        lambda violation: F.concat(F.lit("invalid_arguments "), violation),
    )
    errors = parsed.select(
        "conv_id",
        "place",
        F.explode(_collect_errors(error_conditions, violations)).alias("note"),
    )
    return errors.select("conv_id", "place", F.array("note").alias("problems"))


def _group_by_record(
    entries: DataFrame, messages: DataFrame, max_turns: int, max_messages: int
):
    """Group entries by output record. Pieces are tiebreaker hash ranges, so order is preserved."""

    def make_chunk_key(turn: Column, turns_per_chunk: int) -> Column:
        return F.struct(
            "conv_id", (turn - F.pmod(turn, turns_per_chunk)).alias("first_turn")
        )

    chunk_sizes = messages.select(
        make_chunk_key(F.col("turn"), max_turns).alias("stretch")
    ).groupBy("stretch")
    chunk_sizes = chunk_sizes.agg(F.ceil(F.count("*") / max_messages).alias("pieces"))
    oversized_chunks = materialize_lookup_table(
        chunk_sizes.filter("pieces > 1"), "crowded-turns"
    )

    turn = F.col("place.moment.turn")
    num_pieces = F.coalesce("pieces", F.lit(1))
    chunked = entries.withColumn("stretch", make_chunk_key(turn, max_turns)).join(
        oversized_chunks, "stretch", "left"
    )
    return chunked.groupBy(
        F.when(num_pieces > 1, make_chunk_key(turn, 1))
        .otherwise(F.col("stretch"))
        .alias("stretch"),
        F.floor(F.col("place.moment.tie") * num_pieces).alias("piece"),
    )
