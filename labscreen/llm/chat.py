"""Link, order and validate tool-calling conversations, and serialise them as canonical JSON.

Logs record a result when it arrives, which may be turns after its call, and list parallel calls in
any order. For training, each call must follow the results it depends on and be followed by its own.
A call references another's result with ``${its_id}`` or ``${its_id.field}`` in its arguments.

Results and references are hash-joined to calls on conversation and call id. The order is
topological: turns keep their order, calls within a turn are sorted by Kahn's algorithm, and each
result is placed after its call. A reference to a later turn would form a cycle with the turn order
and is reported. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    explode,
    flatten,
    floor,
    isnull,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from labscreen.llm.frames import let, make_struct, text_or_empty
from labscreen.llm.json_schema import parse_schema, parse_json_strict, find_violations
from labscreen.operators.groups import n_rows
from labscreen.operators.sizes import fits_broadcast
from labscreen.sources.scratch import (
    IntermediateTable,
    materialize,
    materialize_with_count,
)

TURNS_PER_RECORD = 1000
MAX_MESSAGES = 20_000

_REFERENCE_PATTERN = r"\$\{([^.{}]+)[^{}]*\}"
_CALL_KEY = ["conv_id", "call_id"]
_PART_KEY = ["conv_id", "part"]


def format_conversations(
    messages: DataFrame,
    tools: DataFrame,
    turns_per_record: int = TURNS_PER_RECORD,
    max_messages: int = MAX_MESSAGES,
) -> DataFrame:
    """Return rows of ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``problems`` and ``json``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``, and optionally ``tool_calls``, an
    array of (id, name, arguments), and ``tool_call_id`` for the 'tool' role. ``tools`` has each
    tool's ``name`` and the JSON Schema of its ``parameters``; for duplicate names, the minimum
    ``parameters`` value is used.

    The JSON is a compact array of messages with sorted keys. Invalid data is never dropped:
    ``problems`` lists each validation error, and is empty for a record suitable for training. To
    bound task memory, each range of ``turns_per_record`` turns forms a separate ``part``. If
    malformed turns or ids still put over ``max_messages`` distinct messages in one part, it is
    split into several rows of about that size, each flagged with 'too many messages'.

    Null text is treated as empty. Identical rows are deduplicated, and distinct rows with the same
    turn are ordered deterministically. A message with no conversation or turn becomes its own
    record, as does each result of its calls.
    """
    normalised = _normalise_messages(messages)
    calls = materialize(_validate_calls(_order_calls(normalised), tools))
    results = normalised.filter(_is_tool_result())
    links = _link_calls_to_results(calls, results)
    entries = (
        _build_message_entries(normalised.filter(~_is_tool_result()))
        .union(_build_result_entries(results, links))
        .union(_build_call_entries(calls, links))
        .union(_validate_references(calls, links))
        .withColumn("part", _part_number("place", turns_per_record))
        .join(
            _find_oversized_parts(normalised, links, turns_per_record, max_messages),
            _PART_KEY,
            "left",
        )
    )
    has_null_key = isnull("conv_id") | isnull("part")
    message_hash = coalesce("follows.message", "place.message")
    bucket = (
        when(has_null_key, message_hash)
        .otherwise(pmod(message_hash, "n_pieces"))
        .alias("piece")
    )
    entry = struct("place", "follows", "json", "problems")
    sorted_entries = sort_array(collect_set(entry)).alias("entries")
    records = entries.groupBy(*_PART_KEY, bucket).agg(sorted_entries)

    json_messages = array_compact("entries.json")
    is_oversized = ~has_null_key & col("piece").isNotNull()
    record_problems = _format_problems(
        {"no conversation or turn": has_null_key, "too many messages": is_oversized}
    )
    return records.select(
        *_PART_KEY,
        size(json_messages).alias("n_messages"),
        size(F.filter("entries", _is_tool_call)).alias("n_calls"),
        array_distinct(concat(record_problems, flatten("entries.problems"))).alias(
            "problems"
        ),
        concat(lit("["), array_join(json_messages, ","), lit("]")).alias("json"),
    )


def _normalise_messages(messages: DataFrame) -> DataFrame:
    """Cast messages to a common schema, fill in optional columns and add the ``place`` sort key."""

    def column_or_null(name: str, data_type: str) -> Column:
        return col(name) if name in messages.columns else lit(None).cast(data_type)

    def normalise_call(call: Column) -> Column:
        return make_struct(
            **{name: call[name].cast("string") for name in ("id", "name", "arguments")}
        )

    calls = column_or_null(
        "tool_calls", "array<struct<id: string, name: string, arguments: string>>"
    )
    normalised = messages.select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        col("role").cast("string").alias("role"),
        text_or_empty().alias("text"),
        transform(array_compact(calls), normalise_call).alias("calls"),
        column_or_null("tool_call_id", "string").cast("string").alias("call_id"),
    )
    message_hash = xxhash64("turn", "role", "text", "calls", "call_id")
    return normalised.withColumn(
        "place", make_struct(turn=col("turn"), message=message_hash, call=lit(-1))
    )


def _order_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call, ranked after the calls it depends on within its turn."""

    def with_references(call: Column) -> Column:
        arguments = coalesce(call["arguments"], lit(""))
        return call.withField(
            "uses", regexp_extract_all(arguments, lit(_REFERENCE_PATTERN))
        )

    def take_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return arrays_overlap(call["uses"], array_compact(state["waiting"]["id"]))

        done = concat(
            state["done"], F.filter(state["waiting"], lambda call: ~is_blocked(call))
        )
        return make_struct(done=done, waiting=F.filter(state["waiting"], is_blocked))

    def append_cyclic_calls(state: Column) -> Column:
        return concat(
            transform(state["done"], lambda call: call.withField("cyclic", lit(False))),
            transform(
                state["waiting"], lambda call: call.withField("cyclic", lit(True))
            ),
        )

    def topological_sort(calls: Column) -> Column:
        initial_state = make_struct(done=F.slice(calls, 1, 0), waiting=calls)
        return aggregate(calls, initial_state, take_ready_calls, append_cyclic_calls)

    sorted_calls = let(transform("calls", with_references), topological_sort)
    return (
        messages.filter(size("calls") > 0)
        .select("conv_id", "place", posexplode(sorted_calls).alias("rank", "call"))
        .select(
            "conv_id",
            col("place").withField("call", col("rank")).alias("place"),
            "call.*",
        )
        .withColumnRenamed("id", "call_id")
    )


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Map each id to its call's sort key (``owner``) and a multiple-results flag (``twice``).

    ``twice`` is null if the call has no result. If several calls share an id, results and
    references resolve to the first. The table is materialized because adaptive query execution
    only splits a skewed key in a join with no aggregate below it.
    """
    first_calls = calls.groupBy(*_CALL_KEY).agg(F.min("place").alias("owner"))
    result_flags = results.groupBy(*_CALL_KEY).agg(
        (F.min("place") != F.max("place")).alias("twice")
    )
    return IntermediateTable(
        first_calls.join(result_flags, _CALL_KEY, "left")
    ).rows.hint("shuffle_hash")


def _find_oversized_parts(
    messages: DataFrame, links: DataFrame, turns_per_record: int, max_messages: int
) -> DataFrame:
    """Return the parts with too many distinct messages and their bucket counts (``n_pieces``)."""
    exceeds_limit = col("n_rows") > max_messages
    large_convs, n_large_convs = materialize_with_count(
        messages.groupBy("conv_id").agg(n_rows()).filter(exceeds_limit)
    )
    oversized_parts = (
        messages.join(large_convs, "conv_id", "semi")
        .withColumn("call_id", when(_is_tool_result(), col("call_id")))
        .groupBy(*_CALL_KEY, _part_number("place", turns_per_record).alias("part"))
        .agg(count_distinct("place.message").alias("n_rows"))
        .join(links, _CALL_KEY, "left")
        .groupBy(
            "conv_id",
            coalesce(_part_number("owner", turns_per_record), "part").alias("part"),
        )
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter(exceeds_limit)
        .select(*_PART_KEY, ceil(col("n_rows") / max_messages).alias("n_pieces"))
    )
    return (
        IntermediateTable(oversized_parts).rows
        if n_large_convs
        else oversized_parts.limit(0)
    )


def _part_number(sort_key_col: str, turns_per_record: int) -> Column:
    return floor(col(sort_key_col)["turn"] / turns_per_record)


def _is_tool_result() -> Column:
    return col("role").eqNullSafe("tool")


def _build_message_entries(messages: DataFrame) -> DataFrame:
    message = make_struct(content=col("text"), role=col("role"))
    return _build_entries(
        messages, _to_json(message), _format_problems({"no role": isnull("role")})
    )


def _build_result_entries(results: DataFrame, links: DataFrame) -> DataFrame:
    linked = results.join(links, _CALL_KEY, "left").withColumns(
        {"follows": col("place"), "place": coalesce("owner", "place")}
    )
    message = make_struct(content=col("text"), id=col("call_id"), role=lit("tool"))
    problems = _format_problems(
        {"result without call": isnull("owner")}, col("call_id")
    )
    return _build_entries(linked, _to_json(message), problems)


def _build_call_entries(calls: DataFrame, links: DataFrame) -> DataFrame:
    checks = {
        "call without result": isnull("twice"),
        "several results": col("twice"),
        "repeated id": col("owner") != col("place"),
    }
    problems = concat(_format_problems(checks, col("call_id")), "problems")
    return _build_entries(calls.join(links, _CALL_KEY, "left"), col("json"), problems)


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Serialise each call to ``json`` and list ``problems`` detectable without other messages."""
    parsed_args = parse_json_strict(coalesce("arguments", lit("{}")))
    calls_with_schema = _join_tool_schemas(calls, tools).withColumn(
        "parsed", parsed_args
    )
    checks = {
        "circular reference": col("cyclic"),
        "unknown tool": isnull("schema"),
        "schema is not JSON": ~isnull("schema") & isnull("schema.root"),
        "arguments are not JSON": isnull("parsed"),
    }
    violations = when(
        col("parsed").isNotNull(), find_violations(col("parsed"), col("schema"))
    )
    violations = transform(
        violations, lambda violation: concat_ws(": ", "call_id", violation)
    )
    problems = concat(
        _format_problems(checks, col("call_id")), coalesce(violations, array())
    )
    message = make_struct(
        arguments=coalesce("parsed", col("arguments").cast("variant")),
        id=col("call_id"),
        name=col("name"),
        role=lit("tool_call"),
    )
    call_json = _to_json(message).alias("json")
    return calls_with_schema.select(
        *_CALL_KEY, "place", "uses", call_json, problems.alias("problems")
    )


def _join_tool_schemas(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Add each call's ``schema``, salting against skew if ``tools`` is too large to broadcast."""
    schema = parse_schema(coalesce(F.min("parameters"), lit("{}"))).alias("schema")
    schemas = tools.groupBy("name").agg(schema)
    if fits_broadcast(tools):
        return calls.join(broadcast(schemas), "name", "left")
    n_salts = int(calls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_calls = calls.withColumn(
        "salt", pmod(F.hash("conv_id", "place"), lit(n_salts))
    )
    salted_schemas = (
        salted_calls.select("name", "salt").distinct().join(schemas, "name")
    )
    return salted_calls.join(salted_schemas, ["name", "salt"], "left")


def _validate_references(calls: DataFrame, links: DataFrame) -> DataFrame:
    references = calls.select(
        "conv_id",
        "place",
        col("call_id").alias("user"),
        explode("uses").alias("call_id"),
    ).join(links, _CALL_KEY, "left")
    is_dangling = isnull("owner")
    is_forward = col("owner").dropFields("call") > col("place").dropFields("call")
    checks = {
        "reference to no call": is_dangling,
        "reference to a later turn": is_forward,
    }
    null_json = lit(None).cast("string")
    return _build_entries(
        references.filter(is_dangling | is_forward),
        null_json,
        _format_problems(checks, col("user")),
    )


def _build_entries(df: DataFrame, json: Column, problems: Column) -> DataFrame:
    """Build entries sortable by ``place``. A result uses its call's, with its own in ``follows``."""
    null_sort_key = lit(None).cast(df.schema["place"].dataType)
    secondary_sort_key = (
        col("follows") if "follows" in df.columns else null_sort_key.alias("follows")
    )
    return df.select(
        "conv_id",
        "place",
        secondary_sort_key,
        json.alias("json"),
        problems.alias("problems"),
    )


def _is_tool_call(entry: Column) -> Column:
    return (
        (entry["place"]["call"] >= 0)
        & entry["follows"].isNull()
        & entry["json"].isNotNull()
    )


def _format_problems(checks: dict[str, Column], *prefixes: Column) -> Column:
    problems = (
        when(checks[name], concat_ws(": ", *prefixes, lit(name))) for name in checks
    )
    return array_compact(array(*problems))


def _to_json(message: Column) -> Column:
    return to_json(message, {"ignoreNullFields": "false"})
