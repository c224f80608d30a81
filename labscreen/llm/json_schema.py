"""JSON Schema validation using only built-in functions, with the value and schema as columns.

Supports the keywords used in tool definitions, nested to any depth: type, enum, const, required,
properties, additionalProperties, items, uniqueItems, the bounds on numbers, lengths and items,
allOf, anyOf, oneOf, not, and local $ref. Any other validation keyword, such as pattern, is reported
as unchecked rather than silently ignored.

The value is traversed breadth-first, pairing each nested value with the subschemas that apply to
it. anyOf, oneOf and not are combinators ("choices"): a violation inside one of their branches
("options") only counts against that branch. Combinators are evaluated after the traversal,
innermost first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    create_map,
    flatten,
    format_string,
    get,
    isnull,
    lit,
    map_contains_key,
    map_entries,
    map_keys,
    regexp_count,
    regexp_extract_all,
    replace,
    rint,
    sequence,
    size,
    split,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from labscreen.llm.frames import let, make_struct

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_BRANCH_DDL = "struct<choice: long, number: int>"
_VIOLATION_DDL = f"struct<rule: string, option: {_BRANCH_DDL}>"
_COMBINATOR_DDL = f"struct<id: long, options: {_ARRAY}, fewest: int, most: int, fault: {_VIOLATION_DDL}>"
# JSON type by the first character of the serialised value. Any other character starts a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# Minimum and maximum number of matching branches for each combinator.
_COMBINATOR_BOUNDS = {"anyOf": (1, None), "oneOf": (1, 1), "not": (0, 0)}
_UNSUPPORTED_KEYWORDS = (
    "pattern multipleOf prefixItems contains unevaluatedItems patternProperties propertyNames "
    "minProperties maxProperties unevaluatedProperties dependencies dependentRequired "
    "dependentSchemas if $dynamicRef"
).split()


def parse_json_strict(text: Column) -> Column:
    """Parse text as a variant; null unless it is exactly one JSON value with no duplicate keys."""
    # The parser ignores trailing content, so append a sentinel and check that it is parsed next.
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    return let(
        try_variant_get(wrapped, "$", _ARRAY),
        lambda parsed: when(to_json(get(parsed, 1)) == sentinel, get(parsed, 0)),
    )


def parse_schema(text: Column) -> Column:
    """Parse a schema for ``find_violations``. Its ``root`` is null if the text is not JSON."""
    n_objects = regexp_count(text, lit(r"\{"))
    return make_struct(
        root=try_parse_json(text), n_objects=n_objects, refers=text.contains("$ref")
    )


def find_violations(value: Column, schema: Column) -> Column:
    """Validate a variant against a parsed schema and return an array of 'path: keyword' errors."""
    # Each level descends one step into the schema. A $ref can only recur after a step into the value.
    max_depth = regexp_count(to_json(value), lit(r"[\[{]"))
    n_passes = when(schema["refers"], 2 * (max_depth + 1)).otherwise(1)
    levels = sequence(lit(0), schema["n_objects"] * n_passes)

    def process_level(state: Column, _: Column) -> Column:
        def visit(nodes: Column) -> Column:
            return make_struct(
                nodes=flatten(
                    transform(nodes, lambda node: _expand_node(node, schema["root"]))
                ),
                faults=concat(
                    state["faults"], flatten(transform(nodes, _validate_node))
                ),
                choices=concat(
                    flatten(transform(nodes, _get_combinators)), state["choices"]
                ),
            )

        return let(transform(state["nodes"], _with_keywords), visit)

    def finalise(state: Column) -> Column:
        violations = aggregate(state["choices"], state["faults"], _evaluate_combinator)
        return array_distinct(
            F.filter(violations, lambda violation: violation["option"].isNull())["rule"]
        )

    no_branch = lit(None).cast(_BRANCH_DDL)
    no_refs = _empty_array("string")
    root = make_struct(
        path=lit("$"),
        value=value,
        schema=schema["root"],
        option=no_branch,
        refs=no_refs,
    )
    initial_state = make_struct(
        nodes=array(root),
        faults=_empty_array(_VIOLATION_DDL),
        choices=_empty_array(_COMBINATOR_DDL),
    )
    return aggregate(levels, initial_state, process_level, finalise)


def _empty_array(spark_type: str) -> Column:
    return array().cast(f"array<{spark_type}>")


def _with_keywords(node: Column) -> Column:
    return node.withField("keywords", try_variant_get(node["schema"], "$", _OBJECT))


def _expand_node(node: Column, root: Column) -> Column:
    """Return the next nodes to visit: the same value with each subschema, and its children."""

    def with_schema(schema: Column) -> Column:
        return node.dropFields("keywords").withField("schema", schema)

    def expand_branches(choice: Column) -> Column:
        def make_branch(schema: Column, index: Column) -> Column:
            return with_schema(schema).withField(
                "option", make_struct(choice=choice["id"], number=index)
            )

        return transform(choice["options"], make_branch)

    ref = _get_keyword(node, "$ref", "string")
    ref_node = with_schema(_resolve_ref(ref, root)).withField(
        "refs", array_append(node["refs"], ref)
    )
    groups = (
        when(~array_contains(node["refs"], ref), array(ref_node)),
        transform(_get_keyword(node, "allOf", _ARRAY), with_schema),
        flatten(transform(_get_combinators(node), expand_branches)),
        _child_nodes(node),
    )
    return flatten(array_compact(array(*groups)))


def _child_nodes(node: Column) -> Column:
    """Return a node for each object property or array element that has a subschema."""

    def make_child(path: Column, value: Column, schema: Column) -> Column:
        no_refs = F.slice(node["refs"], 1, 0)
        return make_struct(
            path=path, value=value, schema=schema, option=node["option"], refs=no_refs
        )

    def make_property_node(entry: Column) -> Column:
        property_schema = try_element_at(
            _get_keyword(node, "properties", _OBJECT), entry["key"]
        )
        schema = coalesce(
            property_schema, _get_keyword(node, "additionalProperties", "variant")
        )
        return make_child(
            concat_ws(".", node["path"], entry["key"]), entry["value"], schema
        )

    def make_element_node(value: Column, index: Column) -> Column:
        path = concat(node["path"], lit("["), index, lit("]"))
        return make_child(path, value, _get_keyword(node, "items", "variant"))

    properties = transform(
        map_entries(try_variant_get(node["value"], "$", _OBJECT)), make_property_node
    )
    elements = transform(try_variant_get(node["value"], "$", _ARRAY), make_element_node)
    return F.filter(
        coalesce(properties, elements), lambda child: child["schema"].isNotNull()
    )


def _resolve_ref(ref: Column, root: Column) -> Column:
    """Resolve a JSON Pointer such as '#/$defs/Stop' to its subschema, or null if there is none."""

    def resolve_token(schema: Column, token: Column) -> Column:
        key = replace(replace(token, lit("~1"), lit("/")), lit("~0"), lit("~"))
        member = try_element_at(try_variant_get(schema, "$", _OBJECT), key)
        element = get(try_variant_get(schema, "$", _ARRAY), key.try_cast("int"))
        return coalesce(member, element)

    tokens = regexp_extract_all(ref, lit("/([^/]*)"))
    return when(ref.rlike("^#(/|$)"), aggregate(tokens, root, resolve_token))


def _get_combinators(node: Column) -> Column:
    def make_combinator(name: str, min_matches: int, max_matches: int | None) -> Column:
        keyword_value = _get_keyword(node, name, "variant")
        combinator = make_struct(
            # Branch results depend only on the value and subschemas, so sharing an id is safe.
            id=xxhash64(to_json(node["value"]), to_json(keyword_value)),
            options=coalesce(_get_keyword(node, name, _ARRAY), array(keyword_value)),
            fewest=lit(min_matches),
            most=lit(max_matches).cast("int"),
            fault=_make_violation(node, lit(f": {name}")),
        )
        return when(keyword_value.isNotNull(), combinator)

    return array_compact(
        array(
            *(
                make_combinator(name, *bounds)
                for name, bounds in _COMBINATOR_BOUNDS.items()
            )
        )
    )


def _evaluate_combinator(faults: Column, choice: Column) -> Column:
    """Append the combinator's violation if too few or too many of its branches are valid."""
    failed_branches = F.filter(
        faults["option"], lambda branch: branch["choice"] == choice["id"]
    )
    n_matches = size(choice["options"]) - size(
        array_distinct(failed_branches["number"])
    )
    is_violated = let(
        n_matches, lambda n: (n < choice["fewest"]) | (n > choice["most"])
    )
    return when(is_violated, concat(faults, array(choice["fault"]))).otherwise(faults)


def _validate_node(node: Column) -> Column:
    """Return a node's violations. Unchecked keywords are reported outside any combinator branch."""
    has_unresolved_ref = isnull(node["schema"]) & (size(node["refs"]) > 0)
    unsupported = F.filter(
        map_keys(node["keywords"]), lambda name: name.isin(_UNSUPPORTED_KEYWORDS)
    )
    unscoped_node = make_struct(path=node["path"], option=lit(None).cast(_BRANCH_DDL))
    unchecked = transform(
        when(has_unresolved_ref, lit(["$ref"])).otherwise(unsupported),
        lambda name: _make_violation(
            unscoped_node, format_string(": %s unchecked", name)
        ),
    )
    failed_keywords = let(
        _json_type(node["value"]),
        lambda json_type: _find_failed_keywords(node, json_type),
    )
    violations = transform(
        failed_keywords, lambda suffix: _make_violation(node, suffix)
    )
    return concat(violations, coalesce(unchecked, array()))


def _find_failed_keywords(node: Column, json_type: Column) -> Column:
    def cast_if_type(expected_type: str, spark_type: str) -> Column:
        return when(
            json_type == expected_type, try_variant_get(node["value"], "$", spark_type)
        )

    def to_json_strings(values: Column) -> Column:
        return transform(values, lambda value: to_json(value))

    number = cast_if_type("number", "double")
    items = cast_if_type("array", _ARRAY)
    length = F.length(cast_if_type("string", "string"))
    n_items = array_size(items)
    n_distinct = array_size(array_distinct(to_json_strings(items)))
    actual_types = array_compact(
        array(json_type, when(number == rint(number), "integer"))
    )
    single_type = split(_get_keyword(node, "type", "string"), ",")
    allowed_types = coalesce(_get_keyword(node, "type", "array<string>"), single_type)
    value_json = to_json(node["value"])
    const_json = coalesce(to_json(_get_keyword(node, "const", "variant")), lit("null"))
    failure_conditions = {
        "not allowed": node["keywords"].isNull() & (to_json(node["schema"]) == "false"),
        "type": ~arrays_overlap(allowed_types, actual_types),
        "enum": ~array_contains(
            to_json_strings(_get_keyword(node, "enum", _ARRAY)), value_json
        ),
        "const": map_contains_key(node["keywords"], "const")
        & (const_json != value_json),
        "minimum": _get_keyword(node, "minimum", "double") > number,
        "maximum": _get_keyword(node, "maximum", "double") < number,
        "exclusiveMinimum": _get_keyword(node, "exclusiveMinimum", "double") >= number,
        "exclusiveMaximum": _get_keyword(node, "exclusiveMaximum", "double") <= number,
        "minLength": _get_keyword(node, "minLength", "long") > length,
        "maxLength": _get_keyword(node, "maxLength", "long") < length,
        "minItems": _get_keyword(node, "minItems", "long") > n_items,
        "maxItems": _get_keyword(node, "maxItems", "long") < n_items,
        "uniqueItems": when(
            _get_keyword(node, "uniqueItems", "boolean"), n_distinct < n_items
        ),
    }
    failed_keywords = array_compact(
        array(
            *(
                when(failure_conditions[name], f": {name}")
                for name in failure_conditions
            )
        )
    )
    required = _get_keyword(node, "required", "array<string>")
    missing_keys = array_except(required, map_keys(cast_if_type("object", _OBJECT)))
    required_failures = transform(
        missing_keys, lambda name: format_string(".%s: required", name)
    )
    return concat(failed_keywords, coalesce(required_failures, array()))


def _make_violation(node: Column, suffix: Column) -> Column:
    return make_struct(rule=concat(node["path"], suffix), option=node["option"])


def _json_type(value: Column) -> Column:
    type_by_first_char = create_map(
        *(lit(item) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for item in pair)
    )
    first_char = substring(to_json(value), 1, 1)
    return coalesce(try_element_at(type_by_first_char, first_char), lit("number"))


def _get_keyword(node: Column, name: str, spark_type: str) -> Column:
    return try_variant_get(try_element_at(node["keywords"], lit(name)), "$", spark_type)
