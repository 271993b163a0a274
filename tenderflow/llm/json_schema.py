"""Validate JSON values against JSON schemas using column expressions over variants.

Supports the keywords used in tool definitions, whether handwritten or generated from classes:

* any value: ``type``, ``enum``, ``const``, and the schemas ``true`` and ``false``;
* numbers: ``minimum``, ``maximum``, their exclusive forms, and ``multipleOf``;
* strings: ``minLength``, ``maxLength``, ``pattern``, and each ``format`` in ``json_strings``;
* arrays: ``items``, ``prefixItems``, ``minItems``, ``maxItems``, ``uniqueItems``, and
  ``contains`` with ``minContains`` and ``maxContains``;
* objects: ``properties``, ``patternProperties``, ``additionalProperties``, ``propertyNames``,
  ``required``, ``dependentRequired``, ``minProperties`` and ``maxProperties``;
* composition: ``allOf``, ``anyOf``, ``oneOf``, ``not``, ``if`` with ``then`` and ``else``, and
  ``$ref`` within the same schema.

These apply at any depth; other keywords are ignored. The value and schema are traversed together,
breadth first. A violation inside a combinator's alternative is scoped to that alternative, and
combinators are resolved after the traversal, innermost first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderflow.llm.json_strings import has_format, safe_regex_search

_OBJECT_TYPE = "map<string, variant>"
_ARRAY_TYPE = "array<variant>"
_DECIMAL_TYPE = "decimal(38, 18)"

# A scope identifies one alternative of a combinator. ``choice`` is empty outside any combinator.
_VIOLATION_TYPE = (
    "struct<scope: struct<choice: string, alternative: int>, note: string>"
)
_COMBINATOR_TYPE = f"struct<id: string, alternatives: int, fewest: int, most: int, fault: {_VIOLATION_TYPE}>"
_UNBOUNDED = 2**31 - 1
# Minimum and maximum number of alternatives that must match for each combinator.
_COMBINATOR_MATCH_BOUNDS = {
    "anyOf": (1, _UNBOUNDED),
    "oneOf": (1, 1),
    "not": (0, 0),
    "if": (1, 1),
}


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Return one message per violation, e.g. ``$.limit: type``. A null value or schema has none.

    A reference that is unresolvable, or circular on the same value, is a ``$ref`` violation.
    A pattern that cannot be evaluated matches nothing, so a value never passes unvalidated.
    """

    def traverse_level(state: Column, level: Column) -> Column:
        def flat_map_frontier(func) -> Column:
            def apply_with_id(node: Column, index: Column) -> Column:
                return func(node, F.concat_ws(".", level, index))

            return F.flatten(F.transform(state["open"], apply_with_id))

        def expand_node(node: Column, name: Column) -> Column:
            return F.concat(
                _expand_children(node, name), _expand_subschemas(node, name, schema)
            )

        violations = flat_map_frontier(
            lambda node, _: _find_node_violations(node, schema)
        )
        next_state = F.struct(
            _filter_checkable_nodes(flat_map_frontier(expand_node)).alias("open"),
            F.concat(state["faults"], violations).alias("faults"),
            F.concat(flat_map_frontier(_build_combinators), state["choices"]).alias(
                "choices"
            ),
        )
        return F.when(F.size(state["open"]) > 0, next_state).otherwise(state)

    root_node = _make_node(F.lit("$"), value, schema, _make_scope(F.lit(""), F.lit(0)))
    initial_state = F.struct(
        _filter_checkable_nodes(F.array(root_node)).alias("open"),
        F.array().cast(f"array<{_VIOLATION_TYPE}>").alias("faults"),
        F.array().cast(f"array<{_COMBINATOR_TYPE}>").alias("choices"),
    )
    return F.aggregate(
        F.sequence(F.lit(0), _max_traversal_depth(value, schema)),
        initial_state,
        traverse_level,
        _resolve_combinators,
    )


def _max_traversal_depth(value: Column, schema: Column) -> Column:
    """Return an upper bound on the traversal depth.

    Each schema object and conditional is visited once, and again per reference and nested value.
    """

    def count_matches(json: Column, pattern: str) -> Column:
        return F.coalesce(F.regexp_count(F.to_json(json), F.lit(pattern)), F.lit(0))

    n_objects = count_matches(schema, r'\{|"if"')
    # Spark does not parse JSON nested deeper than this.
    max_nesting = F.least(count_matches(value, r"[\[{]"), F.lit(1_000))
    return F.when(
        count_matches(schema, r'"\$ref"') > 0, 2 * n_objects * (max_nesting + 1)
    ).otherwise(n_objects)


def _resolve_combinators(walked: Column) -> Column:
    def resolve(violations: Column, combinator: Column) -> Column:
        failed_scopes = F.filter(
            violations["scope"], lambda scope: scope["choice"] == combinator["id"]
        )
        n_matches = combinator["alternatives"] - F.size(F.array_distinct(failed_scopes))
        is_satisfied = n_matches.between(combinator["fewest"], combinator["most"])
        return F.when(is_satisfied, violations).otherwise(
            F.concat(violations, F.array(combinator["fault"]))
        )

    violations = F.aggregate(walked["choices"], walked["faults"], resolve)
    return F.array_distinct(
        F.filter(violations, lambda violation: violation["scope"]["choice"] == "")[
            "note"
        ]
    )


def _make_scope(combinator_id: Column, alternative: Column) -> Column:
    return F.struct(combinator_id.alias("choice"), alternative.alias("alternative"))


def _make_node(
    path: Column, value: Column, schema: Column, scope: Column, refs=None
) -> Column:
    """Pair a value with its schema. ``refs`` are the references already followed for this value."""
    refs = F.array().cast("array<string>") if refs is None else refs
    fields = {
        "path": path,
        "value": value,
        "schema": schema,
        "scope": scope,
        "refs": refs,
    }
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def _filter_checkable_nodes(nodes: Column) -> Column:
    """Keep nodes with a non-null value and schema, and add the value's JSON type as ``kind``."""

    def add_kind(node: Column) -> Column:
        kinds = {
            "{": "object",
            "[": "array",
            '"': "string",
            "t": "boolean",
            "f": "boolean",
        }
        kind_by_first_char = F.map_from_arrays(
            F.lit([*kinds, "n"]), F.lit([*kinds.values(), "null"])
        )
        kind = F.try_element_at(
            kind_by_first_char, F.substring(F.to_json(node["value"]), 1, 1)
        )
        return node.withField("kind", F.coalesce(kind, F.lit("number")))

    checkable_nodes = F.filter(
        nodes, lambda node: node["value"].isNotNull() & node["schema"].isNotNull()
    )
    return F.transform(checkable_nodes, add_kind)


def _get_keyword(node: Column, name: str, data_type: str) -> Column:
    return F.try_variant_get(node["schema"], f"$['{name}']", data_type)


def _get_value_if_kind(node: Column, kind: str, data_type: str) -> Column:
    return F.when(
        node["kind"] == kind, F.try_variant_get(node["value"], "$", data_type)
    )


def _is_false_schema(schema: Column) -> Column:
    return F.try_variant_get(schema, "$", "boolean").eqNullSafe(False)


def _joined(*arrays: Column) -> Column:
    return F.concat(*(F.coalesce(array, F.array()) for array in arrays))


def _get_property_schemas(node: Column, key: Column) -> Column:
    """Return the schemas for ``key`` from the node's ``properties`` and ``patternProperties``."""
    named_schema = F.try_element_at(_get_keyword(node, "properties", _OBJECT_TYPE), key)
    pattern_schemas = _get_keyword(node, "patternProperties", _OBJECT_TYPE)
    matching_schemas = F.map_filter(
        pattern_schemas, lambda pattern, _: safe_regex_search(key, pattern)
    )
    schemas = _joined(F.array(named_schema), F.map_values(matching_schemas))
    return F.filter(schemas, lambda schema: schema.isNotNull())


def _expand_children(node: Column, name: Column) -> Column:
    """Return one node per object property or array element and each schema that applies to it."""

    def make_property_nodes(entry: Column) -> Column:
        key = entry["key"]
        additional_schema = _get_keyword(node, "additionalProperties", "variant")
        path = F.concat(node["path"], F.lit("."), key)
        # The null placeholder is at index 0 only for undeclared properties, so only those fall
        # back to ``additionalProperties``.
        schemas = F.transform(
            F.concat(_get_property_schemas(node, key), F.array(F.lit(None))),
            lambda schema, index: F.coalesce(
                schema,
                F.when(
                    (index == 0) & ~_is_false_schema(additional_schema),
                    additional_schema,
                ),
            ),
        )
        return F.transform(
            schemas,
            lambda schema: _make_node(path, entry["value"], schema, node["scope"]),
        )

    def make_property_name_node(key: Column) -> Column:
        path = F.concat(node["path"], F.lit("."), key, F.lit(" (name)"))
        return _make_node(path, key.cast("variant"), names_schema, node["scope"])

    def make_element_node(value: Column, index: Column) -> Column:
        prefix_schema = F.get(_get_keyword(node, "prefixItems", _ARRAY_TYPE), index)
        schema = F.coalesce(prefix_schema, _get_keyword(node, "items", "variant"))
        path = F.concat(node["path"], F.lit("["), index, F.lit("]"))
        return _make_node(path, value, schema, node["scope"])

    def make_contains_node(value: Column, index: Column) -> Column:
        return _make_node(
            node["path"],
            value,
            contains_schema,
            _make_scope(F.concat(name, F.lit("contains")), index),
        )

    properties = _get_value_if_kind(node, "object", _OBJECT_TYPE)
    elements = _get_value_if_kind(node, "array", _ARRAY_TYPE)
    names_schema, contains_schema = (
        _get_keyword(node, keyword, "variant")
        for keyword in ("propertyNames", "contains")
    )
    return _joined(
        F.flatten(F.transform(F.map_entries(properties), make_property_nodes)),
        F.when(
            names_schema.isNotNull(),
            F.transform(F.map_keys(properties), make_property_name_node),
        ),
        F.transform(elements, make_element_node),
        F.when(contains_schema.isNotNull(), F.transform(elements, make_contains_node)),
    )


def _expand_subschemas(node: Column, name: Column, root_schema: Column) -> Column:
    """Return a node for the same value under each ``$ref``, ``allOf`` or combinator subschema."""

    def with_schema(
        schema: Column, scope: Column = node["scope"], refs: Column = node["refs"]
    ) -> Column:
        return _make_node(node["path"], node["value"], schema, scope, refs)

    def expand_alternatives(keyword: str) -> Column:
        combinator_id = F.concat(name, F.lit(keyword))
        alternatives = _get_alternatives(node, keyword)
        return F.transform(
            alternatives,
            lambda schema, index: with_schema(
                schema, _make_scope(combinator_id, index)
            ),
        )

    ref = _get_keyword(node, "$ref", "string")
    ref_node = with_schema(
        _resolve_ref(node, root_schema), refs=F.concat(node["refs"], F.array(ref))
    )
    return _joined(
        F.when(ref.isNotNull(), F.array(ref_node)),
        F.transform(
            _get_keyword(node, "allOf", _ARRAY_TYPE), lambda schema: with_schema(schema)
        ),
        *map(expand_alternatives, _COMBINATOR_MATCH_BOUNDS),
    )


def _resolve_ref(node: Column, root_schema: Column) -> Column:
    """Return the schema the node's ``$ref`` points to, or null if unresolvable or circular."""

    def resolve_token(schema: Column, token: Column) -> Column:
        key = F.replace(
            F.replace(token, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        return F.coalesce(
            F.try_element_at(F.try_variant_get(schema, "$", _OBJECT_TYPE), key),
            F.get(F.try_variant_get(schema, "$", _ARRAY_TYPE), token.try_cast("int")),
        )

    ref = _get_keyword(node, "$ref", "string")
    tokens = F.regexp_extract_all(ref, F.lit("/([^/]*)"), 1)
    is_unvisited_local_ref = ref.rlike("^#(/|$)") & ~F.array_contains(node["refs"], ref)
    return F.when(
        is_unvisited_local_ref, F.aggregate(tokens, root_schema, resolve_token)
    )


def _get_alternatives(node: Column, keyword: str) -> Column:
    if keyword in ("anyOf", "oneOf"):
        return _get_keyword(node, keyword, _ARRAY_TYPE)
    schema = _get_keyword(node, keyword, "variant")
    return F.when(
        schema.isNotNull(),
        F.array(schema) if keyword == "not" else _get_conditional_branches(node),
    )


def _get_conditional_branches(node: Column) -> Column:
    """Rewrite a conditional as two alternatives: ``if`` and ``then``, or not ``if`` and ``else``."""
    clauses = [
        F.coalesce(F.to_json(_get_keyword(node, keyword, "variant")), F.lit("true"))
        for keyword in ("if", "then", "else")
    ]
    templates = ('{"allOf": [%1$s, %2$s]}', '{"not": %1$s, "allOf": [%3$s]}')
    return F.array(
        *(
            F.try_parse_json(F.format_string(template, *clauses))
            for template in templates
        )
    )


def _build_combinators(node: Column, name: Column) -> Column:
    """Build the node's combinators, treating array elements as the alternatives of ``contains``."""

    def make_combinator(
        keyword: str, alternatives: Column, min_matches: Column, max_matches: Column
    ) -> Column:
        combinator = F.struct(
            F.concat(name, F.lit(keyword)).alias("id"),
            F.array_size(alternatives).alias("alternatives"),
            min_matches.alias("fewest"),
            max_matches.alias("most"),
            _make_violation(node, F.lit(f": {keyword}")).alias("fault"),
        )
        return F.when(_get_keyword(node, keyword, "variant").isNotNull(), combinator)

    schema_combinators = (
        make_combinator(
            keyword,
            _get_alternatives(node, keyword),
            F.lit(min_matches),
            F.lit(max_matches),
        )
        for keyword, (min_matches, max_matches) in _COMBINATOR_MATCH_BOUNDS.items()
    )
    contains_combinator = make_combinator(
        "contains",
        _get_value_if_kind(node, "array", _ARRAY_TYPE),
        F.coalesce(_get_keyword(node, "minContains", "int"), F.lit(1)),
        F.coalesce(_get_keyword(node, "maxContains", "int"), F.lit(_UNBOUNDED)),
    )
    return F.filter(
        F.array(*schema_combinators, contains_combinator),
        lambda x: x["alternatives"].isNotNull(),
    )


def _make_violation(node: Column, message: Column) -> Column:
    return F.struct(
        node["scope"].alias("scope"), F.concat(node["path"], message).alias("note")
    )


def _find_node_violations(node: Column, root_schema: Column) -> Column:
    def format_property_messages(names: Column, keyword: str) -> Column:
        return F.transform(
            names, lambda name: F.concat(F.lit("."), name, F.lit(f": {keyword}"))
        )

    present_keys = F.map_keys(_get_value_if_kind(node, "object", _OBJECT_TYPE))
    undeclared_keys = F.filter(
        present_keys, lambda key: F.size(_get_property_schemas(node, key)) == 0
    )
    dependencies = _get_keyword(node, "dependentRequired", "map<string, array<string>>")
    dependent_keys = F.map_values(
        F.map_filter(dependencies, lambda key, _: F.array_contains(present_keys, key))
    )
    forbids_additional = _is_false_schema(
        _get_keyword(node, "additionalProperties", "variant")
    )
    messages = _joined(
        F.array(
            *(
                F.when(is_violated, f": {keyword}")
                for keyword, is_violated in _build_keyword_checks(
                    node, root_schema
                ).items()
            )
        ),
        format_property_messages(
            F.array_except(
                _get_keyword(node, "required", "array<string>"), present_keys
            ),
            "required",
        ),
        format_property_messages(
            F.array_except(F.flatten(dependent_keys), present_keys), "dependentRequired"
        ),
        format_property_messages(
            F.when(forbids_additional, undeclared_keys), "additionalProperties"
        ),
    )
    non_null_messages = F.filter(messages, lambda message: message.isNotNull())
    return F.transform(
        non_null_messages, lambda message: _make_violation(node, message)
    )


def _build_keyword_checks(node: Column, root_schema: Column) -> dict[str, Column]:
    """Map each keyword to a condition that is true when the node violates it.

    A condition is null, and so passes, if its keyword is absent or applies to another JSON type.
    """

    def to_json_strings(values: Column) -> Column:
        return F.transform(values, lambda value: F.to_json(value))

    def get_bound(name: str, data_type: str = "double") -> Column:
        # Cast via string so that ``true`` is not coerced to 1.
        return _get_keyword(node, name, "string").try_cast(data_type)

    number = _get_value_if_kind(node, "number", "double")
    json = F.to_json(node["value"])
    decimal_value = _get_value_if_kind(node, "number", _DECIMAL_TYPE)
    divisor = get_bound("multipleOf", _DECIMAL_TYPE)
    text = _get_value_if_kind(node, "string", "string")
    pattern = _get_keyword(node, "pattern", "string")
    length = F.length(text)
    has_pattern = pattern.isNotNull() & text.isNotNull()
    n_properties = F.array_size(
        F.map_keys(_get_value_if_kind(node, "object", _OBJECT_TYPE))
    )
    elements = _get_value_if_kind(node, "array", _ARRAY_TYPE)
    n_elements = F.array_size(elements)
    has_duplicates = (
        F.array_size(F.array_distinct(to_json_strings(elements))) < n_elements
    )
    allowed_types = F.regexp_extract_all(
        _get_keyword(node, "type", "string"), F.lit("[a-z]+"), 0
    )
    actual_types = F.array(
        node["kind"], F.when(number % 1 == 0, "integer").otherwise(node["kind"])
    )
    return {
        "false": _is_false_schema(node["schema"]),
        "$ref": _get_keyword(node, "$ref", "string").isNotNull()
        & _resolve_ref(node, root_schema).isNull(),
        "type": ~F.arrays_overlap(allowed_types, actual_types),
        "enum": ~F.array_contains(
            to_json_strings(_get_keyword(node, "enum", _ARRAY_TYPE)), json
        ),
        "const": F.to_json(_get_keyword(node, "const", "variant")) != json,
        "minimum": number < get_bound("minimum"),
        "maximum": number > get_bound("maximum"),
        "exclusiveMinimum": number <= get_bound("exclusiveMinimum"),
        "exclusiveMaximum": number >= get_bound("exclusiveMaximum"),
        "multipleOf": F.when(divisor > 0, decimal_value % divisor != 0),
        "minLength": length < get_bound("minLength"),
        "maxLength": length > get_bound("maxLength"),
        "pattern": has_pattern & ~safe_regex_search(text, pattern).eqNullSafe(True),
        "format": ~has_format(text, _get_keyword(node, "format", "string")),
        "minProperties": get_bound("minProperties") > n_properties,
        "maxProperties": get_bound("maxProperties") < n_properties,
        "minItems": n_elements < get_bound("minItems"),
        "maxItems": n_elements > get_bound("maxItems"),
        "uniqueItems": F.when(
            _get_keyword(node, "uniqueItems", "boolean"), has_duplicates
        ),
    }
