"""Column expressions for JSON canonicalisation and JSON Schema validation."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.rows import evaluate_once

Schema = Mapping[str, Any]

# JSON Schema keywords that are validated, plus annotation keywords that are accepted but ignored.
SUPPORTED_KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "minLength", "maxLength", "pattern"),
    *(
        "items",
        "minItems",
        "maxItems",
        "properties",
        "required",
        "additionalProperties",
    ),
    *("$schema", "title", "description", "default", "examples", "format"),
}

# JSON types keyed by the prefix of the Spark type name. All other types are numbers.
_VARIANT_TO_JSON_TYPE = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
}

# The Spark SQL type used to extract a value of each JSON type.
_JSON_TO_SPARK_TYPE = {
    "object": "map<string, variant>",
    "array": "array<variant>",
    "string": "string",
    "number": "double",
}


def canonicalize_json(text: Column) -> Column:
    """Return compact JSON with sorted keys and normalised escapes and decimals.

    Returns null if the text is invalid JSON or has duplicate keys. Spark's variant type sorts keys
    at every nesting level, so parsing and re-serialising is sufficient.
    """
    return F.to_json(F.try_parse_json(text))


def _unpack_variant(variant: Column) -> Column:
    """Return a struct of the ``variant``, its JSON ``type``, and its value in that type's field."""
    type_map = F.create_map(
        *(F.lit(item) for pair in _VARIANT_TO_JSON_TYPE.items() for item in pair)
    )

    def build_struct(json_type: Column) -> Column:
        typed_fields = (
            F.when(json_type == name, F.try_variant_get(variant, "$", sql_type)).alias(
                name
            )
            for name, sql_type in _JSON_TO_SPARK_TYPE.items()
        )
        return F.struct(
            variant.alias("variant"), json_type.alias("type"), *typed_fields
        )

    mapped_type = type_map[F.substring(F.schema_of_variant(variant), 1, 3)]
    return evaluate_once(F.coalesce(mapped_type, F.lit("number")), build_struct)


def _keyword_violations(value: Column, schema: Schema) -> Iterator[tuple[str, Column]]:
    """Yield each keyword that constrains the value itself, with its violation condition."""
    number, text = value["number"], value["string"]
    num_items = F.array_size(value["array"])
    keys = F.map_keys(value["object"])
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        is_allowed_integer = F.lit("integer" in allowed_types) & (
            number % 1
        ).eqNullSafe(0)
        yield "type", ~(value["type"].isin(allowed_types) | is_allowed_integer)
    if "enum" in schema:
        choices = [
            canonicalize_json(F.lit(json.dumps(choice))) for choice in schema["enum"]
        ]
        yield "enum", ~F.to_json(value["variant"]).isin(choices)
    for measure, min_keyword, max_keyword in (
        (number, "minimum", "maximum"),
        (F.length(text), "minLength", "maxLength"),
        (num_items, "minItems", "maxItems"),
    ):
        if min_keyword in schema:
            yield min_keyword, measure < schema[min_keyword]
        if max_keyword in schema:
            yield max_keyword, measure > schema[max_keyword]
    if "pattern" in schema:
        yield "pattern", ~text.rlike(schema["pattern"])
    if schema.get("additionalProperties") is False:
        declared_properties = list(schema.get("properties", ()))
        yield "additionalProperties", F.exists(
            keys, lambda key: ~key.isin(declared_properties)
        )


def find_schema_violations(variant: Column, schema: Schema, path: str = "$") -> Column:
    """Return a variant's schema violations, e.g. ``["$.limit: maximum"]``. Empty for SQL null.

    Keywords outside ``SUPPORTED_KEYWORDS`` raise ``ValueError``, to avoid partial validation.
    """
    unsupported = set(schema) - SUPPORTED_KEYWORDS
    if not isinstance(schema.get("additionalProperties", True), bool):
        unsupported.add("additionalProperties")
    if unsupported:
        raise ValueError(f"Cannot check {', '.join(sorted(unsupported))} at {path}.")

    empty_array = F.array().cast("array<string>")

    def validate_item(item: Column) -> Column:
        return find_schema_violations(item, schema["items"], f"{path}[]")

    def validate_value(value: Column) -> Column:
        messages = [
            F.when(is_violated, f"{path}: {keyword}")
            for keyword, is_violated in _keyword_violations(value, schema)
        ]
        for name in schema.get("required", ()):
            is_missing = ~F.map_contains_key(value["object"], name)
            messages.append(F.when(is_missing, f"{path}.{name}: required"))
        violations = [F.array_compact(F.array(*messages).cast("array<string>"))]
        for name, subschema in schema.get("properties", {}).items():
            violations.append(
                find_schema_violations(
                    value["object"][name], subschema, f"{path}.{name}"
                )
            )
        if "items" in schema:
            item_violations = F.flatten(F.transform(value["array"], validate_item))
            violations.append(
                F.coalesce(F.array_distinct(item_violations), empty_array)
            )
        return F.concat(*violations)

    return F.when(
        variant.isNotNull(), evaluate_once(_unpack_variant(variant), validate_value)
    ).otherwise(empty_array)
