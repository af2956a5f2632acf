"""JSON Schema validation of parsed JSON using built-in Spark expressions."""

import json
import operator
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes of Spark's variant type names for each JSON type.
_NUMERIC_TYPE_PATTERN = "BIGINT|DECIMAL|DOUBLE"
_TYPE_PATTERNS = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "array": "ARRAY",
    "object": "OBJECT",
    "number": _NUMERIC_TYPE_PATTERN,
    "integer": _NUMERIC_TYPE_PATTERN,
}
# Maps each bound keyword to the JSON type it applies to and the comparison that detects a violation.
_BOUNDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "properties",
    "required",
    "additionalProperties",
    "items",
    *_BOUNDS,
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's schema violations as ``keyword:path`` strings. A missing value has no violations.

    Unsupported keywords raise ``ValueError``, since ignoring them would let invalid arguments pass.
    """
    if unsupported := set(schema) - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(f"Cannot check {sorted(unsupported)} at {path}.")
    fields = _cast_if_type(value, "object", "map<string, variant>")
    properties = schema.get("properties", {})
    violations = [
        F.array(
            *(
                F.when(is_violated, f"{keyword}:{path}")
                for keyword, is_violated in _keyword_checks(value, schema)
            )
        )
    ]
    violations += [
        find_violations(fields[name], subschema, f"{path}.{name}")
        for name, subschema in properties.items()
    ]
    for name in schema.get("required", ()):
        violations.append(
            F.array(
                F.when(~F.map_contains_key(fields, name), f"required:{path}.{name}")
            )
        )

    additional_values = F.map_values(
        F.map_filter(fields, lambda name, _: ~name.isin(list(properties)))
    )
    if (additional_schema := schema.get("additionalProperties", True)) is False:
        violations.append(
            F.array(
                F.when(F.size(additional_values) > 0, f"additionalProperties:{path}")
            )
        )
    elif additional_schema is not True:
        violations.append(
            _find_element_violations(additional_values, additional_schema, f"{path}.*")
        )
    if "items" in schema:
        violations.append(
            _find_element_violations(
                _cast_if_type(value, "array", "array<variant>"),
                schema["items"],
                f"{path}[]",
            )
        )
    return F.array_compact(F.concat(*violations)).cast("array<string>")


def _find_element_violations(values: Column, schema: Mapping, path: str) -> Column:
    return F.coalesce(
        F.flatten(
            F.transform(values, lambda value: find_violations(value, schema, path))
        ),
        F.array(),
    )


def _has_json_type(value: Column, json_type: str) -> Column:
    type_matches = F.schema_of_variant(value).rlike(f"^(?:{_TYPE_PATTERNS[json_type]})")
    return (
        type_matches & (value.try_cast("double") % 1 == 0)
        if json_type == "integer"
        else type_matches
    )


def _cast_if_type(value: Column, json_type: str, spark_type: str) -> Column:
    """Cast the value if it has the given JSON type, else return null. A plain cast would coerce other types."""
    return F.when(_has_json_type(value, json_type), value.try_cast(spark_type))


def _keyword_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    text = _cast_if_type(value, "string", "string")
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", ~F.array_contains(
            F.array(*(_has_json_type(value, json_type) for json_type in allowed_types)),
            True,
        )
    if "enum" in schema:
        yield "enum", ~F.to_json(value).isin(
            [F.to_json(F.parse_json(F.lit(json.dumps(x)))) for x in schema["enum"]]
        )
    if "pattern" in schema:
        yield "pattern", ~text.rlike(schema["pattern"])
    operands = {
        "number": _cast_if_type(value, "number", "double"),
        "string": F.length(text),
        "array": F.array_size(_cast_if_type(value, "array", "array<variant>")),
    }
    for keyword, (json_type, violates) in _BOUNDS.items():
        if keyword in schema:
            yield keyword, violates(operands[json_type], schema[keyword])
