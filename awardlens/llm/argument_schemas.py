"""Validate arguments against the subset of JSON Schema used by tool definitions."""

import operator
import re
from collections.abc import Iterator
from typing import Any

from awardlens.llm.canonical_json import dumps

# An object with only this key is a reference to the result of another call.
REFERENCE_KEY = "$result"

_JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}
# Maps each range or length keyword to the JSON type it applies to and its comparison operator.
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_VALIDATED_KEYWORDS = {
    *_BOUNDS,
    "type",
    "enum",
    "const",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
    "anyOf",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def require_supported_schema(schema: dict | bool) -> None:
    """Raise ``ValueError`` for unsupported keywords, which validation would otherwise silently ignore."""
    if isinstance(schema, dict):
        if unsupported := schema.keys() - _VALIDATED_KEYWORDS - _ANNOTATION_KEYWORDS:
            raise ValueError(
                f"Unsupported schema keywords: {', '.join(sorted(unsupported))}"
            )
        subschemas = (
            schema.get("items"),
            schema.get("additionalProperties"),
            *schema.get("anyOf", ()),
        )
        for subschema in (*subschemas, *schema.get("properties", {}).values()):
            require_supported_schema(subschema)


def iter_references(value: Any) -> Iterator[str]:
    """Yield the IDs of the calls whose results the value references."""
    if _is_reference(value):
        yield value[REFERENCE_KEY]
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from iter_references(child)


def iter_violations(value: Any, schema: dict | bool, path: str = "$") -> Iterator[str]:
    """Yield schema violations as ``path: keyword``. A result reference is valid wherever a value is allowed."""
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or _is_reference(value):
        return
    yield from (
        f"{path}: {keyword}"
        for keyword, constraint in schema.items()
        if not _satisfies_keyword(keyword, constraint, value)
    )
    if isinstance(value, dict):
        yield from (
            f"{path}.{name}: required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name, child in value.items():
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(child, subschema, f"{path}.{name}")
    elif isinstance(value, list):
        for index, child in enumerate(value):
            yield from iter_violations(
                child, schema.get("items", True), f"{path}[{index}]"
            )


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(REFERENCE_KEY), str)
    )


def _satisfies_keyword(keyword: str, constraint: Any, value: Any) -> bool:
    json_type = _JSON_TYPES[type(value)]
    match keyword:
        case "type":
            allowed_types = [constraint] if isinstance(constraint, str) else constraint
            return (
                json_type in allowed_types
                or "integer" in allowed_types
                and json_type == "number"
                and value == int(value)
            )
        case "enum":
            return dumps(value) in map(dumps, constraint)
        case "const":
            return dumps(value) == dumps(constraint)
        case "pattern":
            return json_type != "string" or bool(re.search(constraint, value))
        case "anyOf":
            return any(
                not any(iter_violations(value, subschema)) for subschema in constraint
            )
    applicable_type, compare = _BOUNDS.get(keyword, (None, None))
    return json_type != applicable_type or compare(
        value if json_type == "number" else len(value), constraint
    )
