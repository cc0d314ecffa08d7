"""Strict JSON parsing and canonical serialization (RFC 8785)."""

import json
import math
from decimal import Decimal
from typing import Any

_quote = json.JSONEncoder(ensure_ascii=False).encode


def parse(text: str) -> Any:
    """Parse JSON text, raising ``ValueError`` if it is invalid or has no canonical form.

    Rejects duplicate keys, floats outside the range of a double, unpaired surrogates and
    nesting that exceeds Python's recursion limit.
    """
    try:
        value = json.loads(text, object_pairs_hook=_reject_duplicate_keys)
        # Check that the value serializes when nested one level deeper than it will ever be written.
        dumps([[[[value]]]]).encode()
    except RecursionError as error:
        raise ValueError("The JSON is nested too deeply") from error
    return value


def dumps(value: Any) -> str:
    """Serialize with sorted keys, no whitespace and shortest-form numbers.

    Unlike in RFC 8785, large integers keep all their digits.
    """
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
        return (
            "{" + ",".join(f"{_quote(key)}:{dumps(value[key])}" for key in keys) + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(dumps(item) for item in value) + "]"
    return _format_number(value) if isinstance(value, float) else _quote(value)


def _format_number(value: float) -> str:
    if not math.isfinite(value):
        raise ValueError(f"JSON has no number {value}")
    normalized = Decimal(repr(value + 0.0)).normalize()
    return format(normalized, "f" if -7 < normalized.adjusted() < 21 else "e")


def _reject_duplicate_keys(members: list[tuple[str, Any]]) -> dict:
    if len(value := dict(members)) < len(members):
        raise ValueError("A key occurs twice")
    return value
