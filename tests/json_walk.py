"""Reference implementation of JSON path and type extraction, using Python's built-in parser."""

from __future__ import annotations

import json
from collections.abc import Iterator

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def extract_json_path_types(text: str | None) -> list[tuple[str, str]]:
    try:
        # NaN and Infinity are not valid JSON; parsing them with ``int`` raises ValueError.
        return list(_walk(json.loads(text or "", parse_constant=int), "$"))
    except ValueError:
        return [("$", "invalid")]


def _walk(value: object, path: str) -> Iterator[tuple[str, str]]:
    yield path, _JSON_TYPE_NAMES.get(type(value), "null")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from _walk(member, f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from _walk(element, f"{path}[]")
