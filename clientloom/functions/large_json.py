"""Strict fallback parser for the few valid JSON objects that Spark's parser rejects.

Spark limits string length, number length and nesting depth, and rejects duplicate keys by default.
This parser has no such limits and keeps the last value of a duplicate key.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# A field's JSON type and value. The value goes in the member whose type strictly matches, if any.
_FIELD_TYPE = pa.struct(
    {
        "type": pa.string(),
        "text": pa.string(),
        "integer": pa.int64(),
        "texts": pa.list_(pa.string()),
        "entries": pa.map_(pa.string(), pa.string()),
    }
)
_FIELD_MAP_TYPE = pa.map_(pa.string(), _FIELD_TYPE)
_JSON_TYPES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}
_BRACKET_OR_TEXT = re.compile(
    r"""[\[\]{}]|(?:"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++)++""", re.DOTALL
)
_MAX_RETAINED_DEPTH = 2
_MAX_INTEGER_CHARS = len(str(-(2**63)))


def _parse_integer(digits: str) -> int | float:
    """Parse a 64-bit integer. Larger values become floats, since only their JSON type matters."""
    fits_int64 = len(digits) <= _MAX_INTEGER_CHARS and -(2**63) <= int(digits) < 2**63
    return int(digits) if fits_int64 else float(digits)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _loads(text: str) -> object:
    return json.loads(text, parse_int=_parse_integer, parse_constant=_reject_constant)


def _prune_nested_values(text: str) -> str:
    """Validate deeply nested containers, innermost first, and replace them with empty ones."""
    stack = [[]]
    for match in _BRACKET_OR_TEXT.finditer(text):
        if match[0] in ("[", "{"):
            stack.append([])
        stack[-1].append(match[0])
        if match[0] in ("]", "}") and len(stack) > 1:
            value = "".join(stack.pop())
            exceeds_max_depth = len(stack) > _MAX_RETAINED_DEPTH
            stack[-1].append(
                json.dumps(type(_loads(value))()) if exceeds_max_depth else value
            )
    if len(stack) > 1:
        raise ValueError("A bracket is never closed")
    return "".join(stack[0])


def _replace_lone_surrogates(value: str | None) -> str | None:
    """Replace unpaired surrogates with question marks to match Spark's behavior."""
    return value and value.encode(errors="replace").decode()


def _to_field_record(value: object) -> dict:
    field = {"type": _JSON_TYPES.get(type(value), "number")}
    match value:
        case str():
            field["text"] = _replace_lone_surrogates(value)
        case int() if field["type"] == "number":
            field["integer"] = value
        case list() if all(isinstance(item, str | None) for item in value):
            field["texts"] = list(map(_replace_lone_surrogates, value))
        case dict() if all(isinstance(item, str | None) for item in value.values()):
            field["entries"] = {
                _replace_lone_surrogates(key): _replace_lone_surrogates(item)
                for key, item in value.items()
            }
    return field


def parse_object_fields(text: str) -> dict[str, dict] | None:
    """Return the top-level fields by name, or None unless the text is exactly one JSON object."""
    try:
        try:
            value = _loads(text)
        except RecursionError:
            value = _loads(_prune_nested_values(text))
    except ValueError:
        return None
    return (
        {_replace_lone_surrogates(k): _to_field_record(v) for k, v in value.items()}
        if isinstance(value, dict)
        else None
    )


def parse_json_fallback(json_col: Column) -> Column:
    """Apply :func:`parse_object_fields` to a column and return a map column.

    Null inputs, which should be the majority, are skipped.
    """

    @F.arrow_udf(from_arrow_type(_FIELD_MAP_TYPE))
    def parse_batch(json_strings: pa.Array) -> pa.Array:
        is_not_null = json_strings.is_valid().to_numpy(zero_copy_only=False)
        parsed = pa.array(
            [parse_object_fields(text.as_py()) for text in json_strings.drop_null()],
            _FIELD_MAP_TYPE,
        )
        return parsed.take(pa.array(is_not_null.cumsum() - 1, mask=~is_not_null))

    return parse_batch(json_col)
