"""Strict parsing of JSON payloads.

A payload is valid only if the entire string is a single JSON object. Spark's JSON functions are
more permissive: they accept single quotes and ignore trailing content after the closing brace.
These expressions reject both. They inherit the limits of Spark's parser, which treats more than
1,000 levels of nesting or a number with more than 1,000 digits as malformed.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_MARKER_KEY = "__end_of_payload__"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# Java matches an enumerated character class with one table lookup, which is faster than ranges.
_PLAIN_STRING_PATTERN = f'"[{string.ascii_letters}{string.digits}_ .-]*"'
_JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_TYPE_BY_FIRST_CHARACTER = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def extract_payload_fields(payload: Column, keys: Sequence[str]) -> Column:
    """Extract top-level fields as a struct of strings, or null if the payload is malformed.

    A field is null if it is missing or JSON null. Most payloads are flat objects of simple strings
    and integers. These take a fast path that validates with one regex and extracts fields by
    substring. All other payloads fall back to the slower JSON parser.
    """
    if not all(re.fullmatch(r"\w+", key, re.ASCII) for key in keys):
        raise ValueError(
            f"Payload keys must be made of letters, digits and underscores: {keys}"
        )
    fast_path_fields = F.struct(
        *[_extract_plain_value(payload, key).alias(key) for key in keys]
    )
    fields_ddl = ", ".join(f"`{key}`: string" for key in [*keys, _END_MARKER_KEY])
    parsed = _parse_strict_object(payload, f"struct<{fields_ddl}>")
    parsed_fields = F.get(
        F.transform(parsed, lambda document: document.dropFields(_END_MARKER_KEY)), 0
    )
    return F.when(
        payload.rlike(_flat_object_pattern(keys)), fast_path_fields
    ).otherwise(parsed_fields)


def infer_payload_key_types(payload: Column) -> Column:
    """Return an array of (`payload_key`, `value_type`) structs, one per top-level key.

    Duplicate keys use their first value. Malformed payloads return null.
    """
    # Prefix every string with "s" so that "12" and 12 stay distinct when parsed as strings.
    marked_payload = F.regexp_replace(payload, _JSON_STRING_PATTERN, '"s$1"')
    return F.get(
        F.transform(
            _parse_strict_object(marked_payload, "map<string, string>"),
            _extract_key_types,
        ),
        0,
    )


def mask_payload_values(payload: Column) -> Column:
    """Replace simple values with placeholders to reduce payload cardinality.

    Keys, value types and JSON validity are preserved.
    """
    masked_payload = F.regexp_replace(payload, f": ?+{_PLAIN_STRING_PATTERN}", ':""')
    return F.regexp_replace(masked_payload, r'":(?<=\w":) ?+[1-9][0-9]*+', '":1')


def may_contain_any(payload: Column, *words: str) -> Column:
    """Build a cheap prefilter for payloads that may have any of `words` as a key or string value.

    JSON encodes letters only literally or as Unicode escapes, so there are no false negatives and
    non-matching payloads do not need to be parsed.
    """
    condition = payload.contains("\\u")
    for word in words:
        condition = payload.contains(word) | condition
    return condition


def parse_string_array(text: Column) -> Column:
    """Parse a JSON array as strings, returning null unless the entire input is one valid array."""
    return F.get(_parse_strict_json(text, "array<string>", '["%s"]', 0), 0)


def _parse_strict_object(payload: Column, object_type: str) -> Column:
    return _parse_strict_json(
        payload, object_type, f'{{"{_END_MARKER_KEY}":"%s"}}', _END_MARKER_KEY
    )


def _parse_strict_json(
    text: Column, value_type: str, marker_template: str, marker_key: str | int
) -> Column:
    """Parse JSON into a single-element array whose element is null if the input is malformed.

    The input is wrapped in a JSON array and followed by an end marker. The marker is parsed as the
    second element only if the parser consumed the entire input. It contains the input's own hash,
    so the input cannot spoof it.
    """
    marker = F.format_string(marker_template, F.md5(text))
    wrapped = F.concat(F.lit('{"__items__":['), text, F.lit(","), marker, F.lit("]}"))
    parsed = F.from_json(
        wrapped,
        f"__items__ array<{value_type}>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(result: Column) -> Column:
        items = result["__items__"]
        parsed_marker = F.get(items, 1)
        marker_hash = (
            F.get(parsed_marker, marker_key)
            if isinstance(marker_key, int)
            else parsed_marker[marker_key]
        )
        reached_end = (F.size(items) == 2) & (marker_hash == F.md5(text))
        return F.when(result["unreadable"].isNull() & reached_end, F.get(items, 0))

    # Bind the parsed value to a lambda variable via a one-element array so it is evaluated once.
    return F.transform(F.array(parsed), unwrap_if_valid)


def _flat_object_pattern(keys: Sequence[str]) -> str:
    """Build a regex for objects of simple strings and integers where `keys` have string values."""
    string_member = f"{_PLAIN_STRING_PATTERN}: ?+{_PLAIN_STRING_PATTERN}"
    number_member = (
        f'(?!"(?:{"|".join(keys)})"){_PLAIN_STRING_PATTERN}: ?+(?:[1-9][0-9]*+|0)'
    )
    member = f" ?+(?:{string_member}|{number_member}) ?+"
    return rf"^\{{{member}(?:,{member})*+\}}\z"


def _extract_plain_value(flat_object: Column, key: str) -> Column:
    key_prefix = f'"{key}":'
    after_key = F.substring_index(flat_object, key_prefix, -1)
    value = F.substring_index(F.substring_index(after_key, '"', 2), '"', -1)
    return F.when(flat_object.contains(key_prefix), value)


def _extract_key_types(marked_members: Column) -> Column:
    keys = F.map_keys(marked_members)
    deduplicated_members = F.filter(
        F.map_entries(marked_members),
        lambda member, index: F.array_position(keys, member["key"]) == index + 1,
    )
    return F.transform(
        deduplicated_members,
        lambda member: F.struct(
            F.substr(member["key"], F.lit(2)).alias("payload_key"),
            _infer_value_type(member["value"]).alias("value_type"),
        ),
    )


def _infer_value_type(marked_value: Column) -> Column:
    value_type = F.when(marked_value.isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        value_type = value_type.when(marked_value.startswith(first_char), type_name)
    return value_type.otherwise("number")
