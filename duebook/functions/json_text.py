"""Strict JSON parsing.

Spark's JSON functions stop after the first value, so they accept ``{"a": 1} junk`` and concatenated
objects as valid records. The functions here accept exactly one standard JSON value.

An object is parsed into its *members*: a map from each key to the decoded string, to the JSON text
of any other value, or to null for JSON null. Duplicate keys stay in the map in source order, so
``members[key]`` returns the first occurrence.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    substring_index,
    when,
    xxhash64,
)

from duebook.functions.text import strip

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

# Patterns for JSON without escapes: a string or null, and members nested at most one level deep.
PLAIN_STRING = r'(?:"[^"\\\x00-\x1f]*+"|null)'
_SCALAR_MEMBER = rf'"\w++": ?(?:{PLAIN_STRING}|true|false|0|[1-9][0-9]{{0,17}})'
PLAIN_MEMBER = (
    rf'(?:{_SCALAR_MEMBER}|"\w++": ?\{{{_SCALAR_MEMBER}(?:, ?{_SCALAR_MEMBER})*+\}})'
)
PLAIN_OBJECT = rf"\A\{{{PLAIN_MEMBER}(?:, ?{PLAIN_MEMBER})*+\}}\z"

_KEY = r'"(?:[^"\\]++|\\.)*+"\s*+:'
_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'

# Each pattern matches only values of one JSON type, but not necessarily all of them.
KIND_PATTERNS = {
    "string": f'"{_STRING_BODY}"',
    "number": r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?",
    "boolean": "true|false",
    "array": r"\[\]",
}

# Matches any number that may exceed the precision or exponent range of a double.
_LOSSY_NUMBER = r"[0-9](?:[0-9.]{15}|[eE][-+]?[0-9]{3})"
# Captures the text before the next unquoted number, and the number unless it is used as a key.
_NEXT_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^-"0-9]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)(?!\s*+:)"
)


def _parse_with_sentinels(text: Column, value_type: str) -> Column:
    """Parse the text into ``[sentinel, value, sentinel]``, or null unless it is exactly one value.

    The input is wrapped as ``{"items": [sentinel, text, sentinel]}``. Each sentinel holds a hash of
    the text, so the text cannot forge one, and both stay in position only if it neither closes the
    array nor adds elements. The parser recovers from some errors inside an object, but populates
    ``_corrupt_record`` when it does.
    """
    digest = xxhash64(text).cast("string")
    sentinel = concat(lit('{"seal":"'), digest, lit('"}'))
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    parsed = from_json(
        wrapped,
        f"items array<{value_type}>, _corrupt_record string",
        _STRICT_JSON_OPTIONS,
    )

    def is_sentinel(item: Column) -> Column:
        return item == sentinel if value_type == "string" else item["seal"] == digest

    def is_valid(result: Column) -> Column:
        items = result["items"]
        has_sentinels = (
            (size(items) == 3) & is_sentinel(get(items, 0)) & is_sentinel(get(items, 2))
        )
        return result["_corrupt_record"].isNull() & has_sentinels

    # Filter a single-element array to validate and return the result without parsing twice.
    return get(F.filter(array(parsed), is_valid), 0)["items"]


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one standard JSON value of any type."""
    return _parse_with_sentinels(text, "string").isNotNull()


def _parse_single_object(text: Column, object_type: str) -> Column:
    return get(_parse_with_sentinels(text, object_type), 1)


def object_members(text: Column) -> Column:
    """Parse exactly one standard JSON object into a map of members. Return null for other input."""
    return _parse_single_object(text, "map<string,string>")


def parse_object_fields(text: Column, keys: Sequence[str]) -> Column:
    """Like ``object_members``, but return a struct of ``keys``. The last duplicate key wins."""
    return _parse_single_object(
        text, f"struct<{', '.join(f'{key} string' for key in (*keys, 'seal'))}>"
    )


def number_marker(text: Column) -> Column:
    """Return a marker absent from the text, or null if all its numbers parse losslessly.

    The parser reserializes numbers as doubles. ``quote_numbers`` protects them as strings tagged
    with the marker, and ``unquote_numbers`` restores the original literals.
    """
    return when(text.rlike(_LOSSY_NUMBER), F.hex(xxhash64(text)))


def quote_numbers(text: Column, marker: Column) -> Column:
    """Wrap each number in a tagged string. The result is valid JSON if and only if the input is."""
    replacement = concat(lit('$1"<'), marker, lit(" $2 "), marker, lit('>"'))
    return when(marker.isNull(), text).otherwise(
        regexp_replace(text, _NEXT_NUMBER, replacement)
    )


def unquote_numbers(member: Column, marker: Column) -> Column:
    """Restore the original numeric literals in a member parsed from ``quote_numbers`` output."""
    marker_pattern = concat(lit('"?<'), marker, lit(" | "), marker, lit('>"?'))
    return when(marker.isNull(), member).otherwise(
        regexp_replace(member, marker_pattern, "")
    )


def extract_plain_string(text: Column, key: str) -> Column:
    """Extract the ``PLAIN_STRING`` value of a key that occurs once in valid JSON without escapes.

    This is much cheaper than parsing, for callers that have already validated the layout by regex.
    """
    suffix = ltrim(substring_index(text, f'"{key}":', -1))
    return when(
        suffix.startswith('"'),
        substring_index(substring_index(suffix, '"', 2), '"', -1),
    )


def extract_plain_scalar(text: Column, keys: Sequence[str]) -> Column:
    """Extract the raw JSON string, number or boolean at a key path in a ``PLAIN_OBJECT``.

    Return an empty string if there is none. For duplicate keys, the first occurrence wins.
    """
    if len(keys) > 2 or not all(re.fullmatch(r"\w+", key, re.ASCII) for key in keys):
        return lit("")
    path_pattern = "".join(
        rf'\{{(?:(?!"{key}":){PLAIN_MEMBER}, ?)*+"{key}": ?' for key in keys
    )
    value = regexp_extract(text, rf'\A{path_pattern}("[^"]*+"|true|false|[0-9]++)', 1)
    return when(text.contains(f'"{keys[-1]}":'), value).otherwise("")


def skeleton(text: Column) -> Column:
    """Reduce JSON text to its structure by emptying string values and truncating numbers.

    Keys, nesting, value types and syntax errors are preserved. Many documents share the same
    skeleton, and its string members cannot be confused with values of another type.
    """
    return regexp_replace(
        text, rf'({_KEY})|("){_STRING_BODY}(")|([1-9])[0-9]++', "$1$2$3$4"
    )


def infer_json_type(skeleton_value: Column) -> Column:
    """Return a skeleton member's JSON type: null, string, object, array, boolean or number."""
    return (
        when(skeleton_value.isNull(), "null")
        .when(skeleton_value == "", "string")
        .when(skeleton_value.startswith("{"), "object")
        .when(skeleton_value.startswith("["), "array")
        .when(skeleton_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def nested_members(value: Column) -> Column:
    """Parse a nested object into a map of members. Return null if the value is not an object."""
    return when(value.startswith("{"), from_json(value, "map<string,string>"))


def child_members(text: Column, members: Column, key: str) -> Column:
    """Return the members of the object at ``key``, given a text and its ``object_members``.

    A string containing a serialized object is not treated as an object. Distinguishing the two
    takes a second parse, which is skipped unless some string in the text may begin with a brace.
    """
    is_ambiguous = text.rlike(r'"(?:\{|\\u007)')
    is_object = from_json(skeleton(text), "map<string,string>")[key].startswith("{")
    return when(~is_ambiguous | is_object, nested_members(members[key]))


def field_is_string(text: Column, fields: Column, key: str) -> Column:
    """Check whether a field from ``parse_object_fields`` was a string in the source JSON.

    The second parse is skipped unless the value could be the JSON text of another type.
    """
    is_ambiguous = fields[key].rlike(r'\A(?:[-0-9{\["]|true\z|false\z)')
    return ~is_ambiguous | (from_json(skeleton(text), f"{key} string")[key] == "")


def repair_object(text: Column) -> Column:
    """Repair doubled quotes, missing braces and trailing commas in JSON from a CSV field."""
    unescaped = replace(strip(text), lit('""'), lit('"'))
    opening_brace = when(unescaped.startswith("{"), "").otherwise("{")
    closing_brace = when(unescaped.endswith("}"), "").otherwise("}")
    wrapped = concat(opening_brace, unescaped, closing_brace)
    return regexp_replace(wrapped, r"(?U),\s*+\}", "}")
