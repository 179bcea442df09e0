"""Strict JSON validation and parsing.

Spark's JSON functions stop after the first value and ignore trailing content. These functions
wrap the input in an array and require it to be the only value before a closing sentinel. The
sentinel contains the input's hash, so the input cannot close the array early and forge it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_SENTINEL_FIELD = "_forecastlake_mark"


def _hash(text: Column | str) -> Column:
    return F.xxhash64(text).cast("string")


def _wrap_with_sentinel(value: Column | str, text: Column | str) -> Column:
    """Add sentinels on both sides, as the input could open a second array in the wrapper object."""
    sentinel = F.concat(F.lit(f'{{"{_SENTINEL_FIELD}":"'), _hash(text), F.lit('"}'))
    return F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        value,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )


def _parse_wrapped(text: Column | str, element_type: str) -> Column:
    schema = f"values ARRAY<{element_type}>, unreadable STRING"
    return F.from_json(_wrap_with_sentinel(text, text), schema, _STRICT_JSON_OPTIONS)


def is_json(text: Column | str) -> Column:
    """Check that the text is exactly one JSON value of any type. Never returns null."""
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), _hash(text), F.lit('"]'))
    trailing_values = F.slice(
        F.from_json(wrapped, "ARRAY<STRING>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return trailing_values.eqNullSafe(F.array(_hash(text)))


def is_json_object(text: Column | str) -> Column:
    """Check that the text is exactly one JSON object. Members are validated but not decoded."""
    skeleton_json = F.to_json(
        _parse_wrapped(text, f"STRUCT<{_SENTINEL_FIELD}: STRING>")
    )
    return skeleton_json.eqNullSafe(_wrap_with_sentinel(F.lit("{}"), text))


def starts_with_json_member(text: Column | str) -> Column:
    """Check that the text starts like a non-empty JSON object, as opposed to ``{}``."""
    return F.rlike(text, F.lit(r'\A\s*\{\s*"'))


def parse_checked(text: Column | str, struct_type: str) -> Column:
    """Parse one object as a ``STRUCT<...>``, for use with `matches_schema` and `parsed_object`."""
    return _parse_wrapped(
        text, struct_type.replace("<", f"<{_SENTINEL_FIELD}: STRING, ", 1)
    )


def matches_schema(parsed: Column, text: Column | str) -> Column:
    """Check that `parse_checked` found exactly one value and its field types match the schema."""
    expected_sentinels = F.array(_hash(text), F.lit(None), _hash(text))
    return parsed["unreadable"].isNull() & (
        parsed["values"][_SENTINEL_FIELD] == expected_sentinels
    )


def parsed_object(parsed: Column) -> Column:
    """Extract the object from a `parse_checked` result. Complete only if `matches_schema` holds."""
    return F.get(parsed["values"], 1).dropFields(_SENTINEL_FIELD)


def to_json_document(value: Column | str, pretty: bool = True) -> Column:
    """Serialize a struct to JSON, including null fields. Indent the output if ``pretty``."""
    options = {"ignoreNullFields": "false", "pretty": str(pretty).lower()}
    # The pretty printer adds a leading space to every document except the first in each task.
    return F.ltrim(F.to_json(value, options))
