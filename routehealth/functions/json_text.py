"""Strict parsing of JSON string columns.

``from_json`` alone is too permissive for logged service traffic: it ignores trailing text,
treats ``true`` and ``"true"`` alike, and normalizes ``35.10`` to ``35.1``. To avoid this,
tokens of the accepted types are first rewritten as strings with a marker prefix. After parsing,
a value has the marker only if its type was accepted, and numbers retain their original digits.
Keys are strings and get the prefix too, so schemas must name fields with :func:`json_field_name`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

_MARKER = "_"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_PATTERN = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"
)
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_field_name(name: str) -> str:
    """Return the struct field name that :func:`parse_json_object` uses for a JSON key."""
    return _MARKER + name


def parse_json_object(
    text: Column, schema: StructType, numbers_as_text: bool = False
) -> Column:
    """Parse a string containing exactly one valid JSON object; return null otherwise."""
    if numbers_as_text:
        marked_json = F.regexp_replace(
            text, f"{_STRING_PATTERN}|{_NUMBER_PATTERN}", f'"{_MARKER}$1$2"'
        )
    else:
        marked_json = F.regexp_replace(text, _STRING_PATTERN, f'"{_MARKER}$1"')
    # Append a sentinel, which is parsed at index 1 only if exactly one document precedes it.
    json_array = F.concat(F.lit("["), marked_json, F.lit(',{"closing":true}]'))
    element_schema = StructType([*schema.fields, StructField("closing", BooleanType())])
    parsed = F.from_json(json_array, ArrayType(element_schema), _JSON_OPTIONS)
    documents = F.transform(
        F.array(parsed),
        lambda items: F.when(F.get(items, 1)["closing"], F.get(items, 0)),
    )
    return F.get(documents, 0)


def extract_text_value(value: Column) -> Column:
    """Strip the marker from a parsed value, or return null if its JSON type was not accepted."""
    return F.when(value.startswith(_MARKER), F.substr(value, F.lit(len(_MARKER) + 1)))
