"""Strict JSON parsing that never raises on malformed input.

Spark's parsers stop after the first value, so they accept concatenated records and trailing garbage. To detect
these, a sentinel is appended before parsing. It is the second element only if the input is exactly one JSON value.
The sentinel is a checksum of the input, so the input cannot contain it.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    try_parse_json,
    try_variant_get,
    xxhash64,
)

from storelens.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def _checksum(text: ColumnOrName) -> Column:
    return xxhash64(text).cast("string")


def _null_unless(parsed: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return `parsed` if it satisfies `predicate`, else null. Using `when` would parse the JSON twice."""
    return get(F.filter(array(parsed), predicate), 0)


def parse_json_strict(text: ColumnOrName, schema: str) -> Column:
    """Parse text as exactly one JSON value, returning null if it is malformed or any part violates `schema`."""

    def is_valid(parsed: Column) -> Column:
        return parsed["misfit"].isNull() & (
            get(map_keys(parsed["pair"]), 1) == _checksum(text)
        )

    wrapped_json = concat(
        lit('{"pair":{"value":'), text, lit(',"'), _checksum(text), lit('":null}}')
    )
    return _null_unless(
        from_json(
            wrapped_json,
            f"pair map<string, {schema}>, misfit string",
            _STRICT_JSON_OPTIONS,
        ),
        is_valid,
    )["pair"]["value"]


def parse_document(text: ColumnOrName) -> Column:
    """Parse text into a variant for `cast_document`, returning null unless it is exactly one JSON value."""
    variant = try_parse_json(
        concat(lit("["), text, lit(',"'), _checksum(text), lit('"]'))
    )
    return _null_unless(
        variant, lambda pair: try_variant_get(pair, "$[1]", "string") == _checksum(text)
    )


def cast_document(document: ColumnOrName, schema: str) -> Column:
    """Cast a parsed document to `schema`. Only the fields that cannot be cast become null."""
    return try_variant_get(document, "$[0]", schema)


def parse_json_lenient(text: ColumnOrName, schema: str) -> Column:
    """Parse like `parse_document` plus `cast_document`, but two to three times faster when the text matches `schema`."""
    return coalesce(
        parse_json_strict(text, schema), cast_document(parse_document(text), schema)
    )
