"""Strict JSON parsing."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from macroloom.schemas import BOOLEAN, STRING, struct_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# The name is random so that input cannot close the envelope early and spoof the sentinel.
_SENTINEL = f"marker_{uuid.uuid4().hex}"


def parse_object(text: Column | str, schema: StructType) -> Column:
    """Parse exactly one JSON object matching ``schema``; return null for any other input.

    ``from_json`` ignores content after the first object and returns partial results for malformed
    input. To detect both, the text is wrapped in an envelope as the first element of an array. It
    is valid only if a sentinel is then parsed as the second and last element.
    """
    array_type = ArrayType(struct_of(schema, **{_SENTINEL: BOOLEAN}))
    envelope_schema = struct_of(**{_SENTINEL: array_type}, corrupt=STRING)
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        items = parsed[_SENTINEL]
        is_valid = (
            parsed.corrupt.isNull() & (size(items) == 2) & get(items, 1)[_SENTINEL]
        )
        return when(is_valid, get(items, 0).dropFields(_SENTINEL))

    return transform(
        array(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)),
        unwrap_if_valid,
    )[0]
