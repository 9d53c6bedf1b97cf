"""Strict parsing of strings that must contain exactly one JSON object.

Spark's parser stops after the first JSON value and treats a top-level array as multiple objects.
To detect both cases, the input is wrapped in an array between two random sentinel values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    when,
)

from pawtally.functions.arrays import let

_SENTINEL_TOKEN = uuid.uuid4().hex
_SENTINEL_JSON = f'{{"mark":"{_SENTINEL_TOKEN}"}}'


def parse_object(text: Column, fields: str, non_finite: bool = False) -> Column:
    """Parse a single JSON object into a struct of ``fields``; null if malformed or mismatched.

    With ``non_finite``, NaN and Infinity are accepted as numbers, quoted or unquoted.
    """

    def extract_payload(parsed: Column) -> Column:
        is_complete = _is_complete_parse(parsed, parsed.page.mark, _SENTINEL_TOKEN)
        return when(is_complete, get(parsed.page, 1).dropFields("mark"))

    return let(
        _parse_with_sentinels(text, f"struct<{fields}, mark string>", non_finite),
        extract_payload,
    )


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON object, regardless of schema."""
    is_single_value = let(
        _parse_with_sentinels(text, "string"),
        lambda x: _is_complete_parse(x, x.page, _SENTINEL_JSON),
    )
    return coalesce(text.rlike(r"\A\s*\{") & is_single_value, lit(False))


def _parse_with_sentinels(
    text: Column, element_type: str, non_finite: bool = False
) -> Column:
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(non_finite).lower(),
        "columnNameOfCorruptRecord": "misfit",
    }
    wrapped = concat(
        lit(f'{{"page":[{_SENTINEL_JSON},'), text, lit(f",{_SENTINEL_JSON}]}}")
    )
    return from_json(wrapped, f"page array<{element_type}>, misfit string", options)


def _is_complete_parse(parsed: Column, markers: Column, sentinel: str) -> Column:
    has_sentinels = (get(markers, 0) == sentinel) & (get(markers, 2) == sentinel)
    return parsed.misfit.isNull() & has_sentinels & (array_size(parsed.page) == 3)
