"""Row-level validation that rejects invalid rows with reasons instead of failing the load."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, length, lit, octet_length, when

NO_ERRORS = ""


class ValidationResult(NamedTuple):
    """Accepted rows, and rejected rows with their ``reasons``."""

    accepted: DataFrame
    rejected: DataFrame


def rejection_reasons(error_conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the error conditions that are true, in order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in error_conditions.items())
    )


def is_too_long(text: Column, max_length: int) -> Column:
    """Check whether the text exceeds ``max_length`` characters."""
    # Check the byte length first: it needs no string scan and rules out nearly every value.
    return (octet_length(text) > max_length) & (length(text) > max_length)


def is_unparseable(raw: Column, parsed: Column) -> Column:
    """Check whether a non-null raw value failed to parse."""
    return raw.isNotNull() & parsed.isNull()


def split_by_reasons(rows: DataFrame) -> ValidationResult:
    """Split rows into accepted and rejected by the ``reasons`` column from `rejection_reasons`."""
    is_valid = col("reasons") == NO_ERRORS
    return ValidationResult(
        rows.filter(is_valid).drop("reasons"), rows.filter(~is_valid)
    )


def reject_null_keys(rows: DataFrame, key_column: str) -> ValidationResult:
    """Reject rows with a null ``key_column``, which cannot be stored in a keyed table."""
    is_null = col(key_column).isNull()
    return ValidationResult(
        rows.filter(~is_null),
        rows.filter(is_null).withColumn("reasons", lit("null_id")),
    )
