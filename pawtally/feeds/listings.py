"""Flatten and validate nested listing feed records into the typed columns of the listing tables.

None of these transformations requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from pawtally.functions.times import parse_publication_time
from pawtally.operators.columns import with_column_evaluated_once
from pawtally.operators.validation import (
    NO_ERRORS,
    ValidationResult,
    rejection_reasons,
    split_by_reasons,
    is_too_long,
    is_unparseable,
)
from pawtally.presets import LISTING_TEXT_LIMITS
from pawtally.schemas import LISTING_DETAILS
from pawtally.workspace import materialize

LISTING_COLUMNS = ("id", *LISTING_DETAILS)
RECORD_ORDER = ("fetched_at", "record_id")
STAGED_COLUMNS = (*RECORD_ORDER, "pull_id", "topic", *LISTING_COLUMNS)


def with_city(records: DataFrame) -> DataFrame:
    return records.withColumn("city", col("contact.address.city"))


def with_publication_time(records: DataFrame) -> DataFrame:
    """Add ``date_published``, which is null where ``published_at`` is missing or unparseable."""
    parsed = parse_publication_time(col("published_at"))
    return with_column_evaluated_once(records, "date_published", parsed)


def flatten(records: DataFrame) -> DataFrame:
    """Derive the ``city`` and ``date_published`` columns from the raw feed fields."""
    return with_publication_time(with_city(records))


def filter_records_with_id(records: DataFrame) -> DataFrame:
    """Return the records with a non-null listing id."""
    return records.filter(col("id").isNotNull())


def validate_listings(records: DataFrame) -> ValidationResult:
    """Split feed records into flattened accepted rows and raw rejected rows with ``reasons``."""
    accepted, rejected = split_by_reasons(_with_rejection_reasons(records))
    return ValidationResult(accepted, rejected.select(*records.columns, "reasons"))


def validate_and_materialize_listings(
    records: DataFrame, extra_columns: Sequence[str] = ()
) -> ValidationResult:
    """Validate like `validate_listings`, but back both results with one materialized table.

    Use this when reading both results. Accepted records keep only `STAGED_COLUMNS` and
    ``extra_columns``.
    """
    raw = when(col("reasons") != NO_ERRORS, struct(*records.columns)).alias("raw")
    validated = _with_rejection_reasons(records).select(
        *STAGED_COLUMNS, *extra_columns, "reasons", raw
    )
    accepted, rejected = split_by_reasons(materialize(validated))
    return ValidationResult(accepted.drop("raw"), rejected.select("raw.*", "reasons"))


def _with_rejection_reasons(records: DataFrame) -> DataFrame:
    length_checks = {
        f"long_{column}": is_too_long(col(column), limit)
        for column, limit in LISTING_TEXT_LIMITS.items()
    }
    reasons = rejection_reasons(
        {
            "null_id": col("id").isNull(),
            **length_checks,
            "bad_time": is_unparseable(col("published_at"), col("date_published")),
        }
    )
    return flatten(records).withColumn("reasons", reasons)
