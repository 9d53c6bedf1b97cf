"""Decode GIF search and trending pages into a common schema and validate their records.

Each page stays a single row until its records are exploded at the end. Records are only compared
within a page, so these transformations need no shuffle and also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    from_json,
    inline,
    json_object_keys,
    lit,
    posexplode,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from pawtally.functions.arrays import let, drop_repeated_keys
from pawtally.functions.json_text import is_json_object, parse_object
from pawtally.functions.times import parse_trending_time
from pawtally.operators.columns import with_column_evaluated_once
from pawtally.operators.validation import (
    NO_ERRORS,
    ValidationResult,
    rejection_reasons,
    split_by_reasons,
    is_too_long,
    is_unparseable,
)
from pawtally.presets import GIF_TEXT_LIMIT, TRENDING_TOPIC
from pawtally.schemas import GIF_RECORD_FIELDS, string_struct_array_type

PAGE_COLUMNS = ("page_id", "run_id", "topic", "page_offset", "fetched_at")
PAGE_ORDER = ("fetched_at", "page_id")
RECORD_KEY = ("page_id", "pos")
RECORD_ORDER = (*PAGE_ORDER, "pos")


def decode_search_pages(
    pages: DataFrame, fields: Sequence[str] = GIF_RECORD_FIELDS
) -> DataFrame:
    """Parse each page's JSON ``body`` into ``records``, setting ``failure`` if there are none.

    ``records`` is null for ``request_failed`` (no body), ``unreadable`` (not a single JSON object)
    and ``no_data`` (no data array), and an empty array for ``empty``. Only failed pages retain
    their body, as ``raw_content``. Selecting fewer record ``fields`` makes parsing much faster.
    """
    parsed = with_column_evaluated_once(
        pages, "response", _parse_response(col("body"), fields)
    )
    failure = (
        when(col("body").isNull(), "request_failed")
        .when(col("response").isNotNull(), _missing_records_reason())
        .otherwise("unreadable")
    )
    decoded = parsed.withColumn("records", col("response.data"))
    return _with_failure(decoded, failure, col("body")).drop("body", "response")


def decode_trending_pages(pages: DataFrame) -> DataFrame:
    """Conform trending pages, which arrive already parsed, to the decoded search page schema."""
    succeeded = col("error_text").isNull()
    tagged = pages.withColumns(
        {
            "topic": lit(TRENDING_TOPIC),
            "delivered": struct("error_text", "records"),
            "records": when(succeeded, col("records")),
        }
    )
    failure = when(succeeded, _missing_records_reason()).otherwise("request_failed")
    return _with_failure(tagged, failure, to_json("delivered")).drop(
        "error_text", "delivered"
    )


def get_failed_pages(decoded: DataFrame) -> DataFrame:
    """Return the pages that produced no records, with their ``reason`` and ``raw_content``."""
    failed = decoded.filter(col("failure").isNotNull())
    return failed.select(*PAGE_COLUMNS, col("failure").alias("reason"), "raw_content")


def gif_ids_on_page() -> Column:
    """Return the distinct, non-null GIF ids in a decoded page's records."""
    return array_except(col("records.id"), array(lit(None).cast("string")))


def explode_raw_records(decoded: DataFrame) -> DataFrame:
    """Return one row per record, with its ``pos`` on the page and its unparsed ``raw_time``."""
    records = decoded.select(
        *PAGE_COLUMNS, posexplode("records").alias("pos", "record")
    )
    renamed = records.withColumn(
        "record", _rename_record_fields(col("record"), col("pos"))
    )
    return renamed.select(*PAGE_COLUMNS, "record.*")


def validate_pages(decoded: DataFrame) -> DataFrame:
    """Filter and validate each page's ``records`` array, and add its ``accepted_count``.

    All records that share a raw timestamp within a page are dropped. This targets GIFs that never
    trended, which share the same all-zero timestamp. Each remaining record gets its parsed
    ``trending_datetime`` and its rejection ``reasons``, if any.
    """
    filtered = drop_repeated_keys(
        transform("records", _rename_record_fields), "raw_time"
    )
    validated = with_column_evaluated_once(
        decoded, "records", transform(filtered, _validate_record)
    )
    accepted = F.filter("records.reasons", lambda reasons: reasons == NO_ERRORS)
    return validated.withColumn("accepted_count", zeroifnull(array_size(accepted)))


def explode_validated_records(validated: DataFrame, *page_columns: str) -> DataFrame:
    """Return one row per validated record, with its raw and parsed timestamps and ``reasons``."""
    return validated.select(*PAGE_COLUMNS, *page_columns, inline("records"))


def split_validated_records(
    validated: DataFrame, *page_columns: str
) -> ValidationResult:
    """Split records into accepted rows with parsed timestamps and rejected rows with raw ones."""
    accepted, rejected = split_by_reasons(
        explode_validated_records(validated, *page_columns)
    )
    return ValidationResult(
        accepted.drop("raw_time"), rejected.drop("trending_datetime")
    )


def _parse_response(body: Column, fields: Sequence[str]) -> Column:
    """Parse the body into a struct with ``data``, or null if it is not exactly one JSON object.

    A body that does not match the schema falls back to per-record parsing, so that one malformed
    record does not fail the whole page.
    """
    fallback = struct(_parse_each_record(body, fields).alias("data"))
    parsed = parse_object(body, f"data {string_struct_array_type(fields)}")
    return coalesce(parsed, when(is_json_object(body), fallback))


def _parse_each_record(body: Column, fields: Sequence[str]) -> Column:
    """Parse each element of a valid body's data array. Non-object elements become null."""

    def extract_elements(text: Column) -> Column:
        return from_json(text, "data array<string>")["data"]

    def parse_record(text: Column, masked_text: Column) -> Column:
        parsed = from_json(text, ", ".join(f"{field} string" for field in fields))
        return when(json_object_keys(masked_text).isNotNull(), parsed)

    # Once extracted, a string containing a serialized object looks like a real object. Mask the
    # escaped quotes so that it no longer parses as one.
    masked_elements = extract_elements(regexp_replace(body, r'\\(?:["\\]|u0022)', "_"))
    return zip_with(extract_elements(body), masked_elements, parse_record)


def _missing_records_reason() -> Column:
    records = col("records")
    return when(records.isNull(), "no_data").when(array_size(records) == 0, "empty")


def _with_failure(pages: DataFrame, failure: Column, raw_content: Column) -> DataFrame:
    failed_content = when(failure.isNotNull(), raw_content)
    return pages.withColumns({"failure": failure, "raw_content": failed_content})


def _rename_record_fields(record: Column, position: Column) -> Column:
    """Rename feed fields to the table column names, with ``raw_time`` first as the sort key."""
    return struct(
        record["trending_datetime"].alias("raw_time"),
        position.alias("pos"),
        record["id"].alias("gif_id"),
        record["slug"].alias("slug"),
        record["bitly_gif_url"].alias("gif_url"),
    )


def _validate_record(record: Column) -> Column:
    def with_validation_fields(parsed_time: Column) -> Column:
        checks = {
            "null_id": record["gif_id"].isNull(),
            "long_id": is_too_long(record["gif_id"], GIF_TEXT_LIMIT),
            "long_slug": is_too_long(record["slug"], GIF_TEXT_LIMIT),
            "long_url": is_too_long(record["gif_url"], GIF_TEXT_LIMIT),
            "bad_time": is_unparseable(record["raw_time"], parsed_time),
        }
        return record.withField("trending_datetime", parsed_time).withField(
            "reasons", rejection_reasons(checks)
        )

    return let(parse_trending_time(record["raw_time"]), with_validation_fields)
