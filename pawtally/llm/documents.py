"""Document and word definitions shared by all corpus operators.

A document is a row with an integer ``doc_id`` and a ``text``. A word is a sequence of characters
other than ASCII whitespace. A null text is treated as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    to_json,
    xxhash64,
)

from pawtally.operators.skew import broadcast_if_small

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Per-row memory overhead, so that empty texts also count towards a task's size.
ROW_BYTES = 64

_MAX_BROADCAST_IDS = 1_000_000


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def extract_words(text: Column | str) -> Column:
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return size(extract_words(text)).cast("long")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null texts with ``""``."""
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    return docs_with_id.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def estimate_corpus_bytes(texts: DataFrame) -> int:
    """Estimate the in-memory size of `select_id_and_text` output, for sizing partitions."""
    return (
        texts.agg(F.sum(octet_length("text").cast("long") + ROW_BYTES)).first()[0] or 0
    )


def has_duplicate_ids(df: DataFrame, id_column: str = "doc_id") -> bool:
    return not df.groupBy(id_column).count().filter(col("count") > 1).isEmpty()


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop null ids and keep the row with the maximum ``content_column`` value for each id.

    The duplicate check reads only the ids, so full rows are not shuffled if the ids are unique.
    """
    rows_with_id = df.filter(col(id_column).isNotNull())
    if not has_duplicate_ids(rows_with_id, id_column):
        return rows_with_id
    sort_key = struct(col(f"row.{content_column}"), xxhash64(to_json("row")))
    return (
        rows_with_id.select(id_column, struct("*").alias("row"))
        .groupBy(id_column)
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents listed in ``ids``. Texts are shuffled only if it is too large to broadcast."""
    return docs.join(
        broadcast_if_small(ids.select("doc_id"), _MAX_BROADCAST_IDS), "doc_id", "semi"
    )


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents listed in ``ids``; the complement of `filter_by_ids`."""
    return docs.join(
        broadcast_if_small(ids.select("doc_id"), _MAX_BROADCAST_IDS), "doc_id", "anti"
    )
