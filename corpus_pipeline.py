"""Pipeline that turns raw documents into packed training sequences.

Each stage is materialized to shared storage and read back. This truncates the lineage, so losing
an executor never recomputes an earlier stage.

The first stage drops rows with null or empty text or a null id. Rows are deduplicated by id, and
the smallest id breaks ties between duplicate texts or passages. Texts are never truncated. Other
columns are nullable, and extra columns pass through to the last stage regardless of their names.
Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from pawtally.llm.documents import WORD_PATTERN
from pawtally.llm.host_rules import drop_rejected
from pawtally.llm.mixing import apply_mix
from pawtally.llm.near_duplicates import drop_near_duplicates
from pawtally.llm.queries import (
    summarize_packed_pieces,
    read_corpus_table,
    plan_weighted_mix,
)
from pawtally.llm.substrings import remove_repeated_spans
from pawtally.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and sources whose documents mostly fail these checks."""
    return drop_rejected(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage, and drop documents this leaves empty."""
    # Nest the other columns in a struct so they cannot collide with the n_removed output column.
    metadata = struct("*").withField("text", lit("")).alias("document")
    deduped = remove_repeated_spans(docs.select("doc_id", "text", metadata))
    is_modified = col("n_removed") > 0
    text = col("text")
    n_chars = when(is_modified, length(text)).otherwise(col("document.n_chars"))
    document = col("document").withField("text", text).withField("n_chars", n_chars)
    return (
        deduped.filter(~is_modified | text.rlike(WORD_PATTERN))
        .select(document.alias("kept"))
        .select("kept.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or duplicate documents to match the source weights. Duplicates keep the same id."""
    return apply_mix(docs, plan_weighted_mix(docs))


def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, sequences_dir: str | None = None
) -> DataFrame:
    """Pack all rows and summarize the pieces. ``copy`` distinguishes duplicates of a document."""
    return summarize_packed_pieces(docs, sequences_dir=sequences_dir)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_into_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, sequences_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and summarize the packed pieces.

    The training sequences, including their token ids, are written to ``sequences_dir``.
    """
    docs = read_corpus_table(spark, sf_dir)
    *selection_stages, (_, pack) = STAGES
    for _, stage in selection_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(pack(spark, docs, sf_dir, sequences_dir))
