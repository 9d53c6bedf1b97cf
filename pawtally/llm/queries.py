"""Jobs that run the corpus operators with production settings on the tables in a data directory.

Each job reduces its operator's texts, IDs or spans to counts and digests, so that a run can be
audited, or compared with another, without keeping a second copy of the corpus.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    inline,
    length,
    lit,
    posexplode,
    replace,
    sha2,
    size,
    struct,
    substring,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from pawtally.llm.chat import ChatTemplate, format_conversations, extract_loss_text
from pawtally.llm.documents import text_or_empty, extract_words
from pawtally.llm.host_rules import evaluate_documents
from pawtally.llm.jaccard_join import jaccard_components
from pawtally.llm.language_model import score_documents, train_language_model
from pawtally.llm.licenses import scan_licenses
from pawtally.llm.manifest import PROOF_PLACEHOLDER, build_manifest, document_leaf
from pawtally.llm.mixing import plan_mix
from pawtally.llm.near_duplicates import near_duplicate_groups
from pawtally.llm.neighbours import nearest_neighbours
from pawtally.llm.packing import pack_sequences
from pawtally.llm.sharding import assign_shards
from pawtally.llm.substrings import remove_repeated_spans
from pawtally.llm.whitening import fit_whitening, identity_error, whiten
from pawtally.operators.columns import with_column_evaluated_once
from pawtally.sources.versioned import overwrite_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
QUERY_EVERY = 100
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
FOLDS, HELD_OUT_FOLD = 5, 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2,048 tokens and return one row per piece."""
    return summarize_packed_pieces(read_corpus_table(spark, data_dir))


def summarize_packed_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, sequences_dir: str | None = None
) -> DataFrame:
    """Return the packed location of each document piece, with a checksum of its token IDs.

    If ``sequences_dir`` is set, write the sequences there and compute checksums from the saved data.
    """
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer_json = Path(directory, TOKENIZER_FILE).read_text(encoding="utf-8")
    sequences = pack_sequences(docs, tokenizer_json, END_OF_DOCUMENT_ID)
    if sequences_dir:
        sequences = overwrite_table(sequences, sequences_dir)
    pieces = sequences.select("*", inline("pieces"))
    byte_offset, byte_length = (
        4 * col(name).cast("int") for name in ("offset", "length")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32(substring("token_ids", byte_offset + 1, byte_length)).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "tier",
        "step_id",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of every hundredth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % QUERY_EVERY == 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on its own quality metrics and on its source's failure rate."""
    return evaluate_documents(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences declared in each document, and how restrictive they are."""
    return scan_licenses(read_corpus_table(spark, data_dir)).withColumns(
        {name: array_join(name, ",") for name in ("licenses", "sentences")}
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards balanced by row count, and summarize each slot."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    text_bytes = text_or_empty().cast("binary")
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_no",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at 80% Jaccard similarity of their word bigrams."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir), shingle_words=2)


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    template = ChatTemplate()
    formatted = col("formatted")
    chats = format_conversations(turns, template)
    chats = with_column_evaluated_once(chats, "utf8", formatted.cast("binary"))
    parsed = struct(
        template.parse(formatted).alias("turns"),
        extract_loss_text(col("utf8"), col("loss_spans"), template).alias("loss"),
    )
    newline = lit("\n")
    lines = transform(
        "read.turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    return with_column_evaluated_once(chats, "read", parsed).select(
        "conv_id",
        size("read.turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("read.loss").cast("long").alias("loss_chars"),
        sha2("read.loss", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
        "n_escaped",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix 1.5 times the corpus size, with source weights cycling through 3, 1, 2."""
    return plan_weighted_mix(read_corpus_table(spark, data_dir))


def plan_weighted_mix(docs: DataFrame) -> DataFrame:
    return plan_mix(docs, SOURCE_WEIGHTS, MIX_SHARE).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on an 80% split of the documents, then score every document."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = (
        crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD
    )
    model = train_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 20 or more words, and summarize each document's remaining text."""
    deduplicated = remove_repeated_spans(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return with_column_evaluated_once(
        deduplicated, "kept", extract_words("text")
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at 80% exact Jaccard similarity of their word 5-grams."""
    return jaccard_components(read_corpus_table(spark, data_dir))


def verify_copied_text(docs: DataFrame) -> DataFrame:
    """Build the manifest and verify each document's ``copied_text`` against the Merkle root."""
    sibling_hashes = replace(array_join("proof", ""), lit(PROOF_PLACEHOLDER))
    return build_manifest(docs, claimed=document_leaf("copied_text")).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(sibling_hashes, 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def compute_whitened_components(vectors: DataFrame) -> DataFrame:
    """Whiten quantised embeddings and return one row per vector and component.

    ``deviation`` is the squared distance from the mean times the square of ``n``, the number of
    vectors. It is an exact integer, or null on 64-bit overflow.
    """
    whitening = fit_whitening(vectors)
    whitened = whiten(vectors, whitening)
    n = lit(whitening.count).cast("long")
    totals = (
        whitened.select(posexplode("embedding"))
        .groupBy("pos")
        .agg(try_sum("col"))
        .collect()
    )
    sums = lit([total for _, total in sorted(totals)]).cast("array<long>")
    explained = lit(whitening.explained.tolist()).cast("array<double>")

    def squared_deviation(value: Column, total: Column) -> Column:
        diff = try_subtract(try_multiply(n, coalesce(value, lit(0))), total)
        return try_multiply(diff, diff)

    deviation = aggregate(
        zip_with("embedding", sums, squared_deviation), lit(0).cast("long"), try_add
    )
    return (
        whitened.withColumn("deviation", deviation)
        .select("vec_id", "deviation", posexplode("whitened").alias("pos", "whitened"))
        .select(
            "vec_id",
            (col("pos") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            get(explained, "pos").alias("explained"),
            lit(identity_error(vectors, whitening)).alias("identity_error"),
        )
    )
