from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit, nullif

import corpus_pipeline
from pawtally.workspace import materialize
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS_BY_ID,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.llm.test_packing import assert_valid_packing
from tests.support import frame


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_text("passage", 55)
    original = generate_text("original", 300)
    clean_texts = {i: generate_text(i, 40 + i) for i in range(20)}
    texts = clean_texts | {
        20: None,
        21: "too short",
        22: " ".join([generate_text("loop", 10)] * 5),
        23: original,
        24: original,
        25: original.upper() + " and a tail",
        26: f"{generate_text('first', 100)} {passage}",
        27: f"{generate_text('second', 100)}\n{passage}",
        28: passage,
    }
    rows = [(i, text, "en", "abc"[i % 3], len(text or "")) for i, text in texts.items()]
    docs_df = frame(spark, DOCUMENT_SCHEMA, rows)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == frame(spark, DOCUMENT_SCHEMA, []).dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, trimmed, mixed, pieces = stage_outputs

    assert {row.doc_id for row in filtered} == texts.keys() - {20, 21, 22}
    assert {row.doc_id for row in deduplicated} == {*clean_texts, 23, 26, 27, 28}
    expected_texts = clean_texts | {
        23: original,
        26: texts[26],
        27: generate_text("second", 100) + "\n",
    }
    assert {row.doc_id: row.text for row in trimmed} == expected_texts
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert set(mixed) <= set(trimmed)
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (trimmed, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.1)
    copy_counts = Counter(row.doc_id for row in mixed)
    assert_valid_packing(
        pieces,
        {
            (i, copy): expected_texts[i]
            for i, n in copy_counts.items()
            for copy in range(n)
        },
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, odd_docs):
    # Null out source b: its failure rate would drop all its documents, including the tied ones.
    docs_df, stage_outputs = (
        odd_docs.withColumn("source", nullif("source", lit("b"))),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == odd_docs.dtypes
        assert {(row.n_removed, row.kept) for row in docs_df.collect()} == {
            ("extra", "extra")
        }
        docs_df = materialize(stage(spark, docs_df, "unused"))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, trimmed, mixed = (
        sorted(row[:2] for row in rows) for rows in stage_outputs[:4]
    )

    # In deduplication, document 12 ties with 11 and the maximum ID ties with the minimum.
    # Document 13 and the long document 15 both contain the text of 11.
    min_id, max_id = -(2**63), 2**63 - 1
    assert filtered == [
        (i, EDGE_CASE_TEXTS_BY_ID[i])
        for i in (min_id, 8, 11, 12, 13, 15, 100, 101, max_id)
    ]
    assert deduplicated == [row for row in filtered if row[0] not in (12, max_id)]
    expected_lengths = [
        (i, len(split_words(text)) - 60 * (i in (13, 15))) for i, text in deduplicated
    ]
    assert [(i, len(split_words(text))) for i, text in trimmed] == expected_lengths
    copy_counts = Counter(mixed)
    assert copy_counts.keys() <= set(trimmed) and max(copy_counts.values()) == 2
    assert_valid_packing(
        stage_outputs[4],
        {(i, copy): text for (i, text), n in copy_counts.items() for copy in range(n)},
    )


def test_writes_packed_sequences_to_output_dir(spark, out_dir):
    docs_df = create_documents_df(spark, [generate_text(0, 2000), "short"])
    pieces = corpus_pipeline.pack_into_sequences(
        spark, docs_df, "unused", out_dir
    ).collect()
    saved = {
        row.sequence_id: row.token_ids for row in spark.read.parquet(out_dir).collect()
    }
    assert saved.keys() == {piece.sequence_id for piece in pieces}
    assert sum(map(len, saved.values())) == 4 * sum(piece.length for piece in pieces)


def test_empty_input_returns_no_rows(spark, no_docs, data_dir):
    no_docs.write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
