from __future__ import annotations

import hashlib

import pytest

from pawtally.llm import parcels
from pawtally.llm.queries import deduplicated_passages
from pawtally.llm.substrings import (
    remove_repeated_spans,
    find_repeated_spans,
    verify_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS_BY_ID,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import frame, collect_sorted_rows


def compute_expected_retained_words(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, retained_words = set(), {}
    for doc_id in sorted(texts):
        words, removed = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        retained_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed
        ]
    return retained_words


def assert_removal_matches_brute_force(rows, texts, window):
    expected = compute_expected_retained_words(texts, window)
    assert len(rows) == len(texts)
    for row in rows:
        assert split_words(row.text) == expected[row.doc_id]
        assert row.n_removed == len(split_words(texts[row.doc_id])) - len(
            expected[row.doc_id]
        )
        assert row.n_removed or row.text == texts[row.doc_id]


def test_sample_deduplication_matches_brute_force(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, retained_words in compute_expected_retained_words(
        sample_texts, 20
    ).items():
        word_count = len(split_words(sample_texts[doc_id]))
        digest = hashlib.sha256(" ".join(retained_words).encode()).hexdigest()
        expected.append((doc_id, word_count, word_count - len(retained_words), digest))
    assert collect_sorted_rows(deduplicated_passages(spark, sample_dir)) == expected


@pytest.mark.parametrize(("window", "fan_out"), [(1, 1000), (6, 1000), (6, 3)])
def test_handles_graph_with_branches_and_cycles(
    spark, as_if_large, monkeypatch, window, fan_out
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(parcels, "BUCKET_ENTRIES", 100)
    texts = [generate_text(seed, seed % 40, vocabulary=3) for seed in range(60)]
    deduplicated_df = remove_repeated_spans(
        create_documents_df(spark, texts).repartition(5), window
    )
    assert_removal_matches_brute_force(
        deduplicated_df.collect(), dict(enumerate(texts)), window
    )


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs):
    deduplicated_df = remove_repeated_spans(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    rows = deduplicated_df.collect()
    assert_removal_matches_brute_force(rows, EDGE_CASE_TEXTS_BY_ID, 20)
    assert {(row.words, row["a.b"]) for row in rows} == {("extra", "extra")}
    surrounding_text = f"{generate_text('before', 30)}\n\n{generate_text('after', 30)}"
    assert surrounding_text in [row.text for row in rows]


def test_spans_end_at_graph_branches(spark):
    texts = ["a b c d e f g", "a b c d e f g", "x c d e f g y"]
    assert collect_sorted_rows(
        find_repeated_spans(create_documents_df(spark, texts), window=3)
    ) == [
        (1, 0, 4, 0, 0),
        (1, 2, 7, 0, 2),
        (2, 1, 6, 0, 2),
    ]


def test_span_verification_rejects_hash_collisions(spark):
    texts_df = create_documents_df(spark, ["a b c", "x y z", "q x y z"]).select(
        "doc_id", "text"
    )
    candidates_df = frame(
        spark, "doc_id long, start int, end int", [(0, 0, 3), (1, 0, 3), (2, 1, 4)]
    )
    assert collect_sorted_rows(verify_spans(candidates_df, texts_df)) == [
        (2, 1, 4, 1, 0)
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_spans(no_docs).collect() == []
