from __future__ import annotations

import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from pawtally.llm import parcels
from pawtally.llm.bloom import LogFrequencyCode
from pawtally.llm.language_model import (
    ModelSettings,
    score_documents,
    train_language_model,
)
from pawtally.llm.queries import document_likelihoods
from tests.llm.corpora import (
    EDGE_CASE_TEXTS_BY_ID,
    create_documents_df,
    split_lowercase_words,
    generate_text,
)
from tests.support import settings, collect_sorted_rows

END_TOKEN = None


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    """Return the n-gram ending at each token, prefixed by its order. Leading ones may be shorter."""
    tokens = [END_TOKEN, *split_lowercase_words(text), END_TOKEN]
    return [
        (order, *tokens[max(end - order, 0) : end]) for end in range(2, len(tokens) + 1)
    ]


def compute_expected_scores(
    training_texts, texts: dict[int, str | None], order: int = 2
) -> list[tuple]:
    """Compute the expected `score_documents` rows for a model with exact n-gram counts."""
    counts = Counter(
        g
        for text in training_texts
        for n in range(order)
        for g in extract_ngrams(text, n + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if ngram[0] == 1]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
    defaults = ModelSettings()
    rows = []
    for doc_id, text in sorted(texts.items()):
        token_counts = [counts[ngram] for ngram in extract_ngrams(text, 1)]
        probs = unigram_probs = [
            (count + 0.5) / smoothed_total for count in token_counts
        ]
        for n in range(2, order + 1):
            context_counts = [
                counts[ngram]
                for ngram in [(1, END_TOKEN), *extract_ngrams(text, n - 1)]
            ]
            weights = [
                defaults.max_weight * c / (c + defaults.half_weight_count)
                for c in context_counts
            ]
            terms = zip(extract_ngrams(text, n), context_counts, weights, probs)
            probs = [
                w * counts[g] / max(c, 1) + (1 - w) * lower_order_prob
                for g, c, w, lower_order_prob in terms
            ]
        scores = (sum(map(log10, values)) for values in (unigram_probs, probs))
        rows.append((doc_id, len(token_counts), sum(map(bool, token_counts)), *scores))
    return rows


def assert_scores_close(
    actual: list[tuple], expected: list[tuple], tolerance_per_token: float
):
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )
    total_error = sum(abs(a[4] - b[4]) for a, b in zip(actual, expected))
    assert total_error <= tolerance_per_token * sum(row[1] for row in expected)


def test_sample_scores_approximate_exact_count_model(spark, sample_dir, sample_texts):
    held_out_ids = {i for i in sample_texts if zlib.crc32(str(i).encode()) % 5 == 1}
    training_texts = [text for i, text in sample_texts.items() if i not in held_out_ids]
    rows = collect_sorted_rows(document_likelihoods(spark, sample_dir))
    assert {row[0] for row in rows if row[1]} == held_out_ids
    assert {row[4] for row in rows} == {
        sum(len(extract_ngrams(text, 1)) for text in training_texts)
    }
    actual = [(row[0], *row[2:4], *row[5:]) for row in rows]
    assert_scores_close(
        actual, compute_expected_scores(training_texts, sample_texts), 0.02
    )


@pytest.mark.parametrize("fan_out", [2, 1000])
def test_scores_are_unchanged_when_model_exceeds_broadcast_limit(
    spark, as_if_large, monkeypatch, fan_out
):
    """Fine quantization and a large Bloom filter give exact counts, so this also tests smoothing."""
    monkeypatch.setattr(parcels, "BUCKET_ENTRIES", 200)
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr("pawtally.llm.language_model.CHUNK_BYTES", 1000)
    texts = [generate_text(seed, seed % 20, vocabulary=12) for seed in range(60)] + [
        "never seen"
    ]
    docs_df = create_documents_df(spark, texts).repartition(3)
    exact_settings = ModelSettings(order=3, code=LogFrequencyCode(1.01, 512))
    model = train_language_model(docs_df.filter("doc_id < 50"), exact_settings)
    broadcast_scores = collect_sorted_rows(score_documents(docs_df, model))
    assert model.shard_count > 1
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        for fraction in (0, 0.5):
            broadcast_limit = fraction * sum(row.size for row in model.shards.collect())
            assert (
                collect_sorted_rows(score_documents(docs_df, model, broadcast_limit))
                == broadcast_scores
            )
    assert_scores_close(
        broadcast_scores,
        compute_expected_scores(texts[:50], dict(enumerate(texts)), 3),
        1e-9,
    )


def test_model_learns_word_order(spark):
    def generate_markov_sequence(seed: int) -> list[str]:
        rng, state, words = random.Random(seed), 0, []
        for _ in range(200):
            state = (state * 7 + rng.randrange(3)) % 100
            words.append(f"w{state}")
        return words

    model = train_language_model(
        create_documents_df(
            spark, [" ".join(generate_markov_sequence(seed)) for seed in range(100)]
        )
    )
    held_out = generate_markov_sequence(1000)
    texts = [
        " ".join(held_out),
        " ".join(random.Random(0).sample(held_out, len(held_out))),
    ]
    original, shuffled = sorted(
        score_documents(create_documents_df(spark, texts), model).collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        original.score > original.base_score + 100
        and shuffled.score < shuffled.base_score
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    code = LogFrequencyCode()
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    counts = np.append(rng.zipf(2, 50_000), np.zeros(50_000, np.int64))
    bloom_filter = code.build(keys[:50_000], counts[:50_000])
    levels = code.read(bloom_filter, keys)
    assert (levels >= code.quantise(counts)).all()
    assert (levels > code.quantise(counts)).mean() < 0.006
    assert code.typical_counts(code.quantise(counts)) == pytest.approx(counts, rel=0.23)


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs):
    actual = collect_sorted_rows(
        score_documents(odd_docs, train_language_model(odd_docs))
    )
    assert_scores_close(
        actual,
        compute_expected_scores(EDGE_CASE_TEXTS_BY_ID.values(), EDGE_CASE_TEXTS_BY_ID),
        0.03,
    )


@pytest.mark.parametrize("limit", [-1, 1])
def test_handles_empty_input(spark, no_docs, limit):
    model = train_language_model(no_docs)
    assert score_documents(no_docs, model, limit).collect() == []
    scored_df = score_documents(create_documents_df(spark, ["a"]), model, limit)
    assert collect_sorted_rows(scored_df) == [(0, 2, 0, 0.0, 0.0)]
