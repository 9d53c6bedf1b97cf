from __future__ import annotations

import random
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pytest

from pawtally.llm import near_duplicates, parcels
from pawtally.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from pawtally.llm.queries import near_duplicate_documents
from pawtally.llm.signatures import Screen, SignatureIndex, sketch_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS_BY_ID,
    create_documents_df,
    split_lowercase_words,
    generate_text,
)
from tests.support import collect_sorted_rows


def compute_expected_groups(texts: dict[int, str | None], width: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_lowercase_words(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {" ".join(words[start : start + width]) for start in starts}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        if shingles_a and 0.8 <= len(shingles_b) / len(shingles_a) <= 1.25:
            overlap = len(shingles_a & shingles_b)
            if 100 * overlap >= 80 * (len(shingles_a) + len(shingles_b) - overlap):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingles[i]), min(groups[i]), i == min(groups[i]))
        for i in sorted(texts)
    ]


def estimate_pass_rate(union: int, own: int) -> float:
    """Return the screen's pass rate for random set pairs.

    Each pair has ``union`` distinct elements, and each set has ``own`` elements the other lacks.
    """
    screen = Screen(SignatureIndex(), 80)
    rng = np.random.default_rng(0)
    rows = np.arange(100)
    unions = rng.integers(0, 2**64, (len(rows), union), np.uint64)
    left = sketch_sets(list(unions[:, own:]), screen.index)
    right = sketch_sets(list(unions[:, :-own]), screen.index)
    return len(screen.apply(left, rows, right, rows)[0]) / len(rows)


def test_sample_groups_match_brute_force(spark, sample_dir, sample_texts):
    expected = compute_expected_groups(sample_texts, 2)
    assert collect_sorted_rows(near_duplicate_documents(spark, sample_dir)) == expected


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs):
    assert collect_sorted_rows(
        near_duplicate_groups(odd_docs)
    ) == compute_expected_groups(EDGE_CASE_TEXTS_BY_ID, 5)


def test_finds_matches_near_threshold_in_skewed_buckets(
    spark, as_if_large, monkeypatch
):
    """Most texts share most words, so a match rarely involves a bucket's first member."""
    monkeypatch.setattr(parcels, "BUCKET_ENTRIES", 5000)
    rng = random.Random(1)
    common = generate_text("common", 40)
    texts = [f"{common} {generate_text(seed, 6)}" for seed in range(80)]
    texts += [f"{common} {' '.join(rng.sample(ascii_lowercase, 12))}" for _ in range(9)]
    threshold_prefix = generate_text("edge", 8)
    texts += [
        f"{threshold_prefix} a",
        f"{threshold_prefix} b",
        f"{threshold_prefix} c d",
    ]

    expected = compute_expected_groups(dict(enumerate(texts)), 1)
    groups_df = near_duplicate_groups(
        create_documents_df(spark, texts).repartition(4), 1, block_rows=16
    )
    assert collect_sorted_rows(groups_df) == expected
    assert [row[2] for row in expected[-3:]] == [89, 89, 91]
    assert not all(is_retained for *_, is_retained in expected[80:89])


def group_and_count_comparisons(
    spark, monkeypatch, texts: list[str]
) -> tuple[int, list[tuple]]:
    """Group the texts and return the number of sketch comparisons and the resulting groups."""
    comparisons = spark.sparkContext.accumulator(0)

    class CountingScreen(Screen):
        def apply(self, left, i, right, j):
            comparisons.add(len(i))
            return Screen.apply(self, left, i, right, j)

    monkeypatch.setattr(near_duplicates, "Screen", CountingScreen)
    groups = collect_sorted_rows(
        near_duplicate_groups(create_documents_df(spark, texts))
    )
    return comparisons.value, groups


def test_templated_pages_need_less_than_one_comparison_per_key(spark, monkeypatch):
    """Half have too much unique text to match any page, and half too much to match each other."""
    texts = [
        f"{generate_text('template', 150)} {generate_text(i, 40 if i % 2 else 25)}"
        for i in range(3000)
    ]
    comparisons, groups = group_and_count_comparisons(
        spark, monkeypatch, [*texts, texts[7] + " again"]
    )
    assert [row[2] for row in groups] == [*range(3000), 7]
    assert comparisons < len(texts) * len(SignatureIndex().key_symbols()) / 2


def test_no_pair_is_compared_twice_when_counts_cannot_prune_candidates(
    spark, monkeypatch
):
    passages = [generate_text(seed, 40) for seed in range(24)]
    texts = [
        f"{generate_text('template', 150)} {a} {b}"
        for a, b in combinations(passages, 2)
    ]
    texts += [text + " again" for text in texts[200:210]]
    comparisons, groups = group_and_count_comparisons(spark, monkeypatch, texts)
    assert groups == compute_expected_groups(dict(enumerate(texts)), 5)
    assert comparisons < len(texts) ** 2


def test_finds_pairs_when_first_bucket_member_is_unrelated(spark):
    """One-bit keys put half the texts in each bucket, so the block comparison must find matches."""
    texts = [generate_text(seed, 50) for seed in range(20)]
    texts += [f"{generate_text(seed % 3, 3000, 10**9)} end{seed}" for seed in range(30)]
    one_bit_index = SignatureIndex(chunks=1, chunk_symbols=2, chunk_errors=1, bits=1)
    groups_df = near_duplicate_groups(
        create_documents_df(spark, texts), index=one_bit_index, block_rows=4
    )
    assert collect_sorted_rows(groups_df) == compute_expected_groups(
        dict(enumerate(texts)), 5
    )


@pytest.mark.parametrize("index", [SignatureIndex(), SignatureIndex(5, 7, 2, 4)])
def test_signatures_within_max_distance_share_a_key(index):
    rng = np.random.default_rng(0)
    left = rng.integers(0, 2**index.bits, (300, index.symbols), np.uint8)
    right = left.copy()
    for row in right:
        # Worst case: all but one of the chunks exceed the error limit by one.
        size, errors = index.chunk_symbols, index.chunk_errors + 1
        positions = [
            c * size + rng.choice(size, errors, replace=False)
            for c in range(index.chunks)
        ]
        row[rng.permutation(np.concatenate(positions))[: index.max_distance]] ^= 1
    key_matches = index.keys(left) == index.keys(right)
    assert index.are_close(left, right).all() and key_matches.any(axis=1).all()


@pytest.mark.parametrize("union", [10, 200, 20_000])
def test_screen_has_no_false_negatives_at_threshold(union):
    assert estimate_pass_rate(union, own=union // 10) == 1


def test_screen_rejects_overlapping_pairs_just_below_threshold():
    assert estimate_pass_rate(union=200, own=25) < 0.02


@pytest.mark.parametrize("union", [10, 1000])
def test_signature_distances_are_binomial(union):
    index = SignatureIndex()
    rng = np.random.default_rng(union)
    sets = [rng.integers(0, 2**64, union, np.uint64) for _ in range(600)]
    own = union // 10
    left = index.sign([s[own:] for s in sets])
    right = index.sign([s[:-own] for s in sets])
    distances = np.count_nonzero(left != right, axis=1)
    assert distances.mean() == pytest.approx(0.2 * index.symbols, rel=0.03)
    assert distances.std() == pytest.approx((0.16 * index.symbols) ** 0.5, rel=0.15)


def test_index_layout_is_derived_from_similarity_threshold():
    assert SignatureIndex.for_similarity(0.8) == SignatureIndex()
    assert SignatureIndex.for_similarity(0.5).miss_chance(0.5) < 1e-6


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []
