from __future__ import annotations

import random
from itertools import combinations

import pytest

from pawtally.llm import jaccard_join
from pawtally.llm.jaccard_join import jaccard_components, jaccard_links
from pawtally.llm.queries import similar_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS_BY_ID,
    create_documents_df,
    split_lowercase_words,
    generate_text,
)
from tests.support import collect_sorted_rows


def build_shingle_sets(texts: dict, width: int) -> dict[int, frozenset]:
    words_by_id = {
        doc_id: split_lowercase_words(text) for doc_id, text in sorted(texts.items())
    }
    return {
        doc_id: frozenset(zip(*(words[i:] for i in range(min(width, len(words))))))
        for doc_id, words in words_by_id.items()
    }


def compute_expected_pairs(shingle_sets: dict, percent: int) -> list[tuple]:
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    pairs = (
        (a, b, n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for a, b, n in overlaps
        if n
    )
    return [pair for pair in pairs if 100 * pair[2] >= percent * pair[3]]


def compute_expected_components(
    texts: dict, width: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets = build_shingle_sets(texts, width)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, *_ in compute_expected_pairs(shingle_sets, percent):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    ]


def generate_near_duplicate_texts(seed: int, count: int) -> list[str]:
    """Generate texts by applying 0-4 random insertions, replacements or deletions to earlier ones."""
    rng = random.Random(seed)
    texts = [generate_text(n, 60, 40).split() for n in range(3)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(5)):
            start = rng.randrange(len(words))
            words[start : start + rng.randrange(3)] = generate_text(
                rng.random(), rng.randrange(3), 40
            ).split()
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, count)]


def test_sample_components_match_brute_force(spark, sample_dir, sample_texts):
    assert collect_sorted_rows(
        similar_documents(spark, sample_dir)
    ) == compute_expected_components(sample_texts)


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs):
    assert collect_sorted_rows(
        jaccard_components(odd_docs)
    ) == compute_expected_components(EDGE_CASE_TEXTS_BY_ID)


@pytest.mark.parametrize(("width", "percent"), [(3, 80), (1, 95)])
def test_finds_transitive_matches_near_threshold_with_small_blocks(
    spark, width, percent
):
    texts = generate_near_duplicate_texts(width, 200)
    actual_df = jaccard_components(
        create_documents_df(spark, texts), width, percent, block_shingles=3000
    )
    expected = compute_expected_components(dict(enumerate(texts)), width, percent)
    assert (
        collect_sorted_rows(actual_df) == expected
        and 5 < len({row[2] for row in expected}) < 150
    )


def test_links_all_similar_distinct_sets_with_inclusive_threshold(spark):
    boundary_text = generate_text("tie", 11)
    texts = [
        *generate_near_duplicate_texts(0, 150),
        boundary_text,
        " ".join(boundary_text.split()[:9]),
        " ".join(boundary_text.split()[3:]),
    ]
    shingle_sets = build_shingle_sets(dict(enumerate(texts)), 2)
    canonical_ids = {}
    for doc_id, shingles in shingle_sets.items():
        canonical_ids.setdefault(shingles, doc_id)
    duplicate_links = [
        (canonical_ids[s], i, len(s), len(s)) for i, s in shingle_sets.items()
    ]
    links = compute_expected_pairs(
        {doc_id: s for s, doc_id in canonical_ids.items()}, 80
    )

    actual = collect_sorted_rows(
        jaccard_links(create_documents_df(spark, texts), 2, block_shingles=3000)
    )
    assert actual == sorted(
        links + [link for link in duplicate_links if link[0] != link[1]]
    )
    assert [link for link in actual if link[0] >= 150] == [(150, 151, 8, 10)]


def test_scales_linearly_on_near_duplicates_and_boilerplate(spark, monkeypatch):
    block_sizes = []
    original_map_batches = jaccard_join.map_batches

    def record_block_sizes(df, *args):
        if "members" in df.columns:
            block_sizes.extend(len(row.members) for row in df.collect())
        return original_map_batches(df, *args)

    monkeypatch.setattr(jaccard_join, "map_batches", record_block_sizes)
    near_duplicates = [f"{generate_text('page', 100)} visit{i}" for i in range(1500)]
    boilerplate_texts = [
        f"{generate_text('template', 150)} {generate_text(i, 40)}" for i in range(1500)
    ]
    actual = collect_sorted_rows(
        jaccard_components(
            create_documents_df(spark, near_duplicates + boilerplate_texts)
        )
    )
    assert [row[2] for row in actual] == [0] * 1500 + list(range(1500, 3000))
    assert sum(block_sizes) < 1600 and max(block_sizes) < 100


def test_handles_empty_input(no_docs):
    assert jaccard_components(no_docs).collect() == []
