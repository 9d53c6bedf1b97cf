from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pawtally.llm.packing import (
    Tiers,
    attention_cost,
    balance_steps,
    fill_windows,
    pack_sequences,
)
from pawtally.llm.queries import (
    TOKENIZER_FILE,
    packed_documents,
    summarize_packed_pieces,
)
from pawtally.llm.tokenizing import Encoder
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS_BY_ID,
    create_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows


def read_tokenizer_definition(filename: str = TOKENIZER_FILE) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text()


def assert_valid_packing(
    pieces: list, texts: dict[tuple[int, int], str | None]
) -> float:
    """Validate the packed pieces and return the padding ratio.

    Pieces must cover each ``(doc_id, copy)`` and fit in each sequence without gaps or overlaps.
    """
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id, piece.copy].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    assert by_document.keys() == texts.keys()

    encodings = tokenizer.encode_batch(
        [t or "" for t in texts.values()], add_special_tokens=False
    )
    for key, encoding in zip(texts, encodings):
        ids = np.array([*encoding.ids, 1], "<u4")
        offset = 0
        for piece in sorted(by_document[key], key=lambda piece: piece.start):
            assert (piece.start, piece.doc_tokens) == (
                offset,
                len(ids),
            ) and piece.length > 0
            assert piece.ids_crc32 == zlib.crc32(ids[offset : offset + piece.length])
            offset += piece.length
        assert offset == len(ids)

    total_capacity = 0
    for sequence_pieces in by_sequence.values():
        offset = 0
        for piece in sorted(sequence_pieces, key=lambda piece: piece.offset):
            assert piece.offset == offset
            offset += piece.length
        assert offset <= sequence_pieces[0].tier
        total_capacity += sequence_pieces[0].tier
    return 1 - sum(piece.length for piece in pieces) / total_capacity


def test_sample_is_fully_packed_with_low_padding(spark, sample_dir, sample_texts):
    pieces = packed_documents(spark, sample_dir).collect()
    assert (
        assert_valid_packing(pieces, {(i, 0): text for i, text in sample_texts.items()})
        < 0.003
    )
    assert len({piece.tier for piece in pieces}) >= 3


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs):
    texts = {
        (doc_id, 0): text
        for doc_id, text in EDGE_CASE_TEXTS_BY_ID.items()
        if doc_id != 101
    }
    texts |= {(100, copy): EDGE_CASE_TEXTS_BY_ID[100] for copy in (1, 2)}
    assert_valid_packing(
        summarize_packed_pieces(
            odd_docs.filter("doc_id IS DISTINCT FROM 101")
        ).collect(),
        texts,
    )

    first_pieces = summarize_packed_pieces(odd_docs).filter("start = 0").collect()
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS if row[0] is not None
    )


def test_multi_pool_packing_is_independent_of_input_partitioning(spark, as_if_large):
    docs_df = create_documents_df(spark, [generate_text(i, i % 37) for i in range(400)])
    tiers = Tiers((16, 64), 128)

    def pack_and_collect(df):
        sequences_df = pack_sequences(
            df, read_tokenizer_definition(), 1, tiers, pool_bytes=20_000
        )
        return collect_sorted_rows(sequences_df.drop("pieces"))

    sequences = pack_and_collect(docs_df.repartition(5))
    assert sequences == pack_and_collect(docs_df.coalesce(1))
    assert len({row[0] for row in sequences}) == len(sequences)
    num_pools = len({row[0] >> 32 for row in sequences})
    step_tokens = Counter()
    for _, tier, step_id, ids in sequences:
        step_tokens[step_id, tier] += len(ids) // 4
    assert (
        num_pools > 1
        and sum(tokens != 128 for tokens in step_tokens.values()) <= num_pools
    )


@given(st.lists(st.integers(1, 70), max_size=60))
def test_at_most_one_window_needs_padding(lengths):
    windows = fill_windows(lengths, Tiers((4, 8, 32), 64))
    gaps = [
        size - sum(p.length for p in w) for size, tier in windows.items() for w in tier
    ]
    assert min(gaps, default=0) >= 0 and sum(gap > 0 for gap in gaps) <= 1
    pieces = [piece for tier in windows.values() for window in tier for piece in window]
    tokens = [
        (row, pos)
        for length, row, start in pieces
        for pos in range(start, start + length)
    ]
    assert sorted(tokens) == [
        (row, pos) for row, n in enumerate(lengths) for pos in range(n)
    ]


def test_gaps_are_filled_from_shorter_tiers():
    windows = fill_windows([6, 2, 4, 9], Tiers((4, 8), 8))
    assert windows[8] == [[(8, 3, 0)], [(6, 0, 0), (2, 1, 0)]]
    assert windows[4] == [[(4, 2, 0)], [(1, 3, 8)]]


def test_attention_cost_is_balanced_across_steps():
    lengths = np.random.default_rng(0).lognormal(6, 1, 3000).astype(int) + 1
    steps = balance_steps(fill_windows(lengths.tolist(), Tiers())[2048], 8)
    costs = [sum(map(attention_cost, step)) for step in steps if len(step) == 8]
    assert max(costs) < 1.05 * min(costs)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name):
    encoder = Encoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    edge_cases = st.sampled_from(
        [*" \t\n\x0b\x1c\x85\u00a0\u0301\u0338'sΣİ1", "<|endoftext|>"]
    )
    text_strategy = st.lists(edge_cases | st.text(max_size=3), max_size=12).map("".join)

    @settings(deadline=None)
    @given(st.lists(text_strategy, min_size=1, max_size=5))
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_encodings_match()


def test_empty_input_returns_no_rows(no_docs):
    assert summarize_packed_pieces(no_docs).collect() == []
