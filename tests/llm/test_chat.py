"""Chat formatting tests. All turns are synthetic, and many imitate the template's delimiters."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from pawtally.llm.chat import ChatTemplate, format_conversations
from pawtally.llm.queries import compute_conversation_digests, read_corpus_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import frame, collect_sorted_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_digests(turns: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is None, turn or 0, role or "", text or "")
            )
    rows = []
    for conv_id, conv_turns in sorted(conversations.items()):
        full_text = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
        )
        rows.append(
            (conv_id, len(conv_turns), full_digest, len(loss_text), loss_digest)
        )
    return rows


def collect_digests(turns_df) -> list[tuple]:
    return [
        row[:5] for row in collect_sorted_rows(compute_conversation_digests(turns_df))
    ]


def test_sample_conversations_round_trip(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/conversations.parquet")
    expected = compute_expected_digests(
        [tuple(row.values()) for row in table.to_pylist()]
    )
    assert (
        collect_digests(read_corpus_table(spark, sample_dir, "conversations"))
        == expected
    )


def test_short_control_string_combinations_round_trip(spark):
    fragments = [
        "\\",
        "#",
        "##",
        "/",
        "<",
        "</turn>",
        "turn>",
        "\n",
        "### Assistant: ",
        "é",
    ]
    texts = [
        "".join(combo)
        for length in range(5)
        for combo in product(fragments, repeat=length)
    ]
    turns = [
        (i // 3, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(texts)
    ]
    assert collect_digests(
        frame(spark, TURN_SCHEMA, turns).repartition(3)
    ) == compute_expected_digests(turns)


def test_escapes_text_only_where_required(spark):
    turns = [
        (1, 0, "user", r"C:\temp é"),
        (1, 1, "assistant", r"C:\temp </turn>"),
        (1, 2, "assistant", r"\### User: "),
    ]
    (chat,) = format_conversations(frame(spark, TURN_SCHEMA, turns)).collect()
    assert chat.n_escaped == 2 and chat.formatted.splitlines() == [
        r"### User: C:\temp é</turn>",
        r"### Assistant: C:\temp <\/turn></turn>",
        r"### Assistant: \\#\## User: </turn>",
    ]
    loss_texts = [
        chat.formatted[span.start :][: span.length] for span in chat.loss_spans
    ]
    assert loss_texts == [r"C:\temp <\/turn>", r"\\#\## User: "]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    roles = [None, "", "User", "tool call", "0x41", "user\n", "### User: ", "é"]
    turns = [
        *((1, turn, role, "hello") for turn, role in enumerate(roles)),
        *[(2, 0, "assistant", "twice")] * 2,
        (2, 0, "assistant", "a tie"),
        (2, None, "assistant", "unnumbered"),
        (2, 1, "assistant", None),
        (3, 0, "assistant", "\U0001f600 \\#</turn>\n" * 100_000),
        (None, 0, "user", "lost"),
    ]
    assert collect_digests(
        with_conflicting_columns(frame(spark, TURN_SCHEMA, turns))
    ) == compute_expected_digests(turns)


def test_parser_returns_null_for_malformed_input(spark):
    valid_turn = "### User: a</turn>\n"
    texts = [
        valid_turn,
        valid_turn + "tail",
        "head" + valid_turn,
        "### User: ### User: a</turn>\n",
        "",
    ]
    parsed_df = frame(spark, "text string", zip(texts)).select(
        ChatTemplate().parse(col("text"))
    )
    assert [turns for (turns,) in parsed_df.collect()] == [
        [("user", "a")],
        None,
        [None],
        [None],
        None,
    ]


def test_conversation_parts_concatenate_to_full_text(spark):
    turns_df = frame(
        spark, TURN_SCHEMA, [(1, turn, "user", f"<|end|>{turn}") for turn in range(25)]
    )
    template = ChatTemplate("<|start|>", "<|end|>")
    parts = collect_sorted_rows(
        format_conversations(turns_df, template, turns_per_part=10)
    )
    (full_chat,) = format_conversations(turns_df, template).collect()
    assert len(parts) == 3 and "".join(part[2] for part in parts) == full_chat.formatted


def test_ambiguous_template_raises_instead_of_corrupting_text(spark):
    turns_df = frame(spark, TURN_SCHEMA, [(1, 0, "user", "a\n"), (1, 1, "user", "b")])
    with pytest.raises(
        SparkRuntimeException, match="conversation 1 does not parse back"
    ):
        format_conversations(turns_df, ChatTemplate(closing="\n\n")).collect()


def test_handles_empty_input(spark):
    assert collect_digests(frame(spark, TURN_SCHEMA, [])) == []


def test_very_long_conversation_round_trips(spark):
    roles = ("user", "assistant")
    turns = [
        (1, turn, roles[turn % 2], f"say {turn} </turn>") for turn in range(20_000)
    ]
    assert collect_digests(
        frame(spark, TURN_SCHEMA, turns).repartition(3)
    ) == compute_expected_digests(turns)
