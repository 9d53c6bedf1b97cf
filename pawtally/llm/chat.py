r"""Format conversations as training text that is verified to parse back into the same turns.

The grammar, with the default template::

    conversation = turn*
    turn         = "### " label ": " content "</turn>" "\n"

Content never contains "###" or "</turn>". Within it, a backslash escapes a following "#", "/" or
backslash; any other backslash is literal.

Each turn is rendered, parsed and compared with its source. Stricter escaping is applied only if the
round trip fails, so most text, including most backslashes in code, reaches the model unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    floor,
    format_string,
    initcap,
    lit,
    lower,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
)

from pawtally.operators.columns import with_column_evaluated_once

_ESCAPE = "\\"
_LABEL = "[A-Z][a-z]*|0x(?:[0-9A-F]{2})*+"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters. A delimiter in a text is escaped by a backslash after its first character."""

    opening: str = "###"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        if any(
            len(delimiter) < 2 or _ESCAPE in delimiter for delimiter in self._controls
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def _controls(self) -> tuple[str, str]:
        return self.opening, self.closing

    def header(self, role: Column) -> Column:
        """Build a turn header. Roles matching ``[a-z]+`` are capitalised; others are hex-encoded."""
        is_plain = role.rlike(r"\A[a-z]+\z")
        label = when(is_plain, initcap(role)).otherwise(concat(lit("0x"), F.hex(role)))
        return concat(lit(f"{self.opening} "), label, lit(": "))

    def render(self, role: Column, content: Column) -> Column:
        return concat(self.header(role), content, lit(f"{self.closing}\n"))

    def escapings(self, text: Column) -> list[Column]:
        """Return the text verbatim, with delimiters escaped, and with backslashes also escaped."""
        starts = "|".join(
            f"{_escape_regex(c[0])}(?={_escape_regex(c[1:])})" for c in self._controls
        )
        backslash_escaped = replace(text, lit(_ESCAPE), lit(2 * _ESCAPE))
        return [
            text,
            *(
                regexp_replace(source, starts, r"$0\\")
                for source in (text, backslash_escaped)
            ),
        ]

    def unescape(self, content: Column) -> Column:
        escapable_chars = _escape_regex(
            _ESCAPE + "".join(delimiter[1] for delimiter in self._controls)
        )
        return regexp_replace(content, rf"\\([{escapable_chars}])", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse each turn into ``(role, text)``, returning null for anything malformed."""
        header = rf"\A{_escape_regex(self.opening)} ({_LABEL}): "
        delimiters = "|".join(map(_escape_regex, self._controls))

        def parse_turn(turn: Column) -> Column:
            label = regexp_extract(turn, header, 1)
            content = regexp_replace(turn, header, "")
            decoded_role = unhex(substr(label, lit(3))).cast("string")
            role = when(label.startswith("0x"), decoded_role).otherwise(lower(label))
            parsed = struct(role.alias("role"), self.unescape(content).alias("text"))
            return when((label != "") & ~content.rlike(delimiters), parsed)

        # Strip the final terminator instead of splitting on it. Any trailing text fails the parse.
        terminator = _escape_regex(f"{self.closing}\n")
        turns = split(regexp_replace(formatted, rf"{terminator}\z", ""), terminator)
        is_terminated = formatted.endswith(f"{self.closing}\n")
        return when(is_terminated, transform(turns, parse_turn))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render rows ``(conv_id, turn, role, text)`` as one text per conversation.

    Returns ``conv_id``, ``part``, ``formatted``, ``n_escaped`` (the number of escaped turns) and
    ``loss_spans``: the zero-based offset and length of each ``loss_role`` text in ``formatted``, in
    code points and in UTF-8 bytes. The full text is parsed again, and the job fails if the result
    differs from the source, which only an ambiguous template can cause.

    By default each conversation is one row with ``part`` 0. For conversations too large for a row,
    ``turns_per_part`` splits by turn number into separately rendered parts that can be concatenated.

    A null text or role is treated as empty, and texts are never truncated. Null turn numbers sort
    last, and ties are broken by role, then text. Duplicate rows are all rendered. Rows with a null
    ``conv_id`` are dropped, other columns are ignored, and empty input returns no rows.
    """
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        part.alias("part"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    role = col("role")
    content = col("content")
    source = struct("role", "text")

    def round_trips(candidate: Column) -> Column:
        return template.parse(template.render(role, candidate)).eqNullSafe(
            array(source)
        )

    def choose_escaping(candidate: Column, fallback: Column) -> Column:
        return when(round_trips(candidate), candidate).otherwise(fallback)

    verbatim, *fallbacks = template.escapings(col("text"))
    escaped = aggregate(array(*fallbacks[1:]), fallbacks[0], choose_escaping)
    turns = with_column_evaluated_once(
        turns, "content", choose_escaping(verbatim, escaped)
    )

    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        asc_nulls_last("turn"), source
    )
    preceding = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    rendered = template.render(role, content)
    span = []
    for unit, length in (("", F.length), ("byte_", octet_length)):
        start = zeroifnull(F.sum(length(rendered)).over(preceding)) + length(
            template.header(role)
        )
        span += [
            start.alias(f"{unit}start"),
            length(content).cast("long").alias(f"{unit}length"),
        ]
    turn_struct = struct(
        row_number().over(turn_window).alias("place"),
        rendered.alias("rendered"),
        _hash_turn(source).alias("source_digest"),
        when(role == loss_role, struct(*span)).alias("loss_span"),
    )
    conversations = (
        turns.withColumn("placed", turn_struct)
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_list("placed")).alias("turns"),
            count_if(content != col("text")).alias("n_escaped"),
        )
        .withColumn("formatted", concat_ws("", "turns.rendered"))
    )
    parsed_digests = transform(template.parse(col("formatted")), _hash_turn)
    matches_source = parsed_digests.eqNullSafe(col("turns.source_digest"))
    parse_error = raise_error(
        format_string("conversation %s does not parse back", "conv_id")
    )
    return conversations.select(
        "conv_id",
        "part",
        when(matches_source, col("formatted"))
        .otherwise(parse_error)
        .alias("formatted"),
        "n_escaped",
        array_compact("turns.loss_span").alias("loss_spans"),
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate
) -> Column:
    """Extract the loss spans from the ``formatted`` bytes, then unescape and concatenate them."""

    def extract_span(span: Column) -> Column:
        start = span.byte_start.cast("int")
        length = span.byte_length.cast("int")
        return template.unescape(substring(formatted, start + 1, length).cast("string"))

    return concat_ws("", transform(loss_spans, extract_span))


def _hash_turn(turn: Column) -> Column:
    """Hash a turn for comparison, so that a conversation's row stores each text only once."""
    return unhex(sha2(concat(F.hex(turn.role), lit(":"), turn.text), 256))


def _escape_regex(text: str) -> str:
    """Escape text so that it matches literally, including inside a character class."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
