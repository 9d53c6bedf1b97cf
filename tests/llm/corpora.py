"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row words cuts kept count size bucket group pool copy copies host origin stratum parts ids rules
    hash slice shard slot part cell rank score content placed n_removed n_words signature position
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in split_words(text)]


def generate_text(seed: object, n_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], source: str = "web"
) -> DataFrame:
    return frame(
        spark,
        DOCUMENT_SCHEMA,
        [(i, text, "en", source, None) for i, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, "a.b")}
    return df.withColumns({**extra_columns, "tags": create_map(lit("k"), lit(1))})


_SHARED_TEXT = generate_text("shared", 60)
_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "Two words",
    "two\tWORDS\n",
    "Émile émile \u212a k \U0001f600 no\u00a0break\u2028line\x85next\x1cfield \x00",
    "é\u0301 \u0301e ΟΔΟΣ Σ <|endoftext|> it's 'll 123 # * $ % & | < >",
    "same line\nsame line\n\n \n \nsame line\r\nother\nsame line",
    " ".join(["again"] * 70),
    _SHARED_TEXT,
    _SHARED_TEXT,
    f"{generate_text('before', 30)}\n\n{_SHARED_TEXT}\t{generate_text('after', 30)}",
    f"  {_SHARED_TEXT} {_SHARED_TEXT}",
    generate_text("long", 60_000, 3000) + " " + _SHARED_TEXT,
]

EDGE_CASE_DOCUMENTS = [
    *(
        (i, text, ("en", "fr", None)[i % 3], ("b", "a", None, "É")[i % 4], None)
        for i, text in enumerate(_EDGE_CASE_TEXTS)
    ),
    (-(2**63), generate_text("lowest", 25), "en", "a", 0),
    (2**63 - 1, generate_text("lowest", 25), "en", "b", 0),
    (None, generate_text("no id", 30), None, None, None),
    *[(100, generate_text("repeated row", 30), "en", "a", 1)] * 3,
    (101, "a " + generate_text("same id", 30), "en", "a", 1),
    (101, "b " + generate_text("other text", 30), "en", "a", 1),
]

# Deduplicate by doc_id, keeping the row whose text sorts last.
EDGE_CASE_ROWS_BY_ID = {
    row[0]: row
    for row in sorted(EDGE_CASE_DOCUMENTS, key=lambda row: row[1] or "")
    if row[0] is not None
}
EDGE_CASE_TEXTS_BY_ID = {doc_id: row[1] for doc_id, row in EDGE_CASE_ROWS_BY_ID.items()}
