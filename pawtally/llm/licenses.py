"""License detection by sentence matching.

Each text is split into sentences, which are normalised and mapped to the IDs of the license
sentences they contain. Ordered rules are then matched against the ID sequence (German, Manabe and
Inoue, "A sentence-matching method for automatic license identification", ASE 2010). Clauses only
match when they are consecutive and in order, and unrecognised legal wording is reported as
unknown. The scan runs in a single pass with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from pawtally.functions.arrays import let
from pawtally.llm.license_catalog import (
    ALTERED_TEXT_PATTERN,
    CATEGORIES,
    CONDITION_KEYWORDS,
    LICENSE_KEYWORDS,
    OBLIGATION_PATTERN,
    NEGATED_GRANT_PATTERN,
    EQUIVALENT_PHRASES,
    RESTRICTION_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
)
from pawtally.operators.columns import with_column_evaluated_once

# Sentence IDs for unrecognised legal wording. CONDITION marks wording that may restrict rights.
UNKNOWN, CONDITION = "?", "!"
_NON_LICENSE_ID = "-"

# Sentence IDs that can remain unmatched without making a license's permissions ambiguous.
_IGNORABLE_IDS_PATTERN = r"\A(?:<(?:\?|-|as_is)>)*+\z"
_PERMISSIVE_CATEGORIES = ("public_domain", "permissive")

# A tag such as "License: MIT" is terminated by the end of the line.
_TAG_LINE_PATTERN = r"(?i)licen[cs]e(?:-identifier)?:[ \t]*\S.*"

# Terminal punctuation outside abbreviations, or a line with no words (licenses are hard-wrapped).
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\b(?:[vV]|Inc|Ltd|Corp|Co)\.)[\"')]*+\s|\n[^\p{L}\p{N}\n]*+\n"
)
_HAS_WORD_PATTERN = r"\p{L}{2}"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect the licenses declared anywhere in each document's text.

    Returns ``doc_id``, the sorted ``licenses``, their most restrictive ``category``, ``sentences``
    (the IDs of the legal sentences, in order) and ``n_unknown`` (how many of those IDs mark
    unrecognised wording). If no license matches, the category is "unknown" when the text has any
    legal sentence and "none" otherwise, including for null or empty text.

    Classification is conservative. Every license in a notice counts, including "or" alternatives.
    A permissive or public domain category becomes "unknown" if a known sentence is altered, a
    grant is negated or restricted, or a condition is not part of any matched license.

    Texts are never truncated. Each input row produces one output row, including duplicates and
    rows with a null ID, so empty input returns no rows. Other columns are ignored.
    """
    text = col("text")
    delimited_text = regexp_replace(text, _TAG_LINE_PATTERN, "$0\n\n")
    sentences = split(
        when(_contains_any_keyword(text, LICENSE_KEYWORDS), delimited_text).otherwise(
            ""
        ),
        _SENTENCE_END_PATTERN,
    )
    normalised = transform(
        F.filter(sentences, lambda sentence: sentence.rlike(_HAS_WORD_PATTERN)),
        lambda sentence: when(
            _contains_any_keyword(sentence, LICENSE_KEYWORDS + CONDITION_KEYWORDS),
            normalise_sentence(sentence),
        ),
    )
    scanned = with_column_evaluated_once(
        docs.select("doc_id", "text"),
        "ids",
        flatten(transform(normalised, _extract_sentence_ids)),
    )
    legal_ids = array_remove("ids", _NON_LICENSE_ID)
    scanned = with_column_evaluated_once(
        scanned, "rules", when(size(legal_ids) > 0, _match_rules(col("ids")))
    )

    matched_rules = col("rules.matched")
    strictest_category = coalesce(
        *(
            when(array_contains(matched_rules.category, category), category)
            for category in reversed(CATEGORIES)
        )
    )
    license_names = coalesce(matched_rules.license, array())
    is_ambiguous = strictest_category.isin(*_PERMISSIVE_CATEGORIES) & ~col(
        "rules.left"
    ).rlike(_IGNORABLE_IDS_PATTERN)
    unknown_ids = F.filter(
        legal_ids, lambda sentence_id: sentence_id.isin(UNKNOWN, CONDITION)
    )
    fallback_category = when(size(legal_ids) > 0, "unknown").otherwise("none")
    return scanned.select(
        "doc_id",
        sort_array(array_distinct(license_names)).alias("licenses"),
        coalesce(when(~is_ambiguous, strictest_category), fallback_category).alias(
            "category"
        ),
        legal_ids.alias("sentences"),
        size(unknown_ids).cast("long").alias("n_unknown"),
    )


def normalise_sentence(sentence: Column) -> Column:
    """Lowercase, strip punctuation, comment markers and line breaks, and canonicalise phrases."""
    stripped = regexp_replace(
        lower(sentence), r"(?<!\d)\.|\.(?!\d)|[^\p{L}\p{N}.]", " "
    )
    cleaned = trim(regexp_replace(stripped, " +", " "))
    return reduce(
        lambda text, rule: regexp_replace(text, *rule), EQUIVALENT_PHRASES, cleaned
    )


def _contains_any_keyword(text: Column, keywords: tuple[str, ...]) -> Column:
    return text.rlike("(?i)" + "|".join(keywords).replace(" ", r"\W+"))


def _extract_sentence_ids(sentence: Column) -> Column:
    """Return the IDs in a normalised sentence, in order. Headings and lists can match several."""
    positions = (
        struct(
            regexp_instr(sentence, lit(rf"\b{pattern}(?![\w.])")).alias("place"),
            lit(sentence_id).alias("id"),
        )
        for sentence_id, pattern in SENTENCE_PATTERNS.items()
    )
    matched_ids = sort_array(
        F.filter(array(*positions), lambda match: match.place > 0)
    ).id

    def flag_unknown_wording(ids: Column) -> Column:
        """Add a CONDITION or UNKNOWN marker for restrictive, altered or unrecognised wording."""
        has_condition = sentence.rlike(f"{RESTRICTION_PATTERN}|{ALTERED_TEXT_PATTERN}")
        fallback_id = when(
            sentence.rlike(f"{RESTRICTION_PATTERN}|{OBLIGATION_PATTERN}"), CONDITION
        ).otherwise(UNKNOWN)
        flagged_ids = when(has_condition, array_append(ids, CONDITION)).otherwise(ids)
        return when(size(ids) > 0, flagged_ids).otherwise(array(fallback_id))

    return (
        when(sentence.isNull(), lit([_NON_LICENSE_ID]))
        .when(sentence.rlike(NEGATED_GRANT_PATTERN), lit([CONDITION]))
        .otherwise(let(matched_ids, flag_unknown_wording))
    )


def _match_rules(ids: Column) -> Column:
    """Apply the rules in order, returning the ``matched`` rules and unconsumed IDs (``left``)."""

    def encode_ids(sentence_ids: str) -> str:
        return "".join(f"<{sentence_id}>" for sentence_id in sentence_ids.split())

    rules = array(
        *(
            struct(
                lit(rule.license).alias("license"),
                lit(rule.category).alias("category"),
                lit(encode_ids(rule.sentences)).alias("sequence"),
            )
            for rule in RULES
        )
    )

    def build_state(remaining: Column, matched: Column) -> Column:
        return struct(remaining.alias("left"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = replace(acc.left, rule.sequence, lit(encode_ids(_NON_LICENSE_ID)))
        next_state = build_state(remaining, array_append(acc.matched, rule))
        return when(acc.left.contains(rule.sequence), next_state).otherwise(acc)

    sequence = concat(lit("<"), array_join(ids, "><"), lit(">"))
    return aggregate(rules, build_state(sequence, F.slice(rules, 1, 0)), apply_rule)
