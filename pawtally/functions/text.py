"""Keyword matching, slug tokenization and label mapping."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    lit,
    split,
    translate,
    when,
)


@dataclass(frozen=True)
class KeywordRule:
    """A case-sensitive ``LIKE`` pattern with an optional exclusion pattern, ``unless``."""

    pattern: str
    unless: str | None = None

    def matches(self, text: Column) -> Column:
        is_match = text.like(self.pattern)
        return is_match & ~text.like(self.unless) if self.unless else is_match


def matches_any(text: Column, rules: Iterable[KeywordRule]) -> Column:
    """Check whether the text matches at least one rule. Null text gives false."""
    return text.isNotNull() & reduce(
        operator.or_, (rule.matches(text) for rule in rules)
    )


def ascii_lower(column: Column | str) -> Column:
    """Lowercase ASCII letters only, unlike ``lower``, which maps e.g. the Kelvin sign to ``k``."""
    return translate(column, ascii_uppercase, ascii_lowercase)


def split_slug(slug: Column | str) -> Column:
    return split(slug, "-")


def slug_terms(slug: str, gif_id: str) -> Column:
    """Return a slug's distinct, non-empty terms, excluding the GIF's own id."""
    return array_except(split_slug(slug), array(lit(""), gif_id))


def map_labels(column: str, labels: Mapping[str, str]) -> Column:
    """Look up column values in a small label mapping. Unmapped values become null."""
    return coalesce(*(when(col(column) == old, new) for old, new in labels.items()))
