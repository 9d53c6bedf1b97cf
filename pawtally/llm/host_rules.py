"""Document quality rules, with failures also aggregated by source host.

If most of a host's documents fail, the rest are likely poor too. But a small sample, such as two
failures in three documents, is weak evidence. So a beta prior is fitted to all hosts' failure rates
by the method of moments (Kleinman, "Proportions with extraneous variance", JASA 1973), and each
host is scored by its posterior mean: large hosts stay close to their observed rate, while small
hosts are shrunk towards the corpus rate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from pawtally.functions.arrays import let
from pawtally.llm.documents import (
    WORD_PATTERN,
    deduplicate_by_id,
    text_or_empty,
    exclude_by_ids,
    extract_words,
)
from pawtally.operators.columns import with_column_evaluated_once
from pawtally.workspace import materialize

_SYMBOL_PATTERN = r"[#*$%&|<>]"

# The prior's effective sample size, in documents. The lower bound stops a single failure from
# rejecting a host in a mostly good corpus; the upper bound lets a large host's own data dominate.
_PRIOR_STRENGTH_BOUNDS = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Document and host thresholds. Percentages are relative to a document's word or line count."""

    min_words: int = 10
    max_repeat_percent: int = 20
    repeat_window: int = 5
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    mean_word_length: tuple[int, int] = (2, 15)
    max_host_failure_rate: float = 0.5

    def base_rules(self) -> dict[str, Column]:
        """Return failure conditions that reject a document and count against its host."""
        n_words = col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
        }

    def warning_rules(self) -> dict[str, Column]:
        """Return failure conditions that only count against the host, as good text can fail them."""
        n_words, (min_length, max_length) = col("n_words"), self.mean_word_length
        return {
            "symbols": 100 * col("n_symbols") > self.max_symbol_percent * n_words,
            "dup_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * col("n_lines"),
            "word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def extract_domain(url: Column | str) -> Column:
    """Return a URL's lower-case host without ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.|\.$", "")


def evaluate_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Mark each document as kept unless it fails a base rule or its ``host`` is rejected.

    Returns ``doc_id``, ``host``, the `compute_text_metrics` columns, ``failed_rules``,
    ``base_failed``, ``host_failure_rate``, ``host_rejected`` and ``kept``. Other columns are
    ignored. Texts are read once, in full, and never shuffled.

    A null or empty text has no words and fails. A value exactly at a threshold passes. A document
    without a host is evaluated on its own metrics only. Rows with a null id are dropped, and
    duplicate ids keep the text that sorts last. Empty input returns no rows.
    """
    texts = (
        deduplicate_by_id(docs)
        .select("doc_id", host, "text")
        .toDF("doc_id", "host", "text")
    )
    base_rules = rules.base_rules()
    all_rules = base_rules | rules.warning_rules()
    failures = [when(failed, name) for name, failed in all_rules.items()]
    doc_metrics = materialize(
        compute_text_metrics(texts, rules.repeat_window)
    ).withColumns(
        {
            "failed_rules": array_compact(array(*failures)),
            "base_failed": greatest(*base_rules.values()),
        }
    )
    # Both sides are materialized, so AQE can broadcast the hosts or split a skewed partition.
    host_stats = materialize(evaluate_hosts(doc_metrics, rules.max_host_failure_rate))
    host_rejected = coalesce("host_rejected", lit(False))
    return doc_metrics.join(host_stats, "host", "left").select(
        *doc_metrics.columns,
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
        (~col("base_failed") & ~host_rejected).alias("kept"),
    )


def drop_rejected(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that `evaluate_documents` marks as kept, unchanged."""
    docs = deduplicate_by_id(docs)
    return exclude_by_ids(
        docs, evaluate_documents(docs, host, rules).filter(~col("kept"))
    )


def evaluate_hosts(doc_metrics: DataFrame, max_failure_rate: float) -> DataFrame:
    """Count total and failed documents per host, and flag hosts by their smoothed failure rate."""
    has_failed = size("failed_rules") > 0
    counts = (
        doc_metrics.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), count_if(has_failed).alias("failed"))
    )
    alpha, beta = fit_beta_prior(counts)
    rate = (col("failed") + alpha) / (col("documents") + alpha + beta)
    return counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def fit_beta_prior(counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's ``(alpha, beta)`` from the overdispersion of host failure rates."""
    n = col("documents").cast("double")
    failed = col("failed").cast("double")
    n_hosts, n_docs, n_failed, squared_sizes, squared_rates = counts.agg(
        F.count("*"), F.sum(n), F.sum(failed), F.sum(n * n), F.sum(failed * failed / n)
    ).first()
    mean = n_failed / n_docs if n_hosts else 0.0
    min_strength, strength = _PRIOR_STRENGTH_BOUNDS
    if 1 < n_hosts < n_docs and 0 < mean < 1:
        chi_square = (squared_rates - n_docs * mean**2) / (mean * (1 - mean))
        correlation = (chi_square - (n_hosts - 1)) / (
            n_docs - squared_sizes / n_docs - (n_hosts - 1)
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), strength)
    return mean * strength, (1 - mean) * strength


def compute_text_metrics(texts: DataFrame, repeat_window: int) -> DataFrame:
    """Replace ``text`` with its word, symbol and line counts.

    ``word_chars`` counts the code points in the ``n_words`` words. ``n_lines`` counts non-blank
    lines, of which ``n_dup_lines`` duplicate an earlier one. ``n_repeat_words`` counts the words
    covered by an n-gram of ``repeat_window`` words that occurs more than once in the text.
    """
    lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    parts = struct(extract_words("text").alias("words"), lines.alias("lines"))
    words = col("parts.words")
    lines = col("parts.lines")
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text_or_empty(), lit(_SYMBOL_PATTERN)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_ngrams(words, repeat_window),
    }
    return with_column_evaluated_once(texts, "parts", parts).select(
        *texts.drop("text").columns,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _count_words_in_repeated_ngrams(words: Column, width: int) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes equal n-grams adjacent. Most texts skip the sort, as their hashes are all distinct.
    """
    starts = sequence(lit(1), size(words) - width + 1)
    hashes = transform(starts, lambda start: xxhash64(F.slice(words, start, width)))

    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(" ", F.slice(words, start, width))
        return struct(ngram.alias("run"), start.alias("start"))

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.run.isin(get(ngrams, i - 1).run, get(ngrams, i + 1).run)

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(repeat_starts: Column) -> Column:
        gaps = transform(
            repeat_starts, lambda start, i: start - get(repeat_starts, i - 1)
        )
        return aggregate(gaps, lit(0), lambda acc, gap: acc + least(gap, lit(width)))

    sorted_ngrams = sort_array(transform(starts, build_ngram))
    return (
        when(size(words) <= width, 0)
        .when(size(array_distinct(hashes)) == size(words) - width + 1, 0)
        .otherwise(let(let(sorted_ngrams, find_repeat_starts), count_covered_words))
    )
