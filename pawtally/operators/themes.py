"""Topic modeling for very short texts, where a theme is a set of co-occurring words.

Each theme is seeded with an anchor word: one that is adjacent to less frequent words far more often
than expected by chance, but has no such association with a more frequent word. A mixture of word
distributions is then fitted by hard expectation-maximisation (EM), with the corpus distribution as
the "no theme" background component.

The model is a table with one row per word. There is no sampling or randomness in any step, so the
result does not depend on the size or the partitioning of the input.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    reverse,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from pawtally.operators.ranking import top_per_group
from pawtally.operators.skew import join_lookup
from pawtally.workspace import materialize

NO_THEME = "(none)"

_ITERATIONS = 4
_LABEL_WORDS = 5

# The fraction of a themed text's words drawn from the background distribution.
_COMMON_WORD_SHARE = 0.3

# Two words are associated if they are adjacent this much more often than expected, and the Poisson
# log-likelihood ratio is far above what the many pairs in a vocabulary would reach by chance.
_MIN_ASSOCIATION_LIFT = 1.5
_MIN_ASSOCIATION_SCORE = 10.0
_MIN_ASSOCIATION_COUNT = 3


def assign_themes(texts: DataFrame, theme_count: int) -> DataFrame:
    """Replace each distinct row's ordered ``words`` array with ``theme_no`` and ``theme``.

    Themes are numbered from 1 and labeled with their most distinctive words. If fewer than
    ``theme_count`` are found, the most frequent words with no associations become single-word
    themes for the unassigned texts. Any text still unassigned gets 0 and `NO_THEME`.
    """
    anchors, standalone_words = _select_seed_words(texts, theme_count)
    assignments = texts.withColumn("theme_no", _first_matching_word_no(anchors, 1))
    for _ in range(_ITERATIONS if anchors else 0):
        assignments = materialize(_reassign_themes(assignments))
    labels = _get_theme_labels(assignments, anchors)
    theme_names = lit([NO_THEME, *map(" ".join, labels), *standalone_words])
    theme_no = when(
        col("theme_no") > 0, lit(_merge_similar_themes(labels))[col("theme_no")]
    ).otherwise(_first_matching_word_no(standalone_words, len(anchors) + 1))
    return assignments.withColumns(
        {"theme_no": theme_no, "theme": theme_names[theme_no]}
    ).drop("words")


def _first_matching_word_no(words: list[str], start: int) -> Column:
    """Return the number of the first listed word in the text, counting from ``start``, or 0."""
    matches = (
        when(array_contains("words", word), no) for no, word in enumerate(words, start)
    )
    return coalesce(*matches, lit(0))


def _select_seed_words(texts: DataFrame, limit: int) -> tuple[list[str], list[str]]:
    """Return the top anchors and the most frequent unassociated words, up to ``limit`` in total."""
    bigrams = transform("words", lambda word, i: array(word, get("words", i + 1)))
    pair_counts = materialize(
        texts.select(explode(bigrams).alias("pair"))
        .select(explode(array("pair", reverse("pair"))).alias("pair"))
        .groupBy(get("pair", 0).alias("word"), get("pair", 1).alias("other"))
        .count()
        .dropna(subset="word")
    )
    degrees = materialize(
        pair_counts.groupBy("word").agg(
            F.sum("count").alias("uses"),
            F.sum(when(col("other").isNotNull(), col("count"))).alias("degree"),
        )
    )
    pair_stats = join_lookup(
        join_lookup(
            pair_counts.filter(col("count") >= _MIN_ASSOCIATION_COUNT),
            degrees,
            ["word"],
        ),
        degrees.toDF("other", "other_uses", "other_degree"),
        ["other"],
    )
    observed = col("count")
    expected = (
        col("degree") / degrees.agg(F.sum("degree")).scalar() * col("other_degree")
    )
    score = observed * F.log(observed / expected) - (observed - expected)
    is_outranked = struct("other_uses", "other") > struct("uses", "word")
    associations = (
        pair_stats.filter(
            (observed >= _MIN_ASSOCIATION_LIFT * expected)
            & (score >= _MIN_ASSOCIATION_SCORE)
        )
        .groupBy("word")
        .agg(F.sum(observed).alias("bonded"), bool_or(is_outranked).alias("follows"))
    )
    candidates = degrees.join(associations, "word", "left").filter(
        ~col("follows").eqNullSafe(True)
    )
    seeds = candidates.orderBy(desc_nulls_last("bonded"), desc("uses"), "word").take(
        limit
    )
    return [row.word for row in seeds if row.bonded], [
        row.word for row in seeds if not row.bonded
    ]


def _compute_word_lifts(assignments: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Return ``uses`` and ``lift`` per word and theme, and the number of texts per theme.

    Lift is the ratio of a word's probability in the theme to its probability in the corpus. One
    occurrence is left out so that a text's own words do not reinforce its current assignment.
    """
    theme_sizes = (
        assignments.groupBy("theme_no")
        .agg(F.count("*"), F.sum(size("words")))
        .collect()
    )
    total_words = max(sum(n_words for _, _, n_words in theme_sizes), 1)
    theme_share = coalesce(
        *(
            when(col("theme_no") == no, n_words / total_words)
            for no, _, n_words in theme_sizes
        ),
        lit(1.0),
    )
    grouped = assignments.select("theme_no", explode("words").alias("word")).groupBy(
        "word", "theme_no"
    )
    counts = grouped.agg(F.count("*").alias("uses"))
    totals = counts.groupBy("word").agg(F.sum("uses").alias("all_uses"))
    lift = (col("uses") - 1) / (col("all_uses") * theme_share)
    lifts = (
        counts.filter(col("theme_no") > 0).join(totals, "word").withColumn("lift", lift)
    )
    return lifts, {no: n_texts for no, n_texts, _ in theme_sizes}


def _reassign_themes(assignments: DataFrame) -> DataFrame:
    lifts, text_counts = _compute_word_lifts(assignments)
    themes = sorted(text_counts.keys() - {0})
    if not themes:
        return assignments
    lift_exprs = (F.max(when(col("theme_no") == no, col("lift"))) for no in themes)
    lifts_by_word = lifts.groupBy("word").agg(array(*lift_exprs).alias("lifts"))

    candidates = [
        struct(lit(log(text_counts.get(0, 0) + 1)).alias("score"), lit(0).alias("no"))
    ]
    for index, no in enumerate(themes):
        smoothed_lift = _COMMON_WORD_SHARE + (1 - _COMMON_WORD_SHARE) * zeroifnull(
            get("lifts", index)
        )
        # Cast to decimal so that the sum is exact regardless of row order.
        log_lift = when(
            col("word").isNotNull(), F.log(smoothed_lift).cast("decimal(8, 6)")
        )
        score = zeroifnull(F.sum(log_lift)).cast("double") + log(text_counts[no])
        candidates.append(struct(score.alias("score"), lit(no).alias("no")))
    best_theme = when(F.count("lifts") > 0, greatest(*candidates)["no"]).otherwise(0)

    key_columns = assignments.drop("words", "theme_no").columns
    tokens = assignments.select(*key_columns, explode_outer("words").alias("word"))
    return (
        join_lookup(tokens, lifts_by_word, ["word"], "left")
        .groupBy(key_columns)
        .agg(collect_list("word").alias("words"), best_theme.alias("theme_no"))
    )


def _get_theme_labels(assignments: DataFrame, anchors: list[str]) -> list[list[str]]:
    """Return each theme's most distinctive words, falling back to its anchor."""
    lifts, _ = _compute_word_lifts(assignments)
    score = col("uses") * (F.log("lift") - 1 + 1 / col("lift"))
    distinctive = lifts.filter(
        when(col("lift") >= _MIN_ASSOCIATION_LIFT, score >= _MIN_ASSOCIATION_SCORE)
    )
    top_words = top_per_group(
        distinctive, ["theme_no"], [score.desc(), "word"], _LABEL_WORDS, "rank"
    )
    rows = sorted(top_words.select("rank", "theme_no", "word").collect())
    return [
        [row.word for row in rows if row.theme_no == no] or [anchor]
        for no, anchor in enumerate(anchors, 1)
    ]


def _merge_similar_themes(labels: list[list[str]]) -> list[int]:
    """Map each theme number to the first theme that shares more than half of its label words.

    This is needed because two anchors can split a single theme.
    """

    def find_first_similar(words: list[str]) -> int:
        overlaps = [len(set(words) & set(other)) for other in labels]
        return next(
            no for no, count in enumerate(overlaps, 1) if 2 * count > len(words)
        )

    return [0, *map(find_first_similar, labels)]
