"""Species classification and theme discovery from GIF slugs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    greatest,
    lit,
    log,
    nvl,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pawtally.functions.text import ascii_lower, split_slug
from pawtally.functions.times import day_of, midnight
from pawtally.operators.pivot import pivot_counts
from pawtally.operators.skew import join_lookup
from pawtally.operators.themes import assign_themes
from pawtally.presets import TOPICS
from pawtally.schemas import GIF_CATALOG, GIF_STORE, TRENDING_STORE
from pawtally.sources.tables import read_table
from pawtally.workspace import materialize

TEST_START = date(2021, 6, 1)

# Additive smoothing pseudocount per word and species, which limits the weight of rare words.
_SMOOTHING = 2

# Exclude a word from the theme vocabulary if one species has at least this share of its uses.
_SPECIES_WORD_SHARE = 0.7


def slug_species_classifier(
    spark: SparkSession, data_dir: str, test_start: date = TEST_START
) -> DataFrame:
    """Train a cat/dog slug classifier on earlier GIFs and score those from ``test_start`` onwards.

    GIFs returned by both searches have an ambiguous label and are excluded.
    """
    labelled = _labelled_gifs(read_table(spark, data_dir, GIF_STORE))
    is_held_out = coalesce(col("trending_datetime") >= midnight(test_start), lit(False))
    scored = score_slugs(
        labelled.filter(is_held_out).select("gif_id", "species", "slug"),
        labelled.filter(~is_held_out),
    )
    predicted = when(col("cat_score") >= 0.5, "Cat").otherwise("Dog")
    return scored.select(
        "gif_id", "species", "cat_score", predicted.alias("predicted_species")
    )


def score_slugs(gifs: DataFrame, train_df: DataFrame) -> DataFrame:
    """Replace ``slug`` with ``cat_score``, the naive Bayes probability that the GIF is a cat.

    ``gifs`` must have one row per GIF. The model is a table of word counts, so it trains in a
    single pass and has no vocabulary size limit.
    """
    species_conditions = {
        "cats": col("species") == "Cat",
        "dogs": col("species") == "Dog",
    }
    log_odds = log((col("cats") + _SMOOTHING) / (col("dogs") + _SMOOTHING))
    prior_log_odds = (
        pivot_counts(train_df, [], species_conditions).select(log_odds).scalar()
    )
    word_log_odds = pivot_counts(
        train_df.withColumn("word", explode(_tokenize_slug())),
        ["word"],
        species_conditions,
    ).select("word", log_odds.alias("odds"))

    passthrough_cols = gifs.drop("slug").columns
    tokens = gifs.select(
        *passthrough_cols, explode_outer(_tokenize_slug()).alias("word")
    )
    # Decimal sums are exact and order-independent, so identical slugs get identical scores.
    evidence = (
        join_lookup(tokens, word_log_odds, ["word"], "left")
        .groupBy(passthrough_cols)
        .agg(
            F.sum(col("odds").cast("decimal(8, 6)")).cast("double").alias("odds"),
            count("odds").alias("known_words"),
        )
    )
    # Each word's log odds include the prior, which must be counted only once.
    posterior_log_odds = zeroifnull("odds") + (1 - col("known_words")) * prior_log_odds
    return evidence.select(
        *passthrough_cols, (1 / (1 + exp(-posterior_log_odds))).alias("cat_score")
    )


def slug_theme_discovery(
    spark: SparkSession, data_dir: str, theme_count: int = 16
) -> DataFrame:
    """Discover slug themes other than cat and dog, and count GIFs per theme and day.

    The vocabulary is every word used by at least two GIFs, excluding species-specific words. Each
    GIF is counted once, under its most likely theme, on the day it first trended. ``theme`` holds
    the theme's top words; unassigned GIFs are counted under theme 0.
    """
    stored_gifs = read_table(spark, data_dir, GIF_STORE).union(
        read_table(spark, data_dir, TRENDING_STORE)
    )
    return _count_daily_themes(stored_gifs, theme_count)


def catalog_subjects(
    spark: SparkSession, data_dir: str, theme_count: int = 24
) -> DataFrame:
    """Discover themes in all trending GIFs, including non-pet ones, and count GIFs per theme and day.

    Equivalent to `slug_theme_discovery` on the catalog, which has no keyword filter. Use it to
    identify themes worth a dedicated search and when their volume peaks.
    """
    catalog = read_table(spark, data_dir, GIF_CATALOG).filter(col("gif_id").isNotNull())
    return _count_daily_themes(
        catalog.withColumn("species", lit(None).cast("string")), theme_count
    )


def _count_daily_themes(stored_gifs: DataFrame, theme_count: int) -> DataFrame:
    gifs = stored_gifs.groupBy("gif_id").agg(
        F.max("slug").alias("slug"), F.min(day_of("trending_datetime")).alias("day")
    )
    tokens = gifs.select(
        "gif_id", "day", posexplode_outer(_tokenize_slug()).alias("pos", "word")
    )
    sorted_known_tokens = sort_array(
        collect_list(when(col("is_known"), struct("pos", "word")))
    )
    slugs = (
        join_lookup(tokens, _build_theme_vocabulary(stored_gifs), ["word"], "left")
        .groupBy("gif_id", "day")
        .agg(sorted_known_tokens["word"].alias("words"))
    )
    assignments = assign_themes(materialize(slugs), theme_count)
    return assignments.groupBy("theme_no", "theme", "day").agg(
        count("*").alias("gif_count")
    )


def _tokenize_slug() -> Column:
    """Return the distinct lowercase tokens of ``slug``, or an empty array if it is null."""
    return array_except(split_slug(nvl(ascii_lower("slug"), lit(""))), lit([""]))


def _labelled_gifs(stored_gifs: DataFrame) -> DataFrame:
    """Return GIFs labelled as either cat or dog, excluding those stored under both species."""
    return (
        stored_gifs.filter(col("species").isin("Cat", "Dog"))
        .withColumn("labels", count("*").over(Window.partitionBy("gif_id")))
        .filter(col("labels") == 1)
    )


def _build_theme_vocabulary(stored_gifs: DataFrame) -> DataFrame:
    """Return the words that occur in multiple GIFs and are not species-specific."""
    tokens = stored_gifs.select(
        "gif_id", "species", explode(_tokenize_slug()).alias("word")
    )
    word_stats = tokens.groupBy("word").agg(
        count_if(col("species") == "Cat").alias("cats"),
        count_if(col("species") == "Dog").alias("dogs"),
        (F.min(xxhash64("gif_id")) != F.max(xxhash64("gif_id"))).alias("shared"),
    )
    majority_share = (greatest("cats", "dogs") + 1) / (col("cats") + col("dogs") + 2)
    neutral_words = word_stats.filter(
        col("shared")
        & (majority_share < _SPECIES_WORD_SHARE)
        & ~col("word").isin(*TOPICS)
    )
    return neutral_words.select("word", lit(True).alias("is_known"))
