"""Apply and audit the keyword rules that select pet GIFs from the trending feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, count, lit

from pawtally.functions.text import KeywordRule, matches_any, split_slug
from pawtally.operators.versions import latest_per_key
from pawtally.plans.staging.merges import STAGE_ORDER, trending_pet_gifs
from pawtally.presets import EXCLUDE_RULES, SUFFIX_RULES, TOPICS
from pawtally.schemas import GIF_STAGE
from pawtally.sources.tables import read_table


def gif_keyword_filter(
    spark: SparkSession, data_dir: str, rules: Sequence[KeywordRule] = SUFFIX_RULES
) -> DataFrame:
    """Return the distinct staged trending GIFs whose slug contains "cat" or ends with "dog"."""
    matches = trending_pet_gifs(read_table(spark, data_dir, GIF_STAGE), rules)
    return matches.select("gif_id", "gif_url", "slug", "trending_datetime").distinct()


def keyword_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged GIFs by the outcome of the two keyword rules and a whole-word match.

    The rules match substrings, so both accept "vacation" and they disagree on "dog-park". Only the
    latest slug of each GIF is considered.
    """
    staged = read_table(spark, data_dir, GIF_STAGE).filter(col("gif_id").isNotNull())
    key = ["gif_id", "topic"]
    latest = latest_per_key(staged.select(*key, *STAGE_ORDER, "slug"), key, STAGE_ORDER)
    slug = col("slug")
    matches_whole_word = slug.isNotNull() & arrays_overlap(
        split_slug(slug), lit(list(TOPICS))
    )
    return latest.groupBy(
        "topic",
        matches_any(slug, SUFFIX_RULES).alias("suffix_rule"),
        matches_any(slug, EXCLUDE_RULES).alias("exclude_rule"),
        matches_whole_word.alias("whole_word"),
    ).agg(count("*").alias("gif_count"))
