"""Upsert the staging tables into the final tables, using the latest staged row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pawtally.functions.text import KeywordRule, matches_any, map_labels
from pawtally.operators.merge import preview_upsert, upsert
from pawtally.operators.validation import reject_null_keys
from pawtally.presets import SPECIES_BY_TOPIC, SUFFIX_RULES, TOPICS, TRENDING_TOPIC
from pawtally.schemas import (
    GIF_STAGE,
    GIF_STORE,
    LISTING_STAGE,
    LISTING_STORE,
    TRENDING_STORE,
    Table,
)
from pawtally.sources.tables import read_table
from pawtally.sources.versioned import overwrite_table
from pawtally.workspace import output_folder, run_concurrently

STAGE_ORDER = ("stage_id",)


def searched_gifs(staged: DataFrame) -> DataFrame:
    """Return staged search results, tagged with the species searched for regardless of content."""
    search_results = staged.filter(col("topic").isin(*TOPICS))
    return search_results.withColumn("species", map_labels("topic", SPECIES_BY_TOPIC))


def trending_pet_gifs(staged: DataFrame, rules: Sequence[KeywordRule]) -> DataFrame:
    """Return staged GIFs from the trending feed whose slug matches any of the rules."""
    return staged.filter(
        (col("topic") == TRENDING_TOPIC) & matches_any(col("slug"), rules)
    )


def listing_stage_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert staged listings into the listing store, overwriting all columns of existing listings.

    With ``strict``, the job fails if a listing has conflicting staged versions.
    """
    folder = f"{output_folder(spark, out_dir)}/listing_stage_merge"
    staged = read_table(spark, data_dir, LISTING_STAGE)
    return _merge(staged, data_dir, LISTING_STORE, folder, strict=strict)


def gif_stage_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert staged search results into the GIF store, which has one row per GIF and species.

    With ``strict``, the job fails if a GIF has conflicting staged versions.
    """
    folder = f"{output_folder(spark, out_dir)}/gif_stage_merge"
    staged = searched_gifs(read_table(spark, data_dir, GIF_STAGE))
    return _merge(staged, data_dir, GIF_STORE, folder, strict=strict)


def gif_shared_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert staged search results into the shared table, preserving each GIF's first species."""
    folder = f"{output_folder(spark, out_dir)}/gif_shared_merge"
    staged = searched_gifs(read_table(spark, data_dir, GIF_STAGE))
    return _merge(staged, data_dir, TRENDING_STORE, folder, keep=["species"])


def trending_stage_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Sequence[KeywordRule] = SUFFIX_RULES,
) -> DataFrame:
    """Upsert the staged trending GIFs that match a pet keyword into the shared table.

    New GIFs get a null species; existing GIFs keep theirs.
    """
    folder = f"{output_folder(spark, out_dir)}/trending_stage_merge"
    staged = trending_pet_gifs(read_table(spark, data_dir, GIF_STAGE), rules)
    untagged = staged.withColumn("species", lit(None).cast("string"))
    return _merge(untagged, data_dir, TRENDING_STORE, folder, keep=["species"])


def listing_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a listing merge, returning the action and changed columns for each listing."""
    staged = reject_null_keys(read_table(spark, data_dir, LISTING_STAGE), "id").accepted
    existing = read_table(spark, data_dir, LISTING_STORE)
    preview = preview_upsert(existing, staged, LISTING_STORE.key, STAGE_ORDER)
    return preview.select("topic", "id", "action", "changed_columns")


def _merge(
    staged: DataFrame,
    data_dir: str,
    target_table: Table,
    folder: str,
    *,
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Write the merged table and quarantine the staged rows that have a null id."""
    spark = staged.sparkSession
    accepted, rejected = reject_null_keys(staged, target_table.key[0])
    existing = read_table(spark, data_dir, target_table)
    merged = upsert(
        existing, accepted, target_table.key, STAGE_ORDER, keep=keep, strict=strict
    )
    result, _ = run_concurrently(
        spark,
        lambda: overwrite_table(merged, f"{folder}/final"),
        lambda: overwrite_table(rejected, f"{folder}/quarantine"),
    )
    return result
