"""Migrate the legacy shared GIF table into the GIF store used by the reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, size, when

from pawtally.functions.text import KeywordRule
from pawtally.presets import RULE_BY_SPECIES
from pawtally.schemas import GIF_STORE, TRENDING_STORE
from pawtally.sources.tables import read_table
from pawtally.sources.versioned import overwrite_table
from pawtally.workspace import output_folder, run_concurrently


def trending_store_migration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Mapping[str, KeywordRule] = RULE_BY_SPECIES,
) -> DataFrame:
    """Insert the shared table's GIFs into the GIF store so they appear in the daily report.

    A GIF tagged with a species in ``rules`` is inserted under that species only. Any other GIF gets
    one row per species whose rule matches its slug, or is quarantined if none match. Existing rows
    are never updated. ``origin`` records each row's provenance: ``stored``, ``tag`` or ``slug``.
    """
    is_tagged = col("species").isin(*rules)
    inferred_species = (
        when(rule.matches(col("slug")), species) for species, rule in rules.items()
    )
    target_species = when(is_tagged, array("species")).otherwise(
        array_compact(array(*inferred_species))
    )
    legacy, existing = (
        read_table(spark, data_dir, table) for table in (TRENDING_STORE, GIF_STORE)
    )

    inserts = (
        legacy.withColumn("origin", when(is_tagged, "tag").otherwise("slug"))
        .withColumn("species", explode(target_species))
        .join(existing, list(GIF_STORE.key), "left_anti")
    )
    merged = existing.withColumn("origin", lit("stored")).unionByName(inserts)
    unmatched = legacy.filter(size(target_species) == 0).withColumn(
        "reasons", lit("no_species")
    )

    folder = f"{output_folder(spark, out_dir)}/trending_store_migration"
    result, _ = run_concurrently(
        spark,
        lambda: overwrite_table(merged, f"{folder}/final"),
        lambda: overwrite_table(unmatched, f"{folder}/quarantine"),
    )
    return result
