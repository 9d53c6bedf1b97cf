"""Reconciliation of the feeds, staging tables and final tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, least, lit

from pawtally.feeds.listings import validate_listings
from pawtally.functions.text import map_labels
from pawtally.operators.columns import union_by_name
from pawtally.plans.ingest.gifs import read_loadable_pages
from pawtally.plans.ingest.listings import (
    filter_by_publish_period,
    filter_requested_records,
)
from pawtally.presets import GifSearch, ListingRequest
from pawtally.schemas import (
    GIF_STAGE,
    GIF_STORE,
    LISTING_FEED,
    LISTING_STAGE,
    LISTING_STORE,
)
from pawtally.sources.tables import read_table

_LAYERS = ("due", "staged", "stored")


def load_reconciliation(
    spark: SparkSession,
    data_dir: str,
    search: GifSearch = GifSearch(),
    request: ListingRequest = ListingRequest(),
) -> DataFrame:
    """Return the listing and GIF keys missing from the feed, staging table or final table.

    A key is ``due`` if it has a record eligible for staging, so rejected, dropped and over-quota
    records do not count as data loss. Due but not ``staged`` indicates a missed load, and staged
    but not ``stored`` a missed merge. ``last_due_at`` is the latest eligible record's fetch time.
    """
    records = filter_requested_records(
        read_table(spark, data_dir, LISTING_FEED), request
    )
    listing_tables = (
        filter_by_publish_period(validate_listings(records).accepted, request),
        read_table(spark, data_dir, LISTING_STAGE),
        read_table(spark, data_dir, LISTING_STORE),
    )
    search_topic = map_labels("species", search.topic_by_species)
    gif_tables = (
        read_loadable_pages(spark, data_dir, search).withColumn(
            "gif_id", explode("gif_ids")
        ),
        read_table(spark, data_dir, GIF_STAGE),
        read_table(spark, data_dir, GIF_STORE).withColumn("topic", search_topic),
    )
    return _find_mismatches(
        "listing", "id", col("topic").isin(*request.topics), listing_tables
    ).union(
        _find_mismatches(
            "gif", "gif_id", col("topic").isin(*search.species_by_topic), gif_tables
        )
    )


def _find_mismatches(
    source: str, key: str, predicate: Column, tables: tuple[DataFrame, ...]
) -> DataFrame:
    """Return the keys missing from at least one of the three tables.

    Uses a single aggregation over their union, so skewed keys are partially aggregated map-side.
    """
    combined = union_by_name(
        df.withColumn("place", lit(layer)) for layer, df in zip(_LAYERS, tables)
    )
    return (
        combined.filter(predicate & col(key).isNotNull())
        .groupBy(key, "topic")
        .agg(
            *(bool_or(col("place") == layer).alias(layer) for layer in _LAYERS),
            F.max("fetched_at").alias("last_due_at"),
        )
        .filter(~least(*_LAYERS))
        .select(
            lit(source).alias("source"),
            "topic",
            col(key).cast("string").alias("record_key"),
            *_LAYERS,
            "last_due_at",
        )
    )
