"""Radius selection for listing searches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from pawtally.feeds.listings import RECORD_ORDER, filter_records_with_id
from pawtally.functions.geo import is_valid_coordinate
from pawtally.functions.text import ascii_lower
from pawtally.operators.neighbourhoods import PointPyramid
from pawtally.operators.versions import latest_per_key
from pawtally.presets import ADOPTABLE, SEARCH_RADII, SEARCH_RESULTS, TOPICS
from pawtally.schemas import LISTING_FEED
from pawtally.sources.tables import read_table
from pawtally.workspace import materialize


def search_radius_plan(
    spark: SparkSession,
    data_dir: str,
    results: int = SEARCH_RESULTS,
    radii: Sequence[int] = SEARCH_RADII,
    animal_types: Sequence[str] = TOPICS,
) -> DataFrame:
    """Compute the search radius needed to return ``results`` listings at each shelter location.

    Uses the latest record of each listing. A site is a distinct coordinate pair, identified by its
    smallest listing id; (0, 0) marks an unknown location and is excluded. For each site and animal
    type, returns the number of adoptable listings within each of ``radii`` and the ``miles_needed``
    to reach ``results`` of them. That distance is uncapped, and null if the whole feed has too few.
    """
    records = filter_records_with_id(read_table(spark, data_dir, LISTING_FEED)).select(
        "id", *RECORD_ORDER, "lat", "lon", "status", "animal_type"
    )
    lat, lon = col("lat"), col("lon")
    adoptable_type = when(col("status") == ADOPTABLE, ascii_lower("animal_type"))
    listings = materialize(
        latest_per_key(records, ["id"], RECORD_ORDER)
        .filter(is_valid_coordinate(lat, lon) & ((lat != 0) | (lon != 0)))
        .select("id", "lat", "lon", adoptable_type.alias("animal_type"))
    )
    is_requested_type = col("animal_type").isin(*animal_types)
    spatial_index = PointPyramid(listings.filter(is_requested_type), ["animal_type"])
    sites = (
        listings.groupBy("lat", "lon")
        .agg(F.min("id").alias("site_id"))
        .select(
            "site_id",
            explode(lit(list(animal_types))).alias("animal_type"),
            "lat",
            "lon",
        )
    )

    radius_counts = spatial_index.count_within(
        sites.withColumn("miles", explode(lit(list(radii))))
    )
    pivoted_counts = radius_counts.groupBy(sites.columns).agg(
        *(
            F.max(when(col("miles") == r, col("within"))).alias(f"within_{r}")
            for r in radii
        )
    )
    required_radii = spatial_index.distance_to(sites, results).withColumnRenamed(
        "miles", "miles_needed"
    )
    return pivoted_counts.join(required_radii, sites.columns)
