"""Listing-level models: quick-adoption prediction and search centre clustering."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    datediff,
    lit,
    struct,
    trim,
)

from pawtally.feeds.listings import (
    RECORD_ORDER,
    filter_records_with_id,
    with_publication_time,
)
from pawtally.functions.geo import is_valid_coordinate
from pawtally.functions.text import ascii_lower
from pawtally.functions.times import day_of, midnight
from pawtally.operators.versions import latest_per_key
from pawtally.periods import Period
from pawtally.plans.lifecycle.adoptions import get_first_adoptable_records
from pawtally.schemas import LISTING_FEED
from pawtally.sources.tables import read_table
from pawtally.workspace import materialize

SCORED_PERIOD = Period(date(2021, 6, 1), date(2021, 8, 1))
QUICK_ADOPTION_WINDOW = timedelta(days=14)

_CATEGORICAL_FIELDS = ("topic", "species", "age", "gender")
_FEATURES = (*_CATEGORICAL_FIELDS, "listed_for_a_week")

# Coordinates are bucketed to this many decimal places, about half a mile, before clustering.
_POSITION_DIGITS = 2


def quick_adoption_model(
    spark: SparkSession, data_dir: str, period: Period = SCORED_PERIOD
) -> DataFrame:
    """Predict the probability of adoption within two weeks for listings first adoptable in a period.

    Uses logistic regression on each listing's first adoptable record. Training is limited to
    listings first adoptable at least two weeks before the period, so their labels are known by its
    start.
    """
    feed = read_table(spark, data_dir, LISTING_FEED)
    listings = with_publication_time(
        get_first_adoptable_records(feed, [*_CATEGORICAL_FIELDS, "published_at"])
    )
    is_training = col("fetched_at") < midnight(period.start - QUICK_ADOPTION_WINDOW)
    is_quick_adoption = col("adopted_at") <= col("fetched_at") + lit(
        QUICK_ADOPTION_WINDOW
    )
    days_listed = datediff(day_of("fetched_at"), day_of("date_published"))
    examples = materialize(
        listings.filter(is_training | period.contains("fetched_at")).select(
            "id",
            is_training.alias("is_training"),
            coalesce(is_quick_adoption, lit(False)).alias("adopted_soon"),
            *(trim(ascii_lower(field)).alias(field) for field in _CATEGORICAL_FIELDS),
            (days_listed >= 7).alias("listed_for_a_week"),
        )
    )
    scored = _score_listings(
        examples.filter(~col("is_training")), examples.filter("is_training")
    )
    return scored.select("id", "adopted_soon", "score")


def search_centre_clusters(
    spark: SparkSession, data_dir: str, centre_count: int = 20, seed: int = 1
) -> DataFrame:
    """Fit search centres with k-means and assign each listing to the nearest centre.

    Coordinates come from each listing's latest record. (0, 0) is treated as missing.
    """
    lat, lon = col("lat"), col("lon")
    records = filter_records_with_id(read_table(spark, data_dir, LISTING_FEED))
    latest = latest_per_key(
        records.select("id", "lat", "lon", *RECORD_ORDER), ["id"], RECORD_ORDER
    )
    locations = materialize(
        latest.filter(is_valid_coordinate(lat, lon) & ((lat != 0) | (lon != 0))).select(
            "id", "lat", "lon"
        )
    )

    candidates = [
        struct(
            (F.pow(lat - centre_lat, 2) + F.pow(lon - centre_lon, 2)).alias("distance"),
            lit(centre_no).alias("centre_no"),
            lit(centre_lat).alias("centre_lat"),
            lit(centre_lon).alias("centre_lon"),
        )
        for centre_no, (centre_lat, centre_lon) in enumerate(
            _fit_cluster_centres(locations, centre_count, seed), 1
        )
    ]
    assignments = locations.withColumn("nearest", array_min(array(*candidates)))
    return assignments.select(*locations.columns, "nearest.*").drop("distance")


def _score_listings(listings: DataFrame, train_df: DataFrame) -> DataFrame:
    # All features are categorical, so identical examples can be aggregated into one weighted row.
    weighted_examples = materialize(
        train_df.groupBy(
            *_FEATURES, col("adopted_soon").cast("double").alias("label")
        ).count()
    )
    min_label, max_label = weighted_examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return listings.withColumn(
            "score", lit(0.5 if min_label is None else min_label)
        )

    hasher = FeatureHasher(
        numFeatures=2**12, inputCols=list(_FEATURES), outputCol="features"
    )
    regression = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4)
    scored = regression.fit(hasher.transform(weighted_examples)).transform(
        hasher.transform(listings)
    )
    return scored.withColumn("score", vector_to_array("probability")[1])


def _fit_cluster_centres(
    locations: DataFrame, centre_count: int, seed: int
) -> Sequence[Sequence[float]]:
    """Fit up to ``centre_count`` k-means centres to grid cells weighted by listing count."""
    if locations.isEmpty():
        return [(0.0, 0.0)]
    grid_cells = locations.groupBy(
        *(
            F.round(axis, _POSITION_DIGITS).alias(f"{axis}_cell")
            for axis in ("lat", "lon")
        )
    ).agg(array(avg("lat"), avg("lon")).alias("position"), count("*").alias("listings"))
    features = materialize(grid_cells).withColumn(
        "features", array_to_vector("position")
    )
    model = KMeans(k=centre_count, seed=seed, weightCol="listings").fit(features)
    return [centre.tolist() for centre in model.clusterCenters()]
