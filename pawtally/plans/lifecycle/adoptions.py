"""Observed adoptions: listings whose status changes from adoptable to adopted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    flatten,
    median,
    product,
)

from pawtally.feeds.listings import RECORD_ORDER, filter_records_with_id
from pawtally.functions.times import day_of
from pawtally.operators.versions import earliest_per_key
from pawtally.presets import ADOPTABLE, ADOPTED
from pawtally.schemas import LISTING_FEED
from pawtally.sources.tables import read_table


def get_first_adoptable_records(
    feed_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each listing's first adoptable record, with ``adopted_at`` if later seen adopted.

    ``adopted_at`` is the earliest subsequent fetch with adopted status, except that on the day of
    the first adoptable record it may be a later fetch from that day. This is because adopted
    records are pre-aggregated to each day's first and last timestamps, which limits even the most
    frequently fetched listing to two timestamps per day.
    """
    records_df = filter_records_with_id(feed_df)
    adoptable_df = records_df.filter(col("status") == ADOPTABLE).select(
        "id", *RECORD_ORDER, *columns
    )
    first_adoptable_df = earliest_per_key(adoptable_df, ["id"], RECORD_ORDER)
    adoptions_df = (
        records_df.filter(col("status") == ADOPTED)
        .groupBy("id", day_of("fetched_at"))
        .agg(array(F.min("fetched_at"), F.max("fetched_at")).alias("times"))
        .groupBy("id")
        .agg(flatten(collect_list("times")).alias("times"))
    )
    later_adoption_times = F.filter("times", lambda ts: ts > col("fetched_at"))
    return first_adoptable_df.join(adoptions_df, "id", "left").select(
        *first_adoptable_df.columns, array_min(later_adoption_times).alias("adopted_at")
    )


def listing_days_to_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adoption counts and the mean and median days to adoption per topic and age.

    The median is exact: Spark keeps one counter for each distinct number of days.
    """
    first_adoptable_df = get_first_adoptable_records(
        read_table(spark, data_dir, LISTING_FEED), ["topic", "age"]
    )
    days_to_adoption = datediff(day_of("adopted_at"), day_of("fetched_at"))
    return first_adoptable_df.groupBy("topic", "age").agg(
        count("*").alias("listings"),
        count(days_to_adoption).alias("adopted"),
        avg(days_to_adoption).alias("mean_days"),
        median(days_to_adoption).alias("median_days"),
    )


def adoption_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of listings still awaiting adoption, by topic and days elapsed.

    An average over adopted listings ignores those still waiting. This Kaplan-Meier curve treats
    them as right-censored: they stay ``at_risk`` until the day they were last fetched. Returns a
    row for each topic and value of ``days`` with at least one adoption.
    """
    feed_df = read_table(spark, data_dir, LISTING_FEED)
    last_fetches_df = (
        filter_records_with_id(feed_df)
        .groupBy("id")
        .agg(F.max("fetched_at").alias("last_fetched_at"))
    )
    duration_counts_df = (
        get_first_adoptable_records(feed_df, ["topic"])
        .join(last_fetches_df, "id")
        .withColumn("ended_at", coalesce("adopted_at", "last_fetched_at"))
        .groupBy(
            "topic", datediff(day_of("ended_at"), day_of("fetched_at")).alias("days")
        )
        .agg(count("*").alias("ended"), count("adopted_at").alias("adopted"))
    )
    topic_window = Window.partitionBy("topic")
    survival_probability = product(1 - col("adopted") / col("at_risk")).over(
        topic_window.orderBy("days")
    )
    return (
        duration_counts_df.withColumn(
            "at_risk", F.sum("ended").over(topic_window.orderBy(desc("days")))
        )
        .filter(col("adopted") > 0)
        .select(
            "topic",
            "days",
            "at_risk",
            "adopted",
            survival_probability.alias("still_waiting"),
        )
    )
