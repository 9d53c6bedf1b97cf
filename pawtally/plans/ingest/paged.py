"""Weekly listing collection, limited to the result pages that each saved search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from pawtally.feeds.listings import (
    RECORD_ORDER,
    STAGED_COLUMNS,
    validate_and_materialize_listings,
)
from pawtally.functions.text import ascii_lower
from pawtally.functions.times import week_start
from pawtally.operators.columns import union_by_name
from pawtally.operators.merge import upsert, with_null_order_columns
from pawtally.operators.versions import drop_copies, latest_per_key
from pawtally.plans.searches.listings import (
    match_searches,
    limit_to_requested_pages,
    select_searchable_records,
)
from pawtally.schemas import LISTING_FEED, LISTING_SEARCHES, LISTING_STORE
from pawtally.sources.tables import read_table, read_table_or_empty
from pawtally.sources.versioned import overwrite_table
from pawtally.workspace import (
    materialize,
    output_folder,
    run_concurrently,
    scratch_scope,
)

_RESULT_KEY = ["search_id", "week_start"]


def paged_listing_collection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each saved search's weekly results and report the listings missed due to page limits.

    Searches run against each listing's latest record in each week, starting on Monday. Of a
    search's ``matched`` listings, ``returned`` are within its page limit, ``staged_rows`` of those
    are valid, and ``winning_rows`` end up in the final table. Rejected records still count toward
    the limit. ``missed`` counts matches beyond the limit whose listing is not in the final table.

    Late-arriving records can push others off a page, so every run recomputes all weeks.
    """
    job_dir = f"{output_folder(spark, out_dir)}/paged_listing_collection"
    feed_df = read_table(spark, data_dir, LISTING_FEED)
    searches_df = read_table(spark, data_dir, LISTING_SEARCHES)
    with scratch_scope():
        matches_df = materialize(_weekly_matches(feed_df, searches_df))
        returned_df = materialize(
            limit_to_requested_pages(matches_df, searches_df, _RESULT_KEY)
        )
        staged_df = _stage_records(
            feed_df.join(returned_df, "record_id", "left_semi"), job_dir
        )

        store_df = read_table_or_empty(spark, data_dir, LISTING_STORE)
        target_df = with_null_order_columns(store_df, staged_df, RECORD_ORDER)
        final_df = overwrite_table(
            upsert(target_df, staged_df, LISTING_STORE.key, RECORD_ORDER),
            f"{job_dir}/final",
        )
        return overwrite_table(
            _compute_metrics(matches_df, returned_df, staged_df, final_df),
            f"{job_dir}/figures",
        )


def _weekly_matches(feed_df: DataFrame, searches_df: DataFrame) -> DataFrame:
    records_df = select_searchable_records(feed_df).withColumn(
        "week_start", week_start("fetched_at")
    )
    matches_df = match_searches(
        latest_per_key(records_df, ["id", "week_start"], RECORD_ORDER), searches_df
    )
    return matches_df.select(
        *_RESULT_KEY, "page_size", "page_count", "id", "record_id", "date_published"
    )


def _stage_records(records_df: DataFrame, job_dir: str) -> DataFrame:
    """Deduplicate, stage valid records with animal type as the topic, and quarantine the rest."""
    deduplicated_df = drop_copies(records_df, LISTING_FEED.key)
    valid_df, rejected_df = validate_and_materialize_listings(
        deduplicated_df, ["animal_type"]
    )
    with_topic_df = valid_df.withColumn("topic", ascii_lower("animal_type")).select(
        *STAGED_COLUMNS
    )
    staged_df, _ = run_concurrently(
        records_df.sparkSession,
        lambda: overwrite_table(with_topic_df, f"{job_dir}/staging"),
        lambda: overwrite_table(rejected_df, f"{job_dir}/quarantine"),
    )
    return staged_df


def _compute_metrics(
    matches_df: DataFrame,
    returned_df: DataFrame,
    staged_df: DataFrame,
    final_df: DataFrame,
) -> DataFrame:
    missing_df = matches_df.join(final_df, "id", "left_anti")
    metric_dfs = {
        "matched": matches_df,
        "returned": returned_df,
        "staged_rows": returned_df.join(staged_df, "record_id", "left_semi"),
        "winning_rows": returned_df.join(final_df, "record_id", "left_semi"),
        "missed": missing_df.join(returned_df, ["record_id", "search_id"], "left_anti"),
    }
    return (
        union_by_name(
            df.select(*_RESULT_KEY, lit(1).alias(name))
            for name, df in metric_dfs.items()
        )
        .groupBy(_RESULT_KEY)
        .agg(*(count(name).alias(name) for name in metric_dfs))
    )
