"""Data quality checks for the GIF feeds, from request to staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    equal_null,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from pawtally.feeds.gifs import (
    PAGE_ORDER,
    decode_search_pages,
    decode_trending_pages,
    get_failed_pages,
    gif_ids_on_page,
    validate_pages,
    explode_validated_records,
)
from pawtally.functions.arrays import drop_repeated_keys
from pawtally.functions.times import day_of
from pawtally.operators.columns import union_by_name
from pawtally.operators.validation import NO_ERRORS
from pawtally.operators.versions import drop_copies, earliest_per_key
from pawtally.presets import NEVER_TRENDED
from pawtally.schemas import GIF_SEARCH_PAGES, GIF_TRENDING_PAGES
from pawtally.sources.tables import read_table
from pawtally.sources.versioned import overwrite_table
from pawtally.workspace import materialize, output_folder


def gif_failed_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List pages from both GIF feeds that returned no records, with the reason, for refetching.

    The quarantine table also stores each page's raw content.
    """
    feeds = {
        "search": decode_search_pages(
            read_table(spark, data_dir, GIF_SEARCH_PAGES), ["id"]
        ),
        "trending": decode_trending_pages(
            read_table(spark, data_dir, GIF_TRENDING_PAGES)
        ),
    }
    failed_pages = union_by_name(
        get_failed_pages(pages).withColumn("feed", lit(feed))
        for feed, pages in feeds.items()
    )
    output_path = f"{output_folder(spark, out_dir)}/gif_failed_pages/quarantine"
    saved = overwrite_table(
        failed_pages.dropDuplicates(["page_id", "feed"]), output_path
    )
    return saved.select(
        "feed", "page_id", "run_id", "page_offset", "fetched_at", "reason"
    )


def gif_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the search requests whose latest attempt failed, with the time they last succeeded.

    A failed request needs no retry if a later run fetched it successfully. An empty page counts as
    a success. Ties on fetch time are broken by ingestion order.
    """
    decoded = decode_search_pages(read_table(spark, data_dir, GIF_SEARCH_PAGES), ["id"])
    attempt_order = struct(*PAGE_ORDER)
    requests = decoded.groupBy(
        "topic", "rating", "lang", "page_limit", "page_offset"
    ).agg(
        F.max(attempt_order).alias("last_tried_at"),
        F.max(when(col("records").isNotNull(), attempt_order)).alias(
            "last_answered_at"
        ),
    )
    timestamp_cols = {
        name: col(name)["fetched_at"] for name in ("last_tried_at", "last_answered_at")
    }
    return requests.filter(~equal_null(*timestamp_cols)).withColumns(timestamp_cols)


def gif_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the search records that fail validation, with all their rejection reasons.

    Accepted and rejected records are written to separate partitions. Rejected records retain their
    raw values.
    """
    output_path = f"{output_folder(spark, out_dir)}/gif_rejects"
    decoded = decode_search_pages(read_table(spark, data_dir, GIF_SEARCH_PAGES))
    pages = drop_copies(decoded.drop("raw_content"), GIF_SEARCH_PAGES.key)
    records = explode_validated_records(validate_pages(pages))
    status = when(col("reasons") == NO_ERRORS, "accepted").otherwise("rejected")
    # Use a single partitioned write so that the pages are parsed only once.
    saved = overwrite_table(
        records.withColumn("verdict", status), output_path, partition_by=["verdict"]
    )
    rejected = saved.filter(col("verdict") == "rejected")
    return rejected.select("page_id", "pos", "topic", "gif_id", "reasons")


def gif_repeated_time_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped and kept by the duplicate-timestamp filter, per topic and day.

    The filter targets never-trended GIFs (``zero``). ``dropped_other`` counts its false positives
    and ``kept_zero`` its false negatives.
    """
    raw_pages = read_table(spark, data_dir, GIF_SEARCH_PAGES)
    records = col("records")
    never_trended = F.filter(
        "records.trending_datetime", lambda ts: ts == NEVER_TRENDED
    )
    page_counts = (
        decode_search_pages(raw_pages, ["trending_datetime"])
        .filter(array_size(records) > 0)
        .select(
            "page_id",
            "topic",
            day_of("fetched_at").alias("fetch_day"),
            array_size(records).alias("total"),
            array_size(never_trended).alias("zero"),
            array_size(drop_repeated_keys(records, "trending_datetime")).alias("kept"),
        )
        .distinct()
    )
    kept_zero = (col("zero") == 1).cast("int")
    kept_other = col("kept") - kept_zero
    return page_counts.groupBy("topic", "fetch_day").agg(
        F.sum("total").alias("record_count"),
        F.sum(col("zero") - kept_zero).alias("dropped_zero"),
        F.sum(col("total") - col("zero") - kept_other).alias("dropped_other"),
        F.sum(kept_zero).alias("kept_zero"),
        F.sum(kept_other).alias("kept_other"),
    )


def gif_page_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the GIFs on each search page that were new to its run and to its topic.

    Pages with few new GIFs indicate requests wasted on overlapping offsets or repeated runs. Each
    GIF is attributed to the first page containing it, which avoids pairwise page comparisons.
    """
    decoded = decode_search_pages(read_table(spark, data_dir, GIF_SEARCH_PAGES), ["id"])
    page_cols = ["page_id", "run_id", "topic"]
    pages = materialize(
        decoded.select(
            *page_cols, "fetched_at", gif_ids_on_page().alias("gif_ids")
        ).distinct()
    )

    occurrences = pages.select(
        *page_cols, "fetched_at", explode("gif_ids").alias("gif_id")
    )
    first_in_run = earliest_per_key(
        occurrences, ["gif_id", "topic", "run_id"], PAGE_ORDER
    )
    first_in_topic = earliest_per_key(occurrences, ["gif_id", "topic"], PAGE_ORDER)
    partial_counts = union_by_name(
        [
            pages.select(*page_cols, array_size("gif_ids").alias("gif_count")),
            first_in_run.select(*page_cols, lit(1).alias("new_in_run")),
            first_in_topic.select(*page_cols, lit(1).alias("new_in_topic")),
        ]
    )
    metric_cols = partial_counts.drop(*page_cols).columns
    return partial_counts.groupBy(page_cols).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in metric_cols)
    )
