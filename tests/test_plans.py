"""Tests for the physical plan properties that the jobs rely on at scale."""

import inspect
import re

import pytest
from pyspark.sql.functions import col, lit, when

from pawtally import jobs
from pawtally.feeds.gifs import (
    split_validated_records,
    decode_search_pages,
    validate_pages,
)
from pawtally.operators.history import build_version_history
from pawtally.operators.merge import upsert
from pawtally.operators.ordered import SLICE, assign_range_slices
from pawtally.operators.skew import broadcast_if_small, join_lookup, split_skewed_keys
from pawtally.plans.reports.activity import read_activity
from pawtally.plans.reports.daily import build_report
from pawtally.presets import REPORT_WEEK
from pawtally.schemas import GIF_SEARCH_PAGES
from pawtally.sources.tables import read_table
from tests.support import get_executed_plan, collect_rows, settings

# Lower the adaptive query execution (AQE) skew thresholds to suit small test data.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}

JOBS_WITHOUT_OUTPUT = [
    name
    for name in jobs.__all__
    if "out_dir" not in inspect.signature(getattr(jobs, name)).parameters
]


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(90_000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("name", JOBS_WITHOUT_OUTPUT)
def test_plan_has_no_cartesian_product_nested_loop_join_or_row_udf(
    spark, odd_dir, name
):
    plan = (
        getattr(jobs, name)(spark, odd_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            build_report(read_activity(spark, sample_dir), REPORT_WEEK)
        )
    for time_col in ("date_published", "trending_datetime"):
        assert f"GreaterThanOrEqual({time_col},2021-04-01T00:00)" in plan
        assert f"LessThan({time_col},2021-04-08T00:00)" in plan
        assert f"ReadSchema: struct<species:string,{time_col}:timestamp_ntz>" in plan


def test_page_is_parsed_once_and_validated_without_shuffle(spark, odd_dir):
    pages_df = decode_search_pages(read_table(spark, odd_dir, GIF_SEARCH_PAGES))
    plan = get_executed_plan(split_validated_records(validate_pages(pages_df)).accepted)
    typed_parse_count = plan.count("from_json(StructField(page,ArrayType(StructType")
    assert typed_parse_count == plan.count("sort_array") == 1
    assert "Exchange" not in plan


def test_small_upsert_does_not_shuffle_target_table(spark):
    target_df = spark.range(10**12).select("id", col("id").alias("stored"))
    changes_df = spark.range(10).select(
        "id", lit(0).alias("stored"), lit(1).alias("sequence")
    )
    plan = (
        upsert(target_df, changes_df, ["id"], ["sequence"])
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert re.search(
        r"BroadcastHashJoin .* LeftAnti.*\n.*Range \(0, 10{12}", plan.toString()
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.top_slug_terms_weekly,
        jobs.top_cities_monthly,
        jobs.listing_search_results,
        jobs.gif_run_audit,
    ],
)
def test_top_n_and_quota_limits_are_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        "WindowGroupLimit .* Partial", get_executed_plan(job(spark, sample_dir))
    )


def test_version_history_of_unskewed_keys_uses_one_shuffle(spark):
    df = spark.range(1000).withColumns({"key": col("id") % 100, "value": col("id") % 3})
    plan = get_executed_plan(build_version_history(df, ["key"], ["id"], ["value"]))
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_lookup_enables_skew_optimization_unlike_plain_join(
    spark, as_if_large, skewed, how
):
    key_counts_df = skewed.groupBy("key").count().filter("count > 0")
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" not in get_executed_plan(
            skewed.join(key_counts_df, "key", how)
        )
        assert "skew=true" in get_executed_plan(
            join_lookup(skewed, key_counts_df, ["key"], how)
        )


def test_broadcasts_only_when_row_count_is_within_limit(spark, skewed):
    keys_df = spark.range(100).toDF("key")
    assert "BroadcastHashJoin" in get_executed_plan(
        skewed.join(broadcast_if_small(keys_df, 100), "key")
    )
    assert "Broadcast" not in get_executed_plan(
        skewed.join(broadcast_if_small(keys_df, 99), "key")
    )


def test_range_slices_are_balanced_despite_key_skew(as_if_large, skewed):
    slice_sizes = collect_rows(
        assign_range_slices(skewed, ["key"], ["id"]).groupBy(SLICE).count()
    )
    assert len(slice_sizes) == 7
    assert max(size for _, size in slice_sizes) < 90_000 / 5


def test_split_skewed_keys_isolates_only_keys_too_large_for_one_task(
    as_if_large, skewed
):
    unskewed_df, hot_key_df = split_skewed_keys(skewed, ["key"])
    assert collect_rows(hot_key_df.groupBy("key").count()) == [(0, 30_000)]
    assert unskewed_df.count() == 60_000
    assert split_skewed_keys(unskewed_df, ["key"])[1] is None
