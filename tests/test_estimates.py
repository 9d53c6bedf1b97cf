"""Tests that sketch-based estimates stay within their documented error bounds."""

import math
from datetime import datetime, timedelta

import pytest

from pawtally import jobs
from pawtally.plans.estimates import duckdb_sql
from tests.support import (
    write_input_tables,
    query_duckdb,
    collect_rows,
    collect_sorted_rows,
)


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def query_exact_rows(data_dir, sql):
    return collect_sorted_rows(query_duckdb(data_dir, sql)[1])


def test_daily_stats(spark, any_dir):
    estimates = collect_sorted_rows(jobs.approx_daily_stats(spark, any_dir))
    exact_rows = query_exact_rows(any_dir, duckdb_sql.EXACT_DAILY_STATS)
    assert estimates == [
        (*fields, about(distinct_count)) for *fields, distinct_count in exact_rows
    ]
    assert all(
        1 <= distinct_count <= row_count for *_, row_count, distinct_count in estimates
    )


def test_daily_stats_with_cardinality_above_exact_sketch_capacity(spark, data_dir):
    timestamps = (
        datetime(2021, 4, 1) + timedelta(seconds=n % 60_000) for n in range(90_000)
    )
    listings = [
        {"species": "Cat", "date_published": timestamp} for timestamp in timestamps
    ]
    stats = jobs.approx_daily_stats(
        spark, write_input_tables(data_dir, listing_store=listings, gif_store=[])
    )
    assert collect_rows(stats.select("row_count", "time_estimate")) == [
        (90_000, about(60_000))
    ]


def test_listing_reach(spark, any_dir):
    exact_rows = query_exact_rows(any_dir, duckdb_sql.EXACT_LISTING_REACH)
    expected = [(topic, day, *map(about, counts)) for topic, day, *counts in exact_rows]
    assert collect_sorted_rows(jobs.approx_listing_reach(spark, any_dir)) == expected


def test_listing_age_quantiles(spark, any_dir):
    estimates = collect_sorted_rows(jobs.approx_listing_age_quantiles(spark, any_dir))
    exact_rows = query_exact_rows(any_dir, duckdb_sql.SORTED_LISTING_AGES)
    for estimate, (topic, month, hours) in zip(estimates, exact_rows, strict=True):
        count = len(hours)
        assert estimate[:3] == (topic, month, count)
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            lower_bound = hours[max(math.floor((quantile - 0.005) * count), 1) - 1]
            upper_bound = hours[min(math.ceil((quantile + 0.005) * count), count) - 1]
            assert lower_bound - 1e-6 <= value <= upper_bound + 1e-6


def check_frequent_terms(spark, data_dir):
    exact_counts = dict(query_exact_rows(data_dir, duckdb_sql.EXACT_SLUG_TERM_COUNTS))
    total = sum(exact_counts.values())
    estimates = collect_rows(jobs.approx_frequent_slug_terms(spark, data_dir))
    frequent_terms = {
        term for term, count in exact_counts.items() if count >= 0.005 * total
    }
    assert frequent_terms <= {term for term, _, _ in estimates}
    for term, estimate, total_terms in estimates:
        assert total_terms == total
        assert exact_counts[term] >= 0.004 * total
        assert abs(estimate - exact_counts[term]) <= 0.001 * total


def test_frequent_slug_terms(spark, any_dir):
    check_frequent_terms(spark, any_dir)


def test_frequent_slug_terms_with_long_tail_of_rare_terms(spark, data_dir):
    records = [
        {"slug": f"rare{n}-other{n}-common{n % 60}-middling{n % 90}"}
        for n in range(50_000)
    ]
    records += [{"slug": f"common{n % 30}"} for n in range(10_000)]
    pages = [{"page_id": n, "records": records[n::500]} for n in range(500)]
    check_frequent_terms(spark, write_input_tables(data_dir, gif_trending_pages=pages))
