"""Tests for report aggregation rules on small datasets that can be verified by hand."""

from datetime import date, datetime

import pytest

from pawtally import jobs
from pawtally.periods import Period
from pawtally.plans.reports.activity import read_activity
from pawtally.plans.reports.charts import build_chart_geometry
from pawtally.plans.reports.daily import build_report
from pawtally.schemas import DAILY_REPORT
from tests.support import frame, write_input_tables, collect_rows, collect_sorted_rows

FIRST_OF_APRIL = Period.parse("2021-04-01", "2021-04-02")


def listing(listing_id, species, day=1, topic="cat"):
    published_at = datetime(2021, 4, day, 12)
    return {
        "id": listing_id,
        "topic": topic,
        "species": species,
        "date_published": published_at,
    }


@pytest.fixture
def one_moment_dir(data_dir):
    """Write five listings with the same timestamp: two cats, a bird, a lowercase "cat" and a null species."""
    species = ["Cat", "Cat", "Bird", "cat", None]
    return write_input_tables(
        data_dir,
        listing_store=[listing(*row) for row in enumerate(species)],
        gif_store=[],
    )


def test_report_counts_distinct_timestamps_unless_distinct_is_disabled(
    spark, one_moment_dir
):
    activity = read_activity(spark, one_moment_dir)
    assert collect_sorted_rows(build_report(activity, FIRST_OF_APRIL)) == [
        ("2021-04-01", 1, 0, 0, 0),
        ("2021-04-02", 0, 0, 0, 0),
    ]
    row_counts_df = build_report(
        activity, FIRST_OF_APRIL, distinct=False, include_end_day=False
    )
    assert collect_rows(row_counts_df) == [("2021-04-01", 2, 0, 0, 0)]


def test_report_supports_custom_series(spark, one_moment_dir):
    series = {"birds": ("listing", "Bird")}
    report_df = jobs.daily_report(
        spark, one_moment_dir, period=FIRST_OF_APRIL, series=series
    )
    assert report_df.columns == ["date", "birds"]
    assert collect_rows(report_df) == [("2021-04-01", 1), ("2021-04-02", 0)]


def test_daily_stats_long_preserves_species_spellings(spark, one_moment_dir):
    stats_df = jobs.daily_stats_long(spark, one_moment_dir).select("species", "count")
    assert collect_rows(stats_df) == [(None, 0), ("Bird", 1), ("Cat", 1), ("cat", 1)]


def test_daily_stats_long_is_sorted_by_day(spark, sample_dir, as_if_large):
    days = [day for day, *_ in collect_rows(jobs.daily_stats_long(spark, sample_dir))]
    assert days == sorted(days)


def test_positional_pairs_misalign_days_while_comparison_joins_on_day(spark, data_dir):
    cats = [listing(day, "Cat", day) for day in (1, 2, 4)]
    dogs = [listing(day, "Dog", day, "dog") for day in (2, 3)]
    write_input_tables(data_dir, listing_store=cats + dogs)
    assert collect_sorted_rows(jobs.species_positional_pairs(spark, data_dir)) == [
        (1, "2021-04-01", 1, "2021-04-02", 1),
        (2, "2021-04-02", 1, "2021-04-03", 1),
    ]
    assert collect_rows(jobs.species_comparison(spark, data_dir)) == [
        ("2021-04-02", 1, 1)
    ]


def test_chart_stacks_cat_bars_on_dog_bars(spark):
    geometry_df = build_chart_geometry(
        frame(spark, DAILY_REPORT.ddl, [("4/1/21", 5, 6, 2, 1)])
    )
    assert collect_rows(geometry_df.select("series", "kind", "bottom", "top")) == [
        ("cat_adoption", "line", 0, 5),
        ("dog_adoption", "line", 0, 6),
        ("dog_post", "bar", 0, 1),
        ("cat_post", "bar", 1, 3),
    ]


def test_restatement_writes_zero_for_day_with_no_remaining_rows(
    spark, data_dir, out_dir
):
    updated_row = listing(1, "Cat", day=2) | {"stage_id": 1}
    stored_rows = [listing(1, "Cat", day=1), listing(2, "Cat", day=3)]
    write_input_tables(
        data_dir,
        listing_store=stored_rows,
        listing_stage=[updated_row],
        gif_store=[],
        gif_stage=[],
    )
    assert collect_sorted_rows(jobs.report_restatement(spark, data_dir, out_dir)) == [
        (date(2021, 4, 1), "listing", "Cat", 1, 0),
        (date(2021, 4, 2), "listing", "Cat", 0, 1),
    ]
    version_dfs = (
        spark.read.parquet(f"{out_dir}/daily_counts/{version}")
        for version in ("original", "restated")
    )
    counts = [[row[-1] for row in collect_sorted_rows(df)] for df in version_dfs]
    assert counts == [[1, 1], [0, 1, 1]]
