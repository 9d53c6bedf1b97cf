"""Tests for report and history jobs, using small synthetic inputs and hand-computed results."""

from datetime import date, timedelta

import pytest

from pawtally import jobs
from tests.samples import (
    NOON,
    make_listing_record,
    make_saved_search,
    search_page,
    make_stored_listing,
)
from tests.support import write_input_tables, collect_sorted_rows

DAY = timedelta(days=1)
MARCH, APRIL = date(2021, 3, 1), date(2021, 4, 1)
WEDNESDAY = date(2021, 3, 31)
FRIDAY = date(2021, 4, 2)


@pytest.fixture(scope="module")
def stores(tmp_path_factory):
    """Write sample GIFs and listings: one cat on Wednesday, two on Friday and a dog on Monday."""
    listings = [
        make_stored_listing(1, -2, city="Ely"),
        make_stored_listing(2, city="Ely", age="Baby", gender="Male"),
        make_stored_listing(3, city="Ada", age="Baby", animal_id=9),
        make_stored_listing(4, 3, topic="dog", species="Dog", animal_id=9),
        make_stored_listing(5, species=None, date_published=None),
    ]
    gifs = [
        ("a", "Cat", "nap-nap-a", "link", NOON - 3 * DAY),
        ("b", "Cat", "zoom--nap", "", NOON),
        ("b", "Dog", None, "", NOON + DAY),
        ("c", "Dog", "nap", "link", None),
    ]
    columns = ("gif_id", "species", "slug", "gif_url", "trending_datetime")
    return write_input_tables(
        tmp_path_factory.mktemp("stores"),
        listing_store=listings,
        listing_feed=[make_listing_record(6, animal_id=4)],
        gif_store=[dict(zip(columns, gif)) for gif in gifs],
        gif_stage=[{"gif_id": "d", "gif_url": ""}],
        gif_search_pages=[search_page(1, "e")],
    )


@pytest.fixture(scope="module")
def fetches(tmp_path_factory):
    """Write a listing feed with status changes, plus three saved searches.

    Listing 1 is adopted after two days and then becomes adoptable again. Listing 2 is adopted
    after five days. Listing 3 is outside the first search's radius.
    """
    observations = [
        (1, 0, "adoptable"),
        (1, 1, "adoptable"),
        (1, 2, "adopted"),
        (1, 3, "adoptable"),
    ]
    observations += [(2, 3, "adoptable"), (2, 8, "adopted")]
    feed = [
        make_listing_record(
            record_id, id=listing_id, fetched_at=NOON + day_offset * DAY, status=status
        )
        for record_id, (listing_id, day_offset, status) in enumerate(observations)
    ]
    feed.append(
        make_listing_record(9, id=3, lat=42.0, published_at="2021-03-26T23:00:00")
    )
    searches = [
        make_saved_search(1),
        make_saved_search(2, lat=42.0),
        make_saved_search(3, lat=41.0, miles=70),
    ]
    searches[2]["after_date"] = APRIL
    return write_input_tables(
        tmp_path_factory.mktemp("fetches"), listing_feed=feed, listing_searches=searches
    )


def test_chart_series(spark, data_dir):
    csv_lines = ["4/1/21,1,2,3,4", "4/2/21,1,2,3"]
    report_lines = [
        {"file_id": 1, "line_no": n, "line_text": text}
        for n, text in enumerate(csv_lines, 1)
    ]
    assert collect_sorted_rows(
        jobs.chart_series(
            spark, write_input_tables(data_dir, report_lines=report_lines)
        )
    ) == [
        (1, 1, "4/1/21", "cat_adoption", "line", 1, 0, 1),
        (1, 1, "4/1/21", "cat_post", "bar", 3, 4, 7),
        (1, 1, "4/1/21", "dog_adoption", "line", 2, 0, 2),
        (1, 1, "4/1/21", "dog_post", "bar", 4, 0, 4),
    ]


def test_listing_daily_volume(spark, stores):
    assert collect_sorted_rows(jobs.listing_daily_volume(spark, stores)) == [
        ("cat", None, 0),
        ("cat", "2021-03-31", 1),
        ("cat", "2021-04-02", 2),
        ("dog", "2021-04-05", 1),
    ]


def test_report_day_groups(spark, stores):
    zero_volume_group, *other_groups = collect_sorted_rows(
        jobs.report_day_groups(spark, stores)
    )
    assert zero_volume_group[:3] == (0, 0, 105)
    assert other_groups == [
        (0, 1, 1, "2021-04-05", "0", "0"),
        (1, 0, 2, "2021-03-31,2021-04-02", "0,1", "0,0"),
    ]


def test_gif_species_overlap(spark, stores):
    assert collect_sorted_rows(jobs.gif_species_overlap(spark, stores)) == [
        (None, 0, 1, 0),
        (date(2021, 3, 30), 1, 0, 0),
        (FRIDAY, 0, 0, 1),
    ]


def test_report_undercount(spark, stores):
    assert collect_sorted_rows(
        jobs.report_undercount(spark, stores).filter("species = 'Cat'")
    ) == [
        (date(2021, 3, 30), "gif", "Cat", 1, 1, 0, 1),
        (WEDNESDAY, "listing", "Cat", 1, 1, 0, 1),
        (FRIDAY, "gif", "Cat", 1, 1, 0, 1),
        (FRIDAY, "listing", "Cat", 2, 1, 1, 2),
    ]


def test_volume_rollup(spark, stores):
    assert collect_sorted_rows(jobs.volume_rollup(spark, stores)) == [
        ("all", None, 2, 1, 2, 1),
        ("month", MARCH, 1, 0, 1, 0),
        ("month", APRIL, 1, 1, 1, 1),
        ("week", date(2021, 3, 29), 2, 0, 2, 1),
        ("week", date(2021, 4, 5), 0, 1, 0, 0),
    ]


def test_volume_trend_and_spikes(spark, stores):
    trend_df = jobs.volume_trend_and_spikes(spark, stores).filter(
        "series = 'cat_adoption'"
    )
    assert collect_sorted_rows(trend_df.filter("volume > 0").drop("series")) == [
        (WEDNESDAY, 1, pytest.approx(1 / 7), 0, False),
        (FRIDAY, 1, pytest.approx(2 / 7), pytest.approx(1 / 28), True),
    ]


def test_gif_listing_lag_correlation(spark, stores):
    """In the 235-day range, the only dog listing lags the only dog GIF by two days."""
    correlation_df = jobs.gif_listing_lag_correlation(spark, stores)
    assert collect_sorted_rows(
        correlation_df.filter("species = 'Dog' AND lag_days IN (-2, 2)")
    ) == [
        ("Dog", -2, 233, pytest.approx(-1 / 232)),
        ("Dog", 2, 233, pytest.approx(1)),
    ]


def test_listing_mix(spark, stores):
    mix_df = jobs.listing_mix(spark, stores).filter(
        "topic = 'cat' AND month_start = '2021-04-01'"
    )
    assert collect_sorted_rows(mix_df.drop("topic", "month_start")) == [
        ("age", "Baby", None, 2, 1.0),
        ("age_gender", "Baby", None, 1, 0.5),
        ("age_gender", "Baby", "Male", 1, 0.5),
        ("gender", None, None, 1, 0.5),
        ("gender", None, "Male", 1, 0.5),
        ("total", None, None, 2, 1.0),
    ]


def test_top_cities_monthly(spark, stores):
    assert collect_sorted_rows(jobs.top_cities_monthly(spark, stores)) == [
        ("cat", MARCH, 1, "Ely", 1, 0),
        ("cat", APRIL, 1, "Ada", 1, 0),
        ("cat", APRIL, 2, "Ely", 1, 1),
    ]


def test_gif_listing_response(spark, stores):
    assert collect_sorted_rows(
        jobs.gif_listing_response(spark, stores).drop("trending_datetime")
    ) == [
        ("a", "Cat", 0, 1, NOON - 2 * DAY),
        ("b", "Cat", 1, 2, NOON),
        ("b", "Dog", 0, 1, NOON + 3 * DAY),
    ]


def test_top_slug_terms_weekly(spark, stores):
    assert collect_sorted_rows(jobs.top_slug_terms_weekly(spark, stores)) == [
        ("Cat", date(2021, 3, 29), 1, "nap", 2),
        ("Cat", date(2021, 3, 29), 2, "zoom", 1),
    ]


def test_relisting_groups(spark, stores):
    groups = collect_sorted_rows(jobs.relisting_groups(spark, stores))
    assert groups == [(1, 1, 1), (2, 2, 1), (3, 3, 3), (4, 3, 3), (5, 5, 1), (6, 3, 3)]


def test_gif_alias_groups(spark, stores):
    groups = collect_sorted_rows(jobs.gif_alias_groups(spark, stores))
    assert groups == [
        ("a", "a", 2),
        ("b", "b", 1),
        ("c", "a", 2),
        ("d", "d", 1),
        ("e", "e", 1),
    ]


def test_listing_history(spark, fetches):
    history_df = jobs.listing_history(spark, fetches).filter("id = 1")
    assert collect_sorted_rows(
        history_df["version_no", "status", "valid_from", "valid_to", "sightings"]
    ) == [
        (1, "adoptable", NOON, NOON + 2 * DAY, 2),
        (2, "adopted", NOON + 2 * DAY, NOON + 3 * DAY, 1),
        (3, "adoptable", NOON + 3 * DAY, None, 1),
    ]


def test_listing_days_to_adoption(spark, fetches):
    days_to_adoption_df = jobs.listing_days_to_adoption(spark, fetches)
    assert collect_sorted_rows(days_to_adoption_df) == [("cat", "Baby", 3, 2, 3.5, 3.5)]


def test_report_completeness(spark, fetches):
    assert collect_sorted_rows(jobs.report_completeness(spark, fetches)) == [
        ("cat", date(2021, 3, 26), 1, 0, 0, 1),
        ("cat", FRIDAY, 2, 1, 2, 2),
    ]


def test_search_area_daily_volume(spark, fetches):
    assert collect_sorted_rows(jobs.search_area_daily_volume(spark, fetches)) == [
        (1, FRIDAY, 2, 2),
        (2, date(2021, 3, 26), 1, 1),
        (3, FRIDAY, 2, 2),
    ]


def test_search_cover_plan(spark, fetches):
    assert collect_sorted_rows(jobs.search_cover_plan(spark, fetches)) == [
        (1, 1, 2, 2),
        (2, 2, 1, 3),
    ]
