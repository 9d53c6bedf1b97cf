"""Tests for merge and feed validation jobs, using synthetic inputs and hand-computed results."""

import json
from datetime import date, timedelta

import pytest

from pawtally import jobs
from pawtally.presets import NEVER_TRENDED
from tests.samples import (
    NOON,
    make_listing_record,
    make_saved_search,
    search_page,
    make_stored_listing,
)
from tests.support import write_input_tables, collect_sorted_rows


def staged(*rows: dict) -> list[dict]:
    return [
        row | {"stage_id": row_number, "batch_id": row_number}
        for row_number, row in enumerate(rows, 1)
    ]


def gif(gif_id, slug, **extra_fields) -> dict:
    return {"gif_id": gif_id, "slug": slug} | extra_fields


@pytest.fixture
def staged_dir(data_dir):
    trending = [("a", "vacation"), ("a", "dog-park"), ("b", "doggy-dog"), ("c", "CAT")]
    gifs = staged(
        gif("new", "first", topic="dog"),
        gif("new", None, topic="cat"),
        gif("a", "cat", topic="cat"),
        *(
            gif(*row, topic="trending")
            for row in [*trending, (None, "cat"), trending[2]]
        ),
    )
    listings = staged(
        make_stored_listing(1, age="Baby"),
        make_stored_listing(1, age="Baby"),
        make_stored_listing(1, species=None, city="Ely"),
        make_stored_listing(2),
        make_stored_listing(2, topic="dog"),
        make_stored_listing(None),
    )
    return write_input_tables(
        data_dir,
        gif_stage=gifs,
        listing_stage=listings,
        trending_store=[gif("a", "old", species="Dog"), gif("z", "untouched")],
        listing_store=[make_stored_listing(listing_id) for listing_id in (1, 2, 3)],
    )


def test_gif_shared_merge(spark, staged_dir):
    merged_df = jobs.gif_shared_merge(spark, staged_dir).select(
        "gif_id", "slug", "species"
    )
    assert collect_sorted_rows(merged_df) == [
        ("a", "cat", "Dog"),
        ("new", None, "Dog"),
        ("z", "untouched", None),
    ]


def test_trending_stage_merge(spark, staged_dir):
    merged_df = jobs.trending_stage_merge(spark, staged_dir).select(
        "gif_id", "slug", "species"
    )
    assert collect_sorted_rows(merged_df) == [
        ("a", "vacation", "Dog"),
        ("b", "doggy-dog", None),
        ("z", "untouched", None),
    ]


def test_stage_conflicts(spark, staged_dir):
    assert collect_sorted_rows(jobs.stage_conflicts(spark, staged_dir)) == [
        ("gif", "trending", "a", 2, 2, 5),
        ("listing", "cat", "1", 2, 3, 3),
    ]


def test_listing_merge_changes(spark, staged_dir):
    assert collect_sorted_rows(jobs.listing_merge_changes(spark, staged_dir)) == [
        ("cat", 1, "update", "species,city"),
        ("cat", 2, "unchanged", None),
        ("cat", 3, "untouched", None),
        ("dog", 2, "insert", None),
    ]


def test_gif_keyword_filter(spark, staged_dir):
    filtered_df = jobs.gif_keyword_filter(spark, staged_dir).select("gif_id", "slug")
    assert collect_sorted_rows(filtered_df) == [
        (None, "cat"),
        ("a", "vacation"),
        ("b", "doggy-dog"),
    ]


def test_keyword_rule_audit(spark, staged_dir):
    assert collect_sorted_rows(jobs.keyword_rule_audit(spark, staged_dir)) == [
        ("cat", False, False, False, 1),
        ("cat", True, True, True, 1),
        ("dog", False, False, False, 1),
        ("trending", False, False, False, 1),
        ("trending", False, True, True, 1),
        ("trending", True, False, True, 1),
    ]


def test_trending_store_migration(spark, data_dir, out_dir):
    trending_rows = [
        gif("both", "cat-and-dog"),
        gif("held", "newer-cat"),
        gif("misspelt", "cat-doggo", species="dog"),
        gif("nowhere", "CAT"),
        gif("tagged", "cat", species="Dog"),
    ]
    write_input_tables(
        data_dir,
        trending_store=trending_rows,
        gif_store=[gif("held", None, species="Cat")],
    )
    migrated_df = jobs.trending_store_migration(spark, data_dir, out_dir)
    assert collect_sorted_rows(
        migrated_df.select("gif_id", "species", "slug", "origin")
    ) == [
        ("both", "Cat", "cat-and-dog", "slug"),
        ("both", "Dog", "cat-and-dog", "slug"),
        ("held", "Cat", None, "stored"),
        ("misspelt", "Cat", "cat-doggo", "slug"),
        ("tagged", "Dog", "cat", "tag"),
    ]
    quarantine_df = spark.read.parquet(f"{out_dir}/trending_store_migration/quarantine")
    assert collect_sorted_rows(quarantine_df.select("gif_id")) == [("nowhere",)]

    migrated_rows = migrated_df.toArrow().to_pylist()
    rerun_dir = write_input_tables(
        f"{data_dir}/again", trending_store=trending_rows, gif_store=migrated_rows
    )
    origins_df = jobs.trending_store_migration(spark, rerun_dir).select("origin")
    assert collect_sorted_rows(origins_df) == [("stored",)] * 5


def test_paged_listing_collection(spark, data_dir, out_dir):
    """Listings 1-5 share a timestamp, so the two-row limit selects 1 and 2; 1 fails validation."""
    next_week = NOON + timedelta(days=3)
    feed = [
        make_listing_record(1, gender="Unknown"),
        *(
            make_listing_record(listing_id, topic="any")
            for listing_id in (2, 2, 3, 4, 5)
        ),
        *(
            make_listing_record(10 + listing_id, id=listing_id, fetched_at=next_week)
            for listing_id in (2, 3)
        ),
    ]
    searches = [
        make_saved_search(1, page_size=1, page_count=2),
        make_saved_search(2, page_size=0),
    ]
    stored_listings = [make_stored_listing(4, topic="dog")]
    write_input_tables(
        data_dir,
        listing_feed=feed,
        listing_searches=searches,
        listing_store=stored_listings,
    )
    assert collect_sorted_rows(
        jobs.paged_listing_collection(spark, data_dir, out_dir)
    ) == [
        (1, date(2021, 3, 29), 5, 2, 1, 0, 1),
        (1, date(2021, 4, 5), 2, 2, 2, 2, 0),
        (2, date(2021, 3, 29), 5, 0, 0, 0, 2),
        (2, date(2021, 4, 5), 2, 0, 0, 0, 0),
    ]
    outputs = (
        collect_sorted_rows(
            spark.read.parquet(f"{out_dir}/paged_listing_collection/{name}")[
                "id", "topic"
            ]
        )
        for name in ("quarantine", "final")
    )
    assert list(outputs) == [[(1, "cat")], [(2, "cat"), (3, "cat"), (4, "dog")]]


def test_listing_json_scan(spark, data_dir):
    contact = {"address": {"city": 'O"Neil'}}
    tz_offset_record = make_listing_record(
        1, contact=contact, gender="", published_at="2021-04-02T12:00:00-0400"
    )
    write_input_tables(
        data_dir,
        listing_feed=[
            tz_offset_record,
            tz_offset_record,
            make_listing_record(2, contact={}, published_at="soon"),
        ],
    )
    assert collect_sorted_rows(jobs.listing_json_scan(spark, data_dir)) == [
        *[(1, "Cat", "Baby", "", None, 'O"Neil', NOON, "cat", 1)] * 2,
        (2, "Cat", "Baby", None, None, None, None, "cat", 2),
    ]


def test_gif_records_archive(spark, data_dir):
    never_trended_record = {"id": "n", "trending_datetime": NEVER_TRENDED}
    trending_pages = [
        {"page_id": 1, "records": [None, never_trended_record]},
        {"page_id": 2, "error_text": "down"},
    ]
    write_input_tables(
        data_dir,
        gif_search_pages=[search_page(1, "a")] * 2,
        gif_trending_pages=trending_pages,
    )
    assert collect_sorted_rows(
        jobs.gif_records_archive(spark, data_dir).drop("slug", "gif_url")
    ) == [
        ("search", 1, 0, "cat", "a", "2021-04-02 12:00:00", NOON),
        ("trending", 1, 0, None, None, None, None),
        ("trending", 1, 1, None, "n", NEVER_TRENDED, None),
    ]


def test_gif_repeated_time_loss(spark, data_dir):
    def make_page(page_id, *timestamps):
        body = json.dumps(
            {"data": [{"trending_datetime": timestamp} for timestamp in timestamps]}
        )
        return search_page(page_id, [], body=body)

    pages = [
        make_page(1, *[NEVER_TRENDED] * 3, None, None, "noon"),
        make_page(2, NEVER_TRENDED, "noon"),
    ]
    loss_df = jobs.gif_repeated_time_loss(
        spark, write_input_tables(data_dir, gif_search_pages=pages)
    )
    assert collect_sorted_rows(loss_df) == [("cat", NOON.date(), 8, 3, 2, 1, 2)]


def test_listing_feed_profile(spark, data_dir):
    ages = ["Âgé", "Âgé", "", None]
    feed = [
        make_listing_record(record_id, age=age) for record_id, age in enumerate(ages)
    ]
    profile_df = jobs.listing_feed_profile(
        spark, write_input_tables(data_dir, listing_feed=feed * 2)
    )
    assert collect_sorted_rows(profile_df.drop("topic", "fetch_month")) == [
        ("age", 4, 1, 1, 2, 3),
        ("city", 4, 4, 0, 0, None),
        ("gender", 4, 4, 0, 0, None),
        ("published_at", 4, 0, 0, 1, 19),
        ("species", 4, 0, 0, 1, 3),
    ]
