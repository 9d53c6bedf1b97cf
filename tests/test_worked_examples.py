"""Test jobs on small synthetic inputs against results hand-computed from their requirements."""

from datetime import timedelta
from pathlib import Path

import pytest

from pawtally import jobs
from pawtally.periods import Period
from pawtally.presets import GifSearch
from pawtally.sources.report_files import HEADER
from tests.samples import (
    NOON,
    make_listing_record,
    make_saved_search,
    search_page,
    make_stored_listing,
)
from tests.support import write_input_tables, settings, collect_sorted_rows


def offset_from_noon(days=0, **kwargs):
    return NOON + timedelta(days=days, **kwargs)


def day(offset):
    return offset_from_noon(offset).date()


def make_fetch_record(record_id, listing_id, day_offset, status="adoptable"):
    return make_listing_record(
        record_id, id=listing_id, fetched_at=offset_from_noon(day_offset), status=status
    )


def test_report_gaps(spark, data_dir):
    write_input_tables(
        data_dir,
        listing_store=[make_stored_listing(1, 1), make_stored_listing(2, 4)],
        gif_store=[],
    )
    gaps_df = jobs.report_gaps(spark, data_dir, Period(day(0), day(5)))
    assert collect_sorted_rows(gaps_df) == [
        ("cat_adoption", day(0), day(0), 1),
        ("cat_adoption", day(2), day(3), 2),
        *(
            (series, day(0), day(4), 5)
            for series in ("cat_post", "dog_adoption", "dog_post")
        ),
    ]


def test_stale_listings(spark, data_dir):
    adopted = [
        make_fetch_record(1, 1, 0),
        make_fetch_record(2, 1, 1, "adopted"),
        make_fetch_record(3, 1, 2, None),
    ]
    relisted = [make_fetch_record(5, 2, 0, "adopted"), make_fetch_record(4, 2, 1)]
    never_stored = [make_fetch_record(6, 3, 0, "adopted")]
    stored_listings = [
        make_stored_listing(1),
        make_stored_listing(2),
        make_stored_listing(1, topic="dog"),
    ]
    write_input_tables(
        data_dir,
        listing_feed=adopted + relisted + never_stored,
        listing_store=stored_listings,
    )
    stale_df = jobs.stale_listings(spark, data_dir)
    assert collect_sorted_rows(stale_df) == [
        (1, "cat", NOON, "adopted", offset_from_noon(1))
    ]


def test_city_spellings(spark, data_dir):
    cities = [
        "New Ely",
        "New Ely",
        "new  ely ",
        "NEW ELY",
        "Newely",
        "rye",
        "Rye",
        "",
        " ",
        None,
    ]
    write_input_tables(
        data_dir,
        listing_store=[
            make_stored_listing(n, city=city) for n, city in enumerate(cities)
        ],
    )
    assert collect_sorted_rows(jobs.city_spellings(spark, data_dir)) == [
        ("NEW ELY", "New Ely", 1),
        ("new  ely ", "New Ely", 1),
        ("rye", "Rye", 1),
    ]


def test_adoption_survival(spark, data_dir):
    """One of four listings is adopted on day 2, one is censored, then one of two is adopted on day 5."""
    outcomes = [
        (1, 2, "adopted"),
        (2, 3, "adoptable"),
        (3, 5, "adopted"),
        (4, 9, "adoptable"),
    ]
    feed = [make_fetch_record(n, n, 0) for n in range(1, 5)] + [
        make_fetch_record(10 + outcome[0], *outcome) for outcome in outcomes
    ]
    survival_df = jobs.adoption_survival(
        spark, write_input_tables(data_dir, listing_feed=feed)
    )
    assert collect_sorted_rows(survival_df) == [
        ("cat", 2, 4, 1, 0.75),
        ("cat", 5, 2, 1, 0.375),
    ]


def test_animal_daily_volume(spark, data_dir):
    """Listing 3 is transitively linked to listing 1 via listing 2, which is only in the feed."""
    stored_listings = [
        make_stored_listing(1),
        make_stored_listing(3, 1, animal_id=2),
        make_stored_listing(4, 1),
    ]
    write_input_tables(
        data_dir,
        listing_store=stored_listings,
        listing_feed=[make_listing_record(2, animal_id=1)],
    )
    volume_df = jobs.animal_daily_volume(spark, data_dir)
    assert collect_sorted_rows(volume_df) == [
        ("cat", day(0), 1, 1),
        ("cat", day(1), 2, 1),
    ]


@pytest.fixture
def two_runs(data_dir):
    pages = [
        search_page(1, "ab"),
        search_page(2, "", 1, body=None),
        search_page(3, "bc", 2),
        search_page(4, "xyz", 3),
        search_page(5, "cd", 4, run_id=2),
    ]
    stored_gifs = [{"gif_id": "a", "species": "Cat"}]
    return write_input_tables(
        data_dir, gif_search_pages=[*pages, pages[0]], gif_store=stored_gifs
    )


def test_gif_run_audit(spark, two_runs):
    audit_df = jobs.gif_run_audit(spark, two_runs, GifSearch(quota=3))
    assert collect_sorted_rows(audit_df) == [(1, "cat", 3, 4, 2), (2, "cat", 1, 2, 1)]


def test_gif_quota_waste(spark, two_runs):
    waste_df = jobs.gif_quota_waste(spark, two_runs, GifSearch(quota=3))
    assert collect_sorted_rows(waste_df) == [("cat", day(0), 5, 1, 3)]


def test_gif_page_overlap(spark, two_runs):
    assert collect_sorted_rows(
        jobs.gif_page_overlap(spark, two_runs).drop("topic")
    ) == [
        (1, 1, 2, 2, 2),
        (2, 1, 0, 0, 0),
        (3, 1, 2, 1, 1),
        (4, 1, 3, 3, 3),
        (5, 2, 2, 2, 1),
    ]


def test_load_reconciliation(spark, two_runs):
    staged_gifs = [{"topic": "cat", "gif_id": gif_id} for gif_id in "abb"]
    rejected_record = make_listing_record(2, species="Rabbit")
    write_input_tables(
        two_runs,
        gif_stage=staged_gifs,
        listing_feed=[make_listing_record(1), rejected_record],
        listing_stage=[make_stored_listing(1)],
        listing_store=[make_stored_listing(1), make_stored_listing(7)],
    )
    assert collect_sorted_rows(
        jobs.load_reconciliation(spark, two_runs, GifSearch(quota=3))
    ) == [
        ("gif", "cat", "b", True, True, False, offset_from_noon(minutes=2)),
        ("gif", "cat", "c", True, False, False, offset_from_noon(minutes=4)),
        ("gif", "cat", "d", True, False, False, offset_from_noon(minutes=4)),
        ("listing", "cat", "7", False, False, True, None),
    ]


def test_gif_refetch_plan(spark, data_dir):
    attempts_by_offset = {
        0: [("ok", 0), (None, 1)],
        100: [(None, 0), ("ok", 1)],
        200: [("ok", 0), (None, 0)],
        300: [(None, 0), ("ok", 0)],
        400: [(None, 0)],
    }
    pages = [
        search_page(offset + n, "", minutes, page_offset=offset)
        | ({} if ok else {"body": None})
        for offset, attempts in attempts_by_offset.items()
        for n, (ok, minutes) in enumerate(attempts)
    ]
    plan_df = jobs.gif_refetch_plan(
        spark, write_input_tables(data_dir, gif_search_pages=pages)
    )
    assert [row[4:] for row in collect_sorted_rows(plan_df)] == [
        (0, offset_from_noon(minutes=1), NOON),
        (200, NOON, NOON),
        (400, NOON, None),
    ]


def test_gif_search_results(spark, data_dir):
    ids = ["old-cat", "CAT", "hotdog", "bird", "cat-and-dog", "vacation"]
    pages = [search_page(1, ids), search_page(2, ["cat-for-adults"], rating="pg")]
    write_input_tables(data_dir, gif_search_pages=pages)
    results_df = jobs.gif_search_results(
        spark, data_dir, GifSearch(page_size=2, max_offset=3)
    )
    assert [row[:4] for row in collect_sorted_rows(results_df)] == [
        ("cat", 0, 0, "vacation"),
        ("cat", 0, 1, "cat-and-dog"),
        ("cat", 2, 0, "CAT"),
        ("dog", 0, 0, "cat-and-dog"),
        ("dog", 0, 1, "hotdog"),
    ]


def test_listing_search_results_with_small_and_large_limits(spark, data_dir):
    """Listings 2n and 2n + 1 were both published n hours before noon."""
    feed = [
        make_listing_record(
            n, published_at=offset_from_noon(hours=-(n // 2)).isoformat()
        )
        for n in range(1500)
    ]
    feed += [
        make_fetch_record(2000, 1, 1, "adopted"),
        make_listing_record(2001, id=2, lat=41.0),
    ]
    searches = [
        make_saved_search(1, page_size=2, page_count=2),
        make_saved_search(2, page_size=1001),
    ]
    write_input_tables(data_dir, listing_feed=feed, listing_searches=searches)
    results = [
        row[:4]
        for row in collect_sorted_rows(jobs.listing_search_results(spark, data_dir))
    ]
    assert results[:4] == [(1, 1, 1, 0), (1, 1, 2, 3), (1, 2, 1, 4), (1, 2, 2, 5)]
    assert results[4:] == [
        (2, 1, pos, n) for pos, n in enumerate([0, *range(3, 1003)], 1)
    ]


def test_listing_late_pulls(spark, data_dir):
    arrivals = [(1, 10), (2, 9), (3, 7), (3, 10), (4, 11)]
    feed = [
        make_listing_record(
            n, pull_id=pull_id, fetched_at=offset_from_noon(hours=hours)
        )
        for n, (pull_id, hours) in enumerate(arrivals)
    ]
    late_pulls_df = jobs.listing_late_pulls(
        spark, write_input_tables(data_dir, listing_feed=feed + feed)
    )
    assert collect_sorted_rows(late_pulls_df) == [(3, 2, 1, 3 * 3600)]


def test_adoptable_stock_daily(spark, data_dir):
    feed = [
        make_fetch_record(1, 1, -5),
        make_fetch_record(2, 1, 1),
        make_fetch_record(3, 2, 1),
        make_fetch_record(4, 2, 2, "adopted"),
    ]
    write_input_tables(data_dir, listing_feed=feed)
    stock_df = jobs.adoptable_stock_daily(
        spark, data_dir, Period(day(0), day(3)), ["cat"]
    )
    assert collect_sorted_rows(
        stock_df.select("day", "on_offer", "arrived", "departed")
    ) == [
        (day(0), 1, 0, 0),
        (day(1), 2, 1, 2),
        (day(2), 0, 0, 0),
    ]


def test_city_daily_report(spark, data_dir):
    same_time_listings = [make_stored_listing(n, city="Ely") for n in (1, 2)]
    other_listings = [
        make_stored_listing(3, 1, species="Dog"),
        make_stored_listing(4, 2, city="Rye"),
    ]
    write_input_tables(data_dir, listing_store=same_time_listings + other_listings)
    assert collect_sorted_rows(
        jobs.city_daily_report(spark, data_dir, period=Period(day(0), day(2)))
    ) == [
        (None, day(0), 0, 0),
        (None, day(1), 0, 1),
        (None, day(2), 0, 0),
        ("Ely", day(0), 1, 0),
        ("Ely", day(1), 0, 0),
        ("Ely", day(2), 0, 0),
    ]


def test_dashboard_extract(spark, data_dir):
    """Record keys sort lexicographically, so 10 comes before 9."""
    stored_listings = [
        make_stored_listing(9),
        make_stored_listing(10),
        make_stored_listing(11, species="cat"),
    ]
    gif = {"gif_id": "g", "species": "Cat", "trending_datetime": NOON}
    feed = [make_fetch_record(2, 9, 0), make_fetch_record(1, 9, 1, "adopted")]
    write_input_tables(
        data_dir, listing_store=stored_listings, gif_store=[gif], listing_feed=feed
    )
    extract_df = jobs.dashboard_extract(spark, data_dir)
    assert collect_sorted_rows(
        extract_df.select("record_key", "status", "lat", "report_weight")
    ) == [
        ("10", None, None, 1),
        ("11", None, None, 0),
        ("9", "adopted", 40.0, 0),
        ("g", None, None, 1),
    ]


def test_report_folder_history(spark, tmp_path, out_dir):
    corrected_lines = [f"4/2/21,{n},0,0,0" for n in range(300, 0, -1)]
    lines_by_file = {
        "week 9.csv": [
            HEADER,
            "2021-04-02,7,0,0,0",
            "2021/04/04,0,0,2,3",
            "total,7,0,2,3",
        ],
        "week 10.csv": [HEADER, *corrected_lines, "4/4/21,0,0,2,3"],
        "notes.txt": ["2021-04-03,9,9,9,9"],
    }
    reports_dir = tmp_path / "saved"
    reports_dir.mkdir()
    for name, lines in lines_by_file.items():
        (reports_dir / name).write_text("\r\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        history_df = jobs.report_folder_history(spark, str(reports_dir), out_dir)

    assert collect_sorted_rows(history_df) == [
        (day(0), 10, 2, 2, 1, 0, 0, 0, 0),
        (day(1), None, 0, 0, 0, 0, 0, 0, 0),
        (day(2), 10, 2, 1, 0, 0, 2, 3, 5),
    ]
    history_dir = f"{out_dir}/report_folder_history"
    assert (
        Path(history_dir, "daily_report.csv").read_text().splitlines()[2]
        == "2021-04-03,0,0,0,0"
    )
    quarantine_df = spark.read.parquet(f"{history_dir}/quarantine")
    assert collect_sorted_rows(quarantine_df) == [
        ("week 9.csv", 9, "total,7,0,2,3", "bad_date")
    ]
    assert spark.read.parquet(f"{history_dir}/chart_data").count() == 12
