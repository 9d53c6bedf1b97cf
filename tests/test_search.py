"""Test the substring index, cursor pagination and spatial grids against brute-force results."""

import json
import math
import random
from datetime import datetime

import pytest

from pawtally import jobs
from pawtally.operators import neighbourhoods
from pawtally.operators.neighbourhoods import PointPyramid
from pawtally.operators.paging import Ordering, PagedLists
from pawtally.operators.spatial import explode_to_cells, join_within_radius
from pawtally.operators.substring_index import SubstringIndex
from pawtally.plans.searches.catalog import CatalogSearch
from pawtally.plans.searches.duckdb_sql import CATALOG_TERM_PAGES
from pawtally.presets import GifSearch
from tests.samples import NOON, make_listing_record, search_page
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    frame,
    write_input_tables,
    collect_rows,
    settings,
    collect_sorted_rows,
    table_files,
)

CIRCLE_SCHEMA = "circle int, centre_lat double, centre_lon double, miles double"

# A city, the date line, near the north pole, and the south pole.
EDGE_CASE_COORDINATES = [(25.76, -80.19), (0.0, 180.0), (89.99, 10.0), (-90.0, 0.0)]


def haversine_miles(origin, destination):
    lat1, lon1, lat2, lon2 = map(math.radians, (*origin, *destination))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 3958.8
        * math.asin(min(1, math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )


def generate_coordinates(count):
    rng = random.Random(0)
    for lat, lon in rng.choices(EDGE_CASE_COORDINATES, k=count):
        stddev = rng.choice([0, 0.02, 0.5, 40])
        lat = max(-90.0, min(90.0, rng.gauss(lat, stddev)))
        yield lat, (rng.gauss(lon, stddev if abs(lat) < 80 else 200) + 180) % 360 - 180


def test_terms_of_any_length_match_once_per_text(spark, out_dir):
    rng = random.Random(0)

    def random_string(length_limit):
        return "".join(rng.choices("aaab-%🐾", k=rng.randrange(length_limit)))

    texts = [None, *(random_string(25) for _ in range(200))]
    terms = [None, "", "z", "\\", *(random_string(9) for _ in range(300)), *texts[:20]]
    index = SubstringIndex.build(
        frame(spark, "id int, text string", enumerate(texts)), out_dir
    )
    matches_df = index.find(frame(spark, "term string", zip(terms)))
    assert collect_sorted_rows(matches_df.select("term", "id")) == [
        (term, text_id)
        for term in sorted(set(filter(None, terms)))
        for text_id, text in enumerate(texts)
        if term in (text or "")
    ]


def test_lookup_reads_only_posting_list_of_rarest_ngram(spark, out_dir):
    texts = [*(f"funny-cat-{i}" for i in range(500)), "funny-catfish"]
    index = SubstringIndex.build(frame(spark, "text string", zip(texts)), out_dir)
    terms_df = frame(
        spark, "term string", [("catf",), ("funny-catfish",), ("funny-cow",)]
    )
    assert index.candidates(terms_df).count() == 2


def test_deep_cursor_pagination_handles_ties_and_null_timestamps(spark, out_dir):
    # The first timestamp falls in New York's daylight saving time gap.
    timestamps = [
        datetime(2021, 3, 14, 2, 30),
        datetime(2021, 3, 14, 2, 29, 59, 999999),
        None,
    ]
    sorted_rows = [("cat", ts, f"g{n:04}") for ts in timestamps for n in range(2990)]
    other_term_row = ("dog", NOON, "g")
    df = frame(
        spark,
        "term string, time timestamp_ntz, id string",
        [*sorted_rows, other_term_row],
    )
    paged_lists = PagedLists(
        spark, out_dir, "term", Ordering(("time", "id"), descending=("time",))
    )
    pages_df = paged_lists.save(df.repartition(3), 100).filter("term = 'cat'")
    assert collect_sorted_rows(
        pages_df.select("page_offset", "row_count", "total_count", "last.id")
    )[-2:] == [
        (8800, 100, 8970, "g2919"),
        (8900, 70, 8970, "g2989"),
    ]

    def get_page(offset):
        return paged_lists.page(
            "cat", dict(zip(df.columns, sorted_rows[offset - 1])) if offset else None
        )

    timezone_conf = {"spark.sql.session.timeZone": "America/New_York"}
    with settings(spark, timezone_conf | {"spark.sql.maxMetadataStringLength": "2000"}):
        for offset in (0, 2900, 5900, 6543, 8900, 8970):
            assert collect_rows(get_page(offset)) == sorted_rows[offset : offset + 100]
        pushed_filters = get_executed_plan(get_page(5100)).split("PushedFilters")[1]
    assert (
        "GreaterThan(id,g2109)" in pushed_filters
        and "LessThan(id,g2309)" in pushed_filters
    )


def test_catalog_search_uses_latest_entry_per_gif(spark, data_dir, out_dir):
    entries = [
        ("a", "dog", NOON),
        ("a", "VACATION", None),
        ("b", "cat", NOON),
        (None, "cat", NOON),
    ]
    columns = ("gif_id", "slug", "trending_datetime")
    catalog = [dict(zip(columns, entry), entry_id=i) for i, entry in enumerate(entries)]
    write_input_tables(data_dir, gif_catalog=catalog)
    pages_df = jobs.catalog_term_search(spark, data_dir, out_dir, ["Cat", "cat", "dog"])
    assert collect_sorted_rows(pages_df) == [
        ("cat", 0, 2, 2, "b", "a"),
        ("dog", 0, 0, 0, None, None),
    ]
    search = CatalogSearch(spark, out_dir)
    first, second = search.page("CAT").collect()
    assert (
        search.page("cat", after=first).collect() == [second]
        and second.slug == "VACATION"
    )

    index_files = table_files(f"{out_dir}/catalog_search/index")
    search.refresh(data_dir)
    assert table_files(f"{out_dir}/catalog_search/index") == index_files
    write_input_tables(
        data_dir, gif_catalog=[{"entry_id": 9, "gif_id": "b", "slug": "hot-dog"}]
    )
    pages_df = jobs.catalog_term_search(spark, data_dir, out_dir, ["cat", "t-d"])
    assert collect_sorted_rows(pages_df) == [
        ("cat", 0, 1, 1, "a", "a"),
        ("t-d", 0, 1, 1, "b", "b"),
    ]


def test_gif_matching_multiple_terms_is_stored_once(spark, data_dir, out_dir):
    rng = random.Random(2)
    catalog = [
        {
            "entry_id": i,
            "gif_id": f"g{i}",
            "slug": "".join(rng.choices("abcd", k=rng.randrange(150))),
            "trending_datetime": rng.choice([None, NOON.replace(minute=i % 60)]),
        }
        for i in range(40_000)
    ]
    terms = [
        *"abcd",
        *(first + second for first in "abcd" for second in "abcd"),
        "abcd",
        "abcdabcda",
    ]
    write_input_tables(
        data_dir,
        gif_catalog=catalog,
        gif_store=[{"gif_id": "x", "slug": "-".join(terms)}],
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        pages_df = jobs.catalog_term_search(spark, data_dir, out_dir)
    assert_matches_sql(pages_df, data_dir, CATALOG_TERM_PAGES)
    assert spark.read.parquet(f"{out_dir}/catalog_search/results/rows").count() <= len(
        catalog
    )

    undated_matches = (
        gif for gif in catalog if not gif["trending_datetime"] and "abcd" in gif["slug"]
    )
    ids = sorted(gif["gif_id"] for gif in undated_matches)
    cursor = {"trending_datetime": None, "gif_id": ids[3000]}
    page_df = CatalogSearch(spark, out_dir).page("abcd", cursor)
    assert page_df.columns == ["term", "gif_id", "slug", "trending_datetime"]
    assert [row.gif_id for row in page_df.collect()] == ids[3001:3101]


def test_catalog_is_indexed_incrementally_and_searched_in_full(
    spark, data_dir, out_dir
):
    rng = random.Random(1)

    def make_entry(entry_id, gif_id, slug):
        return {
            "entry_id": entry_id,
            "gif_id": gif_id,
            "slug": slug,
            "trending_datetime": NOON,
        }

    initial_entries = [
        make_entry(2 * n, f"g{n}", f"cat-{rng.random()}") for n in range(1000)
    ]
    write_input_tables(
        data_dir,
        gif_catalog=initial_entries,
        gif_store=[{"gif_id": "x", "slug": "cat-dog-t-og-hotdog"}],
    )
    CatalogSearch(spark, out_dir).refresh(data_dir)
    initial_files = table_files(out_dir)

    renamed = make_entry(5000, "g1", "dog")
    null_slug = make_entry(5001, "g2", None)
    outdated = make_entry(1, "g3", "dog")
    new = make_entry(5002, "h", "hotdog")
    write_input_tables(
        data_dir, gif_catalog=[renamed, null_slug, outdated, new, initial_entries[4]]
    )
    pages_df = jobs.catalog_term_search(spark, data_dir, out_dir)
    totals = dict(collect_rows(pages_df.select("term", "total_count")))
    assert totals == {"cat": 998, "t": 999, "dog": 2, "og": 2, "hotdog": 1}
    assert_matches_sql(pages_df, data_dir, CATALOG_TERM_PAGES)
    assert initial_files < table_files(f"{out_dir}/catalog_search/index")


@pytest.mark.parametrize("max_offset", [None, 5500, 70])
def test_fetched_gifs_are_paginated_to_any_depth_for_all_terms(
    spark, data_dir, max_offset
):
    def make_record(i):
        timestamp = f"2021-04-{1 + i % 29:02} 12:00:00" if i % 5 else None
        return {"id": f"g{i:04}", "slug": f"Cat-{i}", "trending_datetime": timestamp}

    records = list(map(make_record, range(6000)))
    write_input_tables(
        data_dir,
        gif_search_pages=[search_page(1, "", body=json.dumps({"data": records}))],
    )
    terms = ["7", "CAT", "owl", "t-59"]
    search = GifSearch(dict.fromkeys(terms, "Cat"), max_offset=max_offset)
    results_df = jobs.gif_search_results(spark, data_dir, search)

    records.sort(key=lambda gif: gif["trending_datetime"] or "", reverse=True)
    ids_by_term = {
        t: [gif["id"] for gif in records if t.lower() in gif["slug"].lower()]
        for t in terms
    }
    assert collect_sorted_rows(results_df.drop("slug", "trending_datetime")) == [
        (term, position // 100 * 100, position % 100, gif_id)
        for term, gif_ids in ids_by_term.items()
        for position, gif_id in enumerate(gif_ids[:max_offset])
    ]


def test_radius_join_matches_brute_force_with_bounded_cell_count(spark):
    radii = [0.001, 1.0, 50.0, 2000.0, 13_000.0]
    circle_specs = (
        (*centre, miles)
        for centre in [*EDGE_CASE_COORDINATES, (60.5, 179.0)]
        for miles in radii
    )
    circles = [(i, *spec) for i, spec in enumerate(circle_specs)]
    points = [(i, *coords) for i, coords in enumerate(generate_coordinates(600))]
    cell_counts_df = (
        explode_to_cells(frame(spark, CIRCLE_SCHEMA, circles)).groupBy("circle").count()
    )
    assert max(count for _, count in collect_rows(cell_counts_df)) <= 60

    joined_df = join_within_radius(
        frame(spark, "point int, lat double, lon double", points),
        frame(spark, CIRCLE_SCHEMA, circles),
    )
    assert collect_sorted_rows(joined_df.select("point", "circle")) == [
        (point_id, circle_id)
        for point_id, *coords in points
        for circle_id, *centre, miles in circles
        if haversine_miles(coords, centre) <= miles
    ]


def test_pyramid_counts_and_kth_nearest_distances_match_brute_force(spark, monkeypatch):
    """Lower the broadcast threshold so small levels are broadcast and larger ones are shuffled."""
    monkeypatch.setattr(neighbourhoods, "MAX_BROADCAST_NODES", 40)
    points = list(generate_coordinates(500))
    pyramid = PointPyramid(frame(spark, "lat double, lon double", points))
    centres = sorted({*points[:60], (-40.0, 60.0)})
    distances = {
        centre: sorted(haversine_miles(centre, point) for point in points)
        for centre in centres
    }

    circles = [(*centre, miles) for centre in centres for miles in (1, 50, 2000)]
    counts_df = pyramid.count_within(
        frame(spark, "lat double, lon double, miles int", circles)
    )
    assert collect_sorted_rows(counts_df) == [
        (lat, lon, miles, sum(distance <= miles for distance in distances[lat, lon]))
        for lat, lon, miles in circles
    ]
    kth_distance_df = pyramid.distance_to(
        frame(spark, "lat double, lon double", centres), 40
    )
    assert collect_sorted_rows(kth_distance_df) == [
        (*centre, pytest.approx(distances[centre][39], abs=1e-6)) for centre in centres
    ]


def test_isolated_shelter_search_radius_crosses_date_line(spark, data_dir):
    """One degree of longitude at the equator is 69.09 miles."""
    west = {"lat": 0.0, "lon": 179.75}
    east = {"lat": 0.0, "lon": -179.75}
    feed = [
        *(make_listing_record(i, **east) for i in (1, 2)),
        make_listing_record(3, **west),
        make_listing_record(4, **west, status="adopted"),
        make_listing_record(5, lat=0.0, lon=0.0),
    ]
    plan_df = jobs.search_radius_plan(
        spark, write_input_tables(data_dir, listing_feed=feed), results=2
    )
    assert collect_sorted_rows(plan_df.drop("lat", "lon")) == [
        (1, "cat", 2, 3, 0.0),
        (1, "dog", 0, 0, None),
        (3, "cat", 1, 3, pytest.approx(34.55, abs=0.01)),
        (3, "dog", 0, 0, None),
    ]
