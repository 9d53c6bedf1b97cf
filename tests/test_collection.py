"""Tests for incremental loads: late-arriving pages, new files and configuration changes."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from pawtally import jobs
from pawtally.periods import Period
from pawtally.plans.ingest import duckdb_sql
from pawtally.plans.ingest import gifs as gif_ingest
from pawtally.plans.ingest.gifs import GifSearchLoader
from pawtally.plans.ingest.listings import ListingLoader, filter_requested_records
from pawtally.presets import Area, GifSearch, ListingRequest
from tests.odd_tables import generate_edge_case_tables
from tests.samples import (
    NOON,
    make_listing_record,
    make_saved_search,
    search_page,
    make_stored_listing,
)
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    frame,
    write_input_tables,
    query_duckdb,
    collect_sorted_rows,
    table_files,
)


def test_late_page_evicts_loaded_page_from_quota(spark, data_dir, out_dir):
    earliest, middle, latest = (
        search_page(
            page_id, [f"{page_id}/{n}" for n in range(99)] + [last_id], minutes=page_id
        )
        for page_id, last_id in enumerate(["early", "middle", "stored"])
    )
    stored_gif = {"gif_id": "stored", "species": "Cat", "slug": "as-it-was"}
    write_input_tables(
        data_dir, gif_store=[stored_gif], gif_search_pages=[middle, latest]
    )
    assert jobs.gif_search_ingest(spark, data_dir, out_dir).count() == 200

    loader = GifSearchLoader(
        spark, write_input_tables(data_dir, gif_search_pages=[earliest]), out_dir
    )
    rows = collect_sorted_rows(loader.run())
    assert rows == collect_sorted_rows(jobs.gif_search_ingest(spark, data_dir))
    assert len(rows) == 201 and ("stored", "as-it-was", None, "Cat", None) in rows
    assert collect_sorted_rows(loader.staged().groupBy("page_id").count()) == [
        (0, 100),
        (1, 100),
    ]
    audit = loader.audit.read().select(
        "stage_added", "staged_rows", "rows_after", "changed_keys"
    )
    assert collect_sorted_rows(audit) == [(0, 200, 201, 200), (200, 200, 200, 200)]


def test_incremental_refresh_matches_full_load_for_out_of_order_input(
    spark, data_dir, out_dir
):
    tables = generate_edge_case_tables(seed=3)
    feeds = {name: tables.pop(name) for name in ("gif_search_pages", "listing_feed")}
    for page in feeds["gif_search_pages"]:
        page["run_id"] = 0
    random.Random(0).shuffle(feeds["gif_search_pages"])
    write_input_tables(data_dir, **tables)
    loader = GifSearchLoader(spark, data_dir, out_dir)
    for batch in range(3):
        write_input_tables(
            data_dir, **{name: rows[batch::3] for name, rows in feeds.items()}
        )
        report = jobs.full_refresh(spark, data_dir, out_dir)
        assert_matches_sql(report, data_dir, duckdb_sql.REFRESHED_REPORT)
        assert_matches_sql(loader.table(), data_dir, duckdb_sql.GIF_SEARCH_INGEST)
    _, runs = query_duckdb(data_dir, duckdb_sql.GIF_RUN_AUDIT)
    assert (
        loader.staged().count()
        == sum(run[3] for run in runs)
        < loader.staging.read().count()
    )


def test_ingest_reads_only_new_files_unless_config_changes(
    spark, data_dir, out_dir, monkeypatch
):
    batches, original_stage = [], ListingLoader.stage

    def capture_batch(loader, batch):
        batches.append(sorted(row.id for row in batch.collect()))
        original_stage(loader, batch)

    monkeypatch.setattr(ListingLoader, "stage", capture_batch)
    write_input_tables(
        data_dir,
        listing_feed=[make_listing_record(1), make_listing_record(2, topic="bird")],
    )
    jobs.listing_ingest(spark, data_dir, out_dir)
    jobs.listing_ingest(spark, data_dir, out_dir)
    assert ListingLoader(spark, data_dir, out_dir).staging.last_load() == 1
    jobs.listing_ingest(
        spark,
        write_input_tables(data_dir, listing_feed=[make_listing_record(3)]),
        out_dir,
    )
    table = jobs.listing_ingest(
        spark, data_dir, out_dir, ListingRequest(("cat", "bird"))
    )
    assert batches == [[1], [3], [1, 2, 3]] and table.count() == 3


def test_small_upsert_rewrites_few_files(spark, data_dir, out_dir):
    """The batch holds recent listings, new listings and the old listing that tops every page."""
    rng = random.Random(0)
    store = [
        make_stored_listing(n, city=rng.randbytes(40).hex()) for n in range(40_000)
    ]
    jobs.listing_ingest(
        spark,
        write_input_tables(data_dir, listing_store=store, listing_feed=[]),
        out_dir,
    )
    files_before = table_files(f"{out_dir}/listings/final")

    ids = [0, *rng.sample(range(38_000, 41_000), 199)]
    write_input_tables(
        data_dir, listing_feed=[make_listing_record(n, age="Adult") for n in ids]
    )
    table = jobs.listing_ingest(spark, data_dir, out_dir)
    assert (
        len(files_before) >= 16
        and len(files_before - table_files(f"{out_dir}/listings/final")) <= 3
    )
    assert collect_sorted_rows(table.filter("age = 'Adult'").select("id")) == sorted(
        zip(ids)
    )
    assert table.count() == len({*range(40_000), *ids})


def test_loads_sharing_output_with_different_configs_match_fresh_runs(
    spark, data_dir, out_dir
):
    def ingest_gif_ids(job, **options):
        return "".join(
            row[0]
            for row in collect_sorted_rows(job(spark, data_dir, out_dir, **options))
        )

    earliest, *later_pages = (
        search_page(n, gif_id, minutes=n) for n, gif_id in enumerate("abc")
    )
    write_input_tables(data_dir, gif_search_pages=later_pages)
    assert (
        ingest_gif_ids(jobs.stream_gif_search_ingest, search=GifSearch(quota=1)) == "b"
    )
    assert ingest_gif_ids(jobs.gif_search_ingest, search=GifSearch(quota=2)) == "bc"
    write_input_tables(data_dir, gif_search_pages=[earliest])
    assert ingest_gif_ids(jobs.stream_gif_search_ingest) == "abc"
    assert ingest_gif_ids(jobs.gif_search_ingest, search=GifSearch(quota=2)) == "ab"
    assert ingest_gif_ids(jobs.gif_search_ingest, search=GifSearch(quota=4)) == "abc"


def test_stricter_filter_removes_listings_and_backs_up_old_tables(
    spark, data_dir, out_dir
):
    write_input_tables(
        data_dir,
        listing_feed=[
            make_listing_record(1),
            make_listing_record(2, published_at=None),
        ],
    )
    no_date_filter = ListingRequest(published=None)
    assert jobs.listing_ingest(spark, data_dir, out_dir, no_date_filter).count() == 2
    assert jobs.listing_ingest(spark, data_dir, out_dir).count() == 1
    (backup_dir,) = Path(out_dir, "_replaced").iterdir()
    assert spark.read.parquet(f"{backup_dir}/final").count() == 2


def test_raw_body_is_not_shuffled(spark, odd_dir, out_dir, monkeypatch):
    plans = []
    original_materialize = gif_ingest.materialize

    def capture_plan(df):
        plans.append(get_executed_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(gif_ingest, "materialize", capture_plan)
    jobs.gif_search_ingest(spark, odd_dir, out_dir)
    (plan,) = plans
    shuffle_section = plan[: plan.index("\n", plan.index("partial_first"))]
    assert (
        plan.count("Exchange") == 1
        and "body#" in plan
        and "body#" not in shuffle_section
    )


def test_full_refresh_with_custom_period_and_topics(spark, data_dir, out_dir, caplog):
    week = Period(date(2021, 9, 1), date(2021, 9, 8))
    day = datetime(2021, 9, 2)
    bird = make_listing_record(
        1, topic="bird", species="Bird", published_at=day.isoformat()
    )
    page = search_page(1, "ab", topic="funny", lang="es", trended=day)
    write_input_tables(data_dir, listing_feed=[bird], gif_search_pages=[page])

    assert {
        row[1:] for row in jobs.full_refresh(spark, data_dir, period=week).collect()
    } == {(0, 0, 0, 0)}
    assert "loading only listings of 2021-01-01 up to 2021-08-24" in caplog.text

    search = GifSearch({"funny": "Funny"}, lang="es")
    request = ListingRequest(("cat", "bird"), published=week)
    report = jobs.full_refresh(spark, data_dir, out_dir, week, search, request)
    assert report.columns == ["date", "cat_adoption", "bird_adoption", "funny_post"]
    assert collect_sorted_rows(report)[:2] == [
        ("2021-09-01", 0, 0, 0),
        ("2021-09-02", 0, 1, 2),
    ]


@pytest.mark.parametrize(("miles", "ids"), [(69, [1]), (70, [1, 2])])
def test_listing_ingest_filters_by_area(spark, data_dir, miles, ids):
    """A degree of latitude is 69.1 miles."""
    records = [
        make_listing_record(1),
        make_listing_record(2, lat=41.0),
        make_listing_record(3, lat=None),
    ]
    request = ListingRequest(area=Area(40.0, -75.0, miles))
    table = jobs.listing_ingest(
        spark, write_input_tables(data_dir, listing_feed=records), request=request
    )
    assert sorted(row.id for row in table.collect()) == ids


@pytest.mark.parametrize(("max_pages", "taken"), [(None, 3), (2, 2)])
def test_max_pages_limits_pages_per_pull(spark, max_pages, taken):
    pages = [("cat", "adoptable", page_no) for page_no in (1, 2, 3)]
    feed = frame(spark, "topic string, status string, page_no int", pages)
    assert (
        filter_requested_records(feed, ListingRequest(max_pages=max_pages)).count()
        == taken
    )


def test_scheduled_collection_records_metrics_for_every_run(spark, data_dir, out_dir):
    def run_collection(**new_rows):
        metrics = jobs.scheduled_collection(
            spark, write_input_tables(data_dir, **new_rows), out_dir
        )
        return collect_sorted_rows(metrics.filter("topic = 'cat'").drop("topic"))

    run_collection(
        listing_feed=[make_listing_record(1), make_listing_record(2)],
        gif_search_pages=[search_page(1, "a")],
    )
    run_collection(
        listing_feed=[
            make_listing_record(3, id=1),
            make_listing_record(4, id=2, age="Adult"),
        ]
    )
    assert run_collection() == [
        (1, "gif", 1, 1, 1),
        (1, "listing", 2, 2, 2),
        (2, "gif", 1, 1, 0),
        (2, "listing", 4, 2, 1),
        (3, "gif", 1, 1, 0),
        (3, "listing", 4, 2, 0),
    ]


def test_saved_search_ingest_loads_only_matching_records(spark, data_dir, out_dir):
    out_of_area = make_listing_record(
        2, id=1, age="Adult", lat=50.0, fetched_at=NOON + timedelta(1)
    )
    feed = [
        make_listing_record(1, topic="any"),
        out_of_area,
        make_listing_record(3, animal_type="Bird"),
    ]
    write_input_tables(
        data_dir,
        listing_feed=feed,
        listing_searches=[make_saved_search(1), make_saved_search(2)],
    )

    def ingest_listings():
        table = jobs.saved_search_ingest(spark, data_dir, out_dir)
        return collect_sorted_rows(table.select("id", "topic", "age"))

    assert ingest_listings() == [(1, "cat", "Baby")]
    write_input_tables(
        data_dir, listing_searches=[make_saved_search(3, animal_type="BIRD")]
    )
    assert ingest_listings() == [(1, "cat", "Baby"), (3, "bird", "Baby")]
    assert spark.read.parquet(f"{out_dir}/saved_searches/staging").count() == 2
