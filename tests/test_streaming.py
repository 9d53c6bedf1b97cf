"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from pawtally import jobs
from pawtally.periods import Period
from pawtally.plans.ingest.gifs import TrendingLoader
from pawtally.plans.ingest.listings import ListingLoader
from pawtally.presets import REPORT_WEEK
from pawtally.streaming.runner import Pace
from tests.samples import make_stored_listing
from tests.support import write_input_tables, collect_sorted_rows

STREAMED_TABLES = {
    jobs.stream_gif_search_ingest: ["gif_search_pages"],
    jobs.stream_listing_ingest: ["listing_feed"],
    jobs.stream_trending_ingest: ["gif_trending_pages"],
    jobs.stream_daily_report: ["listing_stage", "gif_stage"],
    jobs.stream_search_alerts: ["listing_feed"],
    jobs.stream_fetch_health: ["gif_search_pages"],
    jobs.stream_trending_spells: ["gif_trending_pages"],
    jobs.stream_search_trending_matches: ["gif_search_pages", "gif_trending_pages"],
}

parametrize_stream_jobs = pytest.mark.parametrize(
    "job", STREAMED_TABLES, ids=lambda job: job.__name__
)


def test_final_table_and_audit_count_are_updated_after_every_batch(
    spark, data_dir, out_dir, monkeypatch
):
    for page_id in range(3):
        gif = {"id": f"g{page_id}", "slug": "cat"}
        page = {
            "page_id": page_id,
            "fetched_at": datetime(2021, 4, 1),
            "records": [gif],
        }
        write_input_tables(data_dir, gif_trending_pages=[page])
    row_counts = []
    original_load = TrendingLoader.load

    def load_and_record_count(loader, batch_df):
        original_load(loader, batch_df)
        row_counts.append(spark.read.parquet(loader.final.folder).count())

    monkeypatch.setattr(TrendingLoader, "load", load_and_record_count)
    jobs.stream_trending_ingest(spark, data_dir, out_dir, Pace(files_per_batch=1))
    audit_df = spark.read.parquet(f"{out_dir}/streams/gif_trending/audit").orderBy(
        "version"
    )
    assert row_counts == [row.rows_after for row in audit_df.collect()] == [1, 2, 3]


def test_corrected_row_retracts_count_unless_shared_with_another_row(
    spark, data_dir, out_dir
):
    write_input_tables(
        data_dir,
        listing_store=[make_stored_listing(1), make_stored_listing(2)],
        gif_store=[],
        gif_stage=[],
    )
    period = Period(date(2021, 4, 2), date(2021, 4, 4))

    def correct_and_get_cat_counts(listing_id):
        write_input_tables(
            data_dir,
            listing_stage=[
                make_stored_listing(listing_id, days=1, stage_id=listing_id)
            ],
        )
        report_df = jobs.stream_daily_report(spark, data_dir, out_dir, period=period)
        return [row[1] for row in collect_sorted_rows(report_df)]

    assert correct_and_get_cat_counts(1) == [1, 1, 0]
    assert correct_and_get_cat_counts(2) == [0, 1, 0]


def test_restart_reads_only_new_files(spark, data_dir, out_dir, monkeypatch):
    def make_record(record_id):
        common_fields = {
            "topic": "cat",
            "status": "adoptable",
            "fetched_at": datetime(2021, 4, 1),
        }
        return {"record_id": record_id, "id": record_id, **common_fields}

    write_input_tables(
        data_dir, listing_store=[], listing_feed=[make_record(1), make_record(2)]
    )
    jobs.stream_listing_ingest(spark, data_dir, out_dir)

    batches = []

    def capture_batch(_loader, batch_df):
        batches.append(collect_sorted_rows(batch_df.select("id")))

    monkeypatch.setattr(ListingLoader, "load", capture_batch)
    jobs.stream_listing_ingest(spark, data_dir, out_dir)
    jobs.stream_listing_ingest(
        spark, write_input_tables(data_dir, listing_feed=[make_record(3)]), out_dir
    )
    assert batches == [[], [(3,)]]


def test_restart_with_different_period_rewrites_report(spark, odd_dir, out_dir):
    jobs.stream_daily_report(spark, odd_dir, out_dir)
    assert (
        jobs.stream_daily_report(spark, odd_dir, out_dir, period=REPORT_WEEK).count()
        == 8
    )


def test_late_page_merges_two_trending_sessions(spark, data_dir, out_dir):
    days = [datetime(2021, 4, 1) + timedelta(days=n) for n in range(3)]
    pages = [
        {"page_id": day.day, "fetched_at": day, "records": [{"id": "g"}]}
        for day in days
    ]

    def ingest_and_get_sessions(*new_pages):
        write_input_tables(data_dir, gif_trending_pages=list(new_pages))
        return collect_sorted_rows(
            jobs.stream_trending_spells(spark, data_dir, out_dir)
        )

    assert ingest_and_get_sessions(pages[0], pages[2]) == [
        ("g", day, day, 1) for day in days[::2]
    ]
    assert ingest_and_get_sessions(pages[1], pages[2]) == [("g", days[0], days[2], 3)]


def test_search_hit_match_count_includes_late_pages_and_never_decreases(
    spark, data_dir, out_dir
):
    hit_time = datetime(2021, 4, 10, 12)
    one_day = timedelta(days=1)
    hit = {
        "page_id": 1,
        "topic": "cat",
        "fetched_at": hit_time,
        "body": '{"data": [{"id": "g"}]}',
    }
    write_input_tables(data_dir, gif_search_pages=[hit])

    def ingest_and_get_matches(*day_offsets):
        pages = [
            {
                "page_id": offset,
                "fetched_at": hit_time + offset * one_day,
                "records": [{"id": "g"}],
            }
            for offset in day_offsets
        ]
        write_input_tables(data_dir, gif_trending_pages=pages)
        matches_df = jobs.stream_search_trending_matches(spark, data_dir, out_dir)
        return collect_sorted_rows(
            matches_df.select("trending_pages", "first_trending_at")
        )

    assert ingest_and_get_matches(-1, 0) == [(2, hit_time - one_day)]
    # The recount's lookback window for this page includes the hit, but not the day before it.
    assert ingest_and_get_matches(2) == [(2, hit_time - one_day)]
    assert ingest_and_get_matches(1) == [(3, hit_time - one_day)]


def test_late_file_with_old_modification_time_is_processed(spark, data_dir, out_dir):
    page = {"topic": "cat", "fetched_at": datetime(2021, 4, 1)}
    write_input_tables(data_dir, gif_search_pages=[page | {"page_id": 1}])
    jobs.stream_fetch_health(spark, data_dir, out_dir)

    write_input_tables(data_dir, gif_search_pages=[page | {"page_id": 2}])
    for file in Path(data_dir).glob("*/*.parquet"):
        os.utime(file, (page["fetched_at"].timestamp(),) * 2)
    health_df = jobs.stream_fetch_health(spark, data_dir, out_dir)
    assert collect_sorted_rows(health_df.select("page_count")) == [(2,)] * 4


def test_polling_stream_processes_new_files_until_stopped(spark, data_dir, out_dir):
    def write_page(page_id):
        page = {
            "page_id": page_id,
            "fetched_at": datetime(2021, 4, 1),
            "records": [{"id": "g"}],
        }
        write_input_tables(data_dir, gif_trending_pages=[page])

    def wait_for_version(version):
        marker = Path(out_dir, f"trending_spells/spells/version={version}")
        deadline = time.monotonic() + 120
        while not marker.exists() and not future.done() and time.monotonic() < deadline:
            time.sleep(0.2)

    write_page(1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_trending_spells,
            spark,
            data_dir,
            out_dir,
            Pace(poll_every="1 second"),
        )
        try:
            wait_for_version(1)
            write_page(2)
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(future.result().select("sightings")) == [(2,)]
