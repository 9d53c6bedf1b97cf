"""Tests for ingestion outputs, idempotency, failure recovery and incremental loads."""

import json
from pathlib import Path

import pytest

from pawtally import jobs
from pawtally.operators.merge import MergeConflictError, upsert
from pawtally.plans.ingest import duckdb_sql
from pawtally.plans.ingest.gifs import GifSearchLoader, TrendingLoader
from pawtally.plans.ingest.listings import ListingLoader
from pawtally.plans.ingest.loader import Loader
from pawtally.presets import NEVER_TRENDED
from pawtally.schemas import LISTING_STORE
from pawtally.sources.report_files import HEADER
from pawtally.sources.tables import read_table
from pawtally.sources.versioned import KeyedTable
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    write_input_tables,
    query_duckdb,
    collect_sorted_rows,
)


class SimulatedFailure(Exception):
    pass


def stop(*_, **__):
    raise SimulatedFailure


def test_gif_load_quarantines_audits_and_is_idempotent(spark, sample_dir, out_dir):
    loader = GifSearchLoader(spark, sample_dir, out_dir)
    tables = (
        loader.staging,
        loader.rejects,
        loader.failures,
        loader.final,
        loader.audit,
    )
    loader.run()
    snapshots = [collect_sorted_rows(table.read()) for table in tables]
    assert all(snapshots)

    totals_sql = (
        "SELECT topic, sum(stage_added), sum(final_added) FROM ({}) GROUP BY topic"
    )
    _, expected_totals = query_duckdb(
        sample_dir, totals_sql.format(duckdb_sql.GIF_RUN_AUDIT)
    )
    audit_df = loader.audit.read().select("topic", "stage_added", "final_added")
    assert collect_sorted_rows(audit_df) == sorted(expected_totals)

    jobs.gif_search_ingest(spark, sample_dir, out_dir)
    assert [collect_sorted_rows(table.read()) for table in tables] == snapshots
    assert loader.final.version() == loader.staging.last_load() == 1


def test_initial_load_requires_only_json_lines_feeds(spark, tmp_path, out_dir):
    fetch_metadata = {"topic": "cat", "fetched_at": "2021-04-03T08:00:00"}
    body = json.dumps(
        {"data": [{"id": "g", "trending_datetime": "2021-04-02 10:00:00"}]}
    )
    page = {
        "page_id": 1,
        "run_id": 1,
        "rating": "g",
        "lang": "en",
        "page_offset": 0,
        "body": body,
    }
    record = {"record_id": 1, "id": 5, "status": "adoptable", "species": "Cat"}
    published = {"published_at": "2021-04-01T23:30:00-0400"}
    (tmp_path / "gif_search_pages.json").write_text(json.dumps(fetch_metadata | page))
    (tmp_path / "listing_feed.json").write_text(
        json.dumps(fetch_metadata | record | published)
    )

    report = collect_sorted_rows(jobs.full_refresh(spark, str(tmp_path), out_dir))
    assert report[:2] == [("2021-04-01", 1, 0, 0, 0), ("2021-04-02", 0, 0, 1, 0)]
    assert jobs.stream_listing_ingest(spark, str(tmp_path)).count() == 1


def test_incremental_load_merges_only_new_records(spark, data_dir, out_dir):
    tables = generate_edge_case_tables()
    pages = tables["gif_trending_pages"]
    write_input_tables(
        data_dir, trending_store=tables["trending_store"], gif_trending_pages=pages[:4]
    )
    first_count = jobs.trending_gif_ingest(spark, data_dir, out_dir).count()

    write_input_tables(data_dir, gif_trending_pages=pages[2:])
    loader = TrendingLoader(spark, data_dir, out_dir)
    second_count = assert_matches_sql(
        loader.run(), data_dir, duckdb_sql.TRENDING_GIF_INGEST
    )
    first_audit, second_audit = loader.audit.read().orderBy("version").collect()
    assert first_audit.rows_before == len(tables["trending_store"])
    assert (second_audit.rows_before, second_audit.rows_after) == (
        first_count,
        second_count,
    )
    assert second_audit.stage_added == loader.staging.read(after=1).count()


@pytest.mark.parametrize(
    ("owner", "step"),
    [(KeyedTable, "update"), (Loader, "_record_audit"), (KeyedTable, "_install")],
    ids=["before the merge", "before the audit", "after the audit"],
)
def test_refresh_resumes_after_failure(
    spark, odd_dir, out_dir, monkeypatch, owner, step
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(owner, step, stop)
        jobs.full_refresh(spark, odd_dir, out_dir)
    loader = ListingLoader(spark, odd_dir, out_dir)
    staged_rows = collect_sorted_rows(loader.staging.read())

    report_df = jobs.full_refresh(spark, odd_dir, out_dir)
    day_count = assert_matches_sql(report_df, odd_dir, duckdb_sql.REFRESHED_REPORT)
    assert_matches_sql(loader.table(), odd_dir, duckdb_sql.LISTING_INGEST)
    assert collect_sorted_rows(loader.staging.read()) == staged_rows
    assert sum(row.stage_added for row in loader.audit.read().collect()) == len(
        staged_rows
    )
    assert spark.read.parquet(f"{out_dir}/chart_data").count() == 4 * day_count


def test_stage_append_is_idempotent(spark, odd_dir, out_dir):
    jobs.listing_stage_append(spark, odd_dir, out_dir)
    rerun_df = jobs.listing_stage_append(spark, odd_dir, out_dir)
    assert_matches_sql(rerun_df, odd_dir, duckdb_sql.LISTING_STAGE_APPEND)


def test_staged_rows_with_null_key_are_quarantined(spark, sample_dir, out_dir):
    jobs.listing_stage_merge(spark, sample_dir, out_dir)
    quarantine_df = spark.read.parquet(f"{out_dir}/listing_stage_merge/quarantine")
    null_key_sql = "SELECT *, 'null_id' AS reasons FROM listing_stage WHERE id IS NULL"
    assert assert_matches_sql(quarantine_df, sample_dir, null_key_sql) > 0


def test_gif_records_are_partitioned_by_verdict_and_keep_raw_timestamps(
    spark, sample_dir, out_dir
):
    rejected_count = jobs.gif_rejects(spark, sample_dir, out_dir).count()
    accepted_df, rejected_df = (
        spark.read.parquet(str(partition_dir))
        for partition_dir in sorted(Path(out_dir).rglob("verdict=*"))
    )
    assert collect_sorted_rows(accepted_df.select("reasons").distinct()) == [("",)]
    assert rejected_df.count() == rejected_count
    assert (NEVER_TRENDED,) in collect_sorted_rows(rejected_df.select("raw_time"))


def test_failed_pages_are_quarantined_once_with_raw_content(spark, data_dir, out_dir):
    # Synthetic failed pages.
    search_page = {"page_id": 1, "body": "<html>down</html>"}
    trending_page = {"page_id": 1, "error_text": "timed out"}
    write_input_tables(
        data_dir,
        gif_search_pages=[search_page, search_page],
        gif_trending_pages=[trending_page],
    )
    jobs.gif_failed_pages(spark, data_dir, out_dir)
    quarantine_df = spark.read.parquet(f"{out_dir}/gif_failed_pages/quarantine")
    assert collect_sorted_rows(
        quarantine_df.select("feed", "reason", "raw_content")
    ) == [
        ("search", "unreadable", "<html>down</html>"),
        ("trending", "request_failed", '{"error_text":"timed out"}'),
    ]


def test_staging_compaction_preserves_merge_result(spark, odd_dir):
    compacted_df = jobs.listing_stage_compaction(spark, odd_dir).filter(
        "id IS NOT NULL"
    )
    target_df = read_table(spark, odd_dir, LISTING_STORE)
    merged_df = upsert(target_df, compacted_df, LISTING_STORE.key, ["last_stage_id"])
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        jobs.listing_stage_merge(spark, odd_dir)
    )


def test_strict_merge_with_conflicts_writes_nothing(spark, odd_dir, out_dir):
    with pytest.raises(MergeConflictError):
        jobs.gif_stage_merge(spark, odd_dir, out_dir, strict=True)
    assert not Path(out_dir).exists()


def test_report_import_quarantines_invalid_lines_and_skips_headers(
    spark, data_dir, out_dir
):
    # Simulate a manually edited report file.
    texts = [HEADER, "4/1/21,1,2,3,4", "sum,1,2,3,4", None]
    lines = [
        {"file_id": 1, "line_no": n, "line_text": text}
        for n, text in enumerate(texts, 1)
    ]
    assert (
        jobs.report_csv_import(
            spark, write_input_tables(data_dir, report_lines=lines), out_dir
        ).count()
        == 1
    )
    quarantine_df = spark.read.parquet(f"{out_dir}/report_csv_import/quarantine")
    assert collect_sorted_rows(quarantine_df) == [
        (1, 3, "sum,1,2,3,4", "bad_date"),
        (1, 4, None, "bad_line"),
    ]
