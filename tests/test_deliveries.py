"""Tests for malformed JSON lines and raw response files. All corrupt data is synthetic."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from urllib.parse import urlencode

from pawtally import jobs
from pawtally.plans.ingest import duckdb_sql
from pawtally.plans.ingest.responses import ResponseLoader
from pawtally.presets import GifSearch
from pawtally.schemas import GIF_SEARCH_PAGES, LISTING_FEED
from pawtally.sources.landing import LINE, parse_lines
from pawtally.sources.responses import to_search_pages, write_responses, scan_responses
from pawtally.sources.tables import read_table
from pawtally.streaming.runner import Pace
from tests.samples import NOON, make_listing_record, search_page
from tests.support import (
    assert_matches_sql,
    write_input_tables,
    collect_rows,
    collect_sorted_rows,
    table_files,
)


def to_json_line(row: dict) -> str:
    return json.dumps(row, default=datetime.isoformat)


def write_feed_file(data_dir: str, table: str, filename: str, *lines: str) -> None:
    path = Path(data_dir, f"{table}.json", filename)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))


def write_response_file(
    data_dir: str, page: dict, separator: str = "&", content: bytes | None = None
) -> Path:
    query_string = urlencode(
        {name: value for name, value in page.items() if name != "body"}
    )
    path = Path(
        data_dir, "gif_responses", f"{query_string.replace('&', separator)}.json"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content or page["body"].encode())
    return path


def test_parse_lines_requires_exactly_one_valid_json_object(spark, tmp_path):
    expected_by_line = {
        b' {"id": 1, "unknown": [{}]} ': (1, None),
        b'{"id": 2, "lat": "NaN", "age": "Infant"}': (2, None),
        b'{"id": 3, "conta': (None, "not_json"),
        b'{"id": 4}{"id": 5}': (None, "not_json"),
        b'{"id": 6}, {"id": 7}': (None, "not_json"),
        b'[{"id": 8}]': (None, "not_json"),
        b"{'id': 9}": (None, "not_json"),
        b'{"id": 10, "lat": NaN}': (None, "not_json"),
        b'{"id": 11, "age": "\xc3"}': (None, "not_json"),
        b"": (None, "not_json"),
        b"null": (None, "not_json"),
        b'{"id": "twelve", "age": "Baby"}': (None, "wrong_type"),
    }
    (tmp_path / "lines.json").write_bytes(b"\n".join(expected_by_line))
    parsed = parse_lines(spark.read.text(str(tmp_path)), LISTING_FEED)
    assert collect_rows(parsed.select("id", f"{LINE}.damage")) == list(
        expected_by_line.values()
    )


def test_malformed_lines_are_quarantined_and_loaded_on_redelivery(
    spark, data_dir, out_dir
):
    first, second, third = (to_json_line(make_listing_record(n)) for n in (1, 2, 3))
    page = to_json_line(
        {"page_id": 1, "fetched_at": NOON, "records": [{"id": "g", "slug": "cat"}]}
    )
    write_feed_file(
        data_dir, "listing_feed", "a b+c.json", first, second[:40], second[:40], third
    )
    write_feed_file(data_dir, "gif_trending_pages", "a.json", page[:-1])
    jobs.damaged_delivery_recovery(spark, data_dir, out_dir)
    write_feed_file(data_dir, "listing_feed", "again.json", second, third)
    write_feed_file(data_dir, "gif_trending_pages", "again.json", page)
    jobs.damaged_delivery_recovery(spark, data_dir, out_dir)

    table_dirs = [f"{out_dir}/listings", f"{out_dir}/gif_trending"]
    files_before = list(map(table_files, table_dirs))
    assert collect_sorted_rows(
        jobs.damaged_delivery_recovery(spark, data_dir, out_dir)
    ) == [
        (1, "listing", 4, 2, 2, 2, 2),
        (1, "trending", 1, 1, 0, 0, 0),
        (2, "listing", 2, 0, 3, 3, 1),
        (2, "trending", 1, 0, 1, 1, 1),
        (3, "listing", 0, 0, 3, 3, 0),
        (3, "trending", 0, 0, 1, 1, 0),
    ]
    assert list(map(table_files, table_dirs)) == files_before
    ((file, *error_details, _),) = collect_rows(
        spark.read.parquet(f"{out_dir}/listings/quarantine/lines")
    )
    assert file.endswith("/a b+c.json") and error_details == [
        second[:40],
        "not_json",
        2,
    ]


def test_stream_continues_after_malformed_line(spark, data_dir, out_dir):
    first, second = (to_json_line(make_listing_record(n)) for n in (1, 2))
    write_feed_file(data_dir, "listing_feed", "a.json", first[:-9], second)
    assert collect_rows(
        jobs.stream_listing_ingest(spark, data_dir, out_dir).select("id")
    ) == [(2,)]
    quarantine = spark.read.parquet(f"{out_dir}/streams/listings/quarantine/lines")
    assert collect_rows(quarantine.select("raw_line")) == [(first[:-9],)]


def test_request_parameters_round_trip_through_file_paths(spark, data_dir, out_dir):
    topics = [
        "",
        " a+b ",
        "a/b&topic=c",
        "100%2F *?[x]{y}:~/~",
        "_.json",
        "é\n",
        "🐾" * 90,
    ]
    pages = [
        search_page(-n, "a", topic=topic, body="{\r\n}\n")
        for n, topic in enumerate(topics)
    ]
    pages[0]["fetched_at"] = NOON.replace(microsecond=1)
    without_body = [search_page(1, "", body=None), search_page(2, "", body="")]
    write_input_tables(data_dir, gif_search_pages=[*pages, *pages, *without_body])
    feed = read_table(spark, data_dir, GIF_SEARCH_PAGES)
    write_responses(feed, out_dir)

    assert [path.read_bytes() for path in Path(out_dir).rglob("*.json")] == [
        b"{\r\n}\n"
    ] * 7
    round_trip_df = to_search_pages(scan_responses(spark, out_dir)).select(feed.columns)
    assert collect_sorted_rows(round_trip_df) == collect_sorted_rows(
        feed.filter("page_id <= 0").distinct()
    )


def test_response_file_ingest_matches_feed_table_ingest(
    spark, odd_dir, data_dir, out_dir
):
    write_responses(read_table(spark, odd_dir, GIF_SEARCH_PAGES), data_dir)
    store = ResponseLoader(spark, odd_dir, out_dir, responses_dir=data_dir).run()
    assert_matches_sql(store, odd_dir, duckdb_sql.GIF_SEARCH_INGEST)


def test_import_audits_every_file_including_late_arrivals(spark, data_dir, out_dir):
    def run_import():
        file_audit = jobs.gif_response_import(
            spark, data_dir, out_dir, GifSearch(quota=3)
        )
        return {row[0]: row[6:] for row in collect_rows(file_audit)}

    file_with_reject = write_response_file(
        data_dir, search_page(1, ["a", "b", None], minutes=1), separator="/"
    )
    write_response_file(data_dir, search_page(2, ["b", "c"], minutes=2))
    write_response_file(
        data_dir, search_page(3, "d", minutes=3), content=b'{"data": [{}, {}]}'
    )
    write_response_file(data_dir, search_page(4, "e", topic="owl"))
    write_response_file(data_dir, search_page(5, ""))
    write_response_file(data_dir, search_page(6, "f"), content=b'{"data": [{"id": "f"}')
    write_response_file(
        data_dir, search_page(7, "g"), content=b'{"data": [{"id": "\xff"}]}'
    )
    write_response_file(data_dir, {"note": "stray", "body": '{"data": []}'})
    initial_audit = {
        1: ("loaded", 3, 2, 1),
        2: ("loaded", 2, 2, 2),
        3: ("over_quota", 2, 0, 0),
        4: ("unwanted", 1, 0, 0),
        5: ("loaded", 0, 0, 0),
    } | dict.fromkeys([6, 7, None], ("failed", 0, 0, 0))
    assert run_import() == initial_audit

    write_response_file(data_dir, search_page(8, "h"))
    audit_updates = {
        8: ("loaded", 1, 1, 1),
        1: ("loaded", 3, 2, 2),
        2: ("over_quota", 2, 0, 0),
    }
    assert run_import() == initial_audit | audit_updates
    loader = ResponseLoader(spark, data_dir, out_dir)
    assert collect_sorted_rows(loader.table().select("gif_id")) == [
        ("a",),
        ("b",),
        ("h",),
    ]
    assert collect_rows(loader.rejects.read().select("file", "reasons")) == [
        (f"file:{file_with_reject}", "null_id")
    ]
    failures = collect_sorted_rows(loader.failures.read().select("page_id", "reason"))
    assert failures == [(None, "bad_path"), (6, "unreadable"), (7, "unreadable")]


def test_response_stream_retracts_over_quota_pages_after_late_file(
    spark, data_dir, out_dir
):
    def ingest_gif_ids():
        trigger = Pace(files_per_batch=2)
        search = GifSearch(quota=2)
        store = jobs.stream_gif_response_ingest(
            spark, data_dir, out_dir, trigger, search
        )
        return "".join(
            gif_id for (gif_id,) in collect_sorted_rows(store.select("gif_id"))
        )

    write_response_file(data_dir, search_page(1, "a", minutes=1), separator="/")
    write_response_file(data_dir, search_page(2, "b", minutes=2))
    truncated_file = write_response_file(
        data_dir, search_page(3, "c"), content=b'{"data": [{"id": "c"}'
    )
    assert ingest_gif_ids() == "ab"
    write_response_file(data_dir, search_page(4, "d"))
    assert ingest_gif_ids() == ingest_gif_ids() == "ad"

    loader = ResponseLoader(spark, data_dir, f"{out_dir}/streams")
    assert loader.receipts.read().count() == 4
    assert collect_rows(loader.failures.read().select("file")) == [
        (f"file:{truncated_file}",)
    ]


def test_distributed_listing_matches_binary_file_scan(spark, tmp_path):
    visible_files = ["a.json", "b c/%2F+é.json.gz", "_d=1/e/f.json", "_g=1.json"]
    for name in [
        *visible_files,
        "_draft",
        ".h/i.json",
        "_j/k.json",
        "l._COPYING_",
        "empty",
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name.removeprefix("empty"))
    expected_df = spark.read.load(str(tmp_path), "binaryFile", recursiveFileLookup=True)
    actual_df = scan_responses(spark, str(tmp_path))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert not set(actual_df.inputFiles()) & set(expected_df.inputFiles())


def test_polling_stream_discovers_responses_without_checkpointing_each_file(
    spark, data_dir, out_dir
):
    loader = ResponseLoader(spark, data_dir, f"{out_dir}/streams")
    checkpoint = Path(f"{loader.final.folder}_checkpoint")

    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 240
        while not (checkpoint / "commits" / str(batch_id)).exists():
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    write_response_file(data_dir, search_page(1, "a"))
    late_file = write_response_file(f"{data_dir}/elsewhere", search_page(2, "b"))
    with ThreadPoolExecutor(1) as pool:
        trigger = Pace(poll_every="3 seconds")
        future = pool.submit(
            jobs.stream_gif_response_ingest, spark, data_dir, out_dir, trigger
        )
        try:
            wait_for_commit(0)
            late_file.rename(Path(loader.responses_dir, late_file.name))
            wait_for_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result().select("gif_id")) == [("a",), ("b",)]
    source_log = "".join(
        file.read_text() for file in checkpoint.glob("sources/0/[0-9]*")
    )
    assert source_log and "page_id" not in source_log
