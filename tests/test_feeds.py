"""Tests for GIF page and listing record validation. All pages, including malformed ones, are synthetic."""

import json
from datetime import datetime

from pyspark.sql.functions import array_size

from pawtally.feeds.gifs import (
    split_validated_records,
    decode_search_pages,
    explode_raw_records,
    validate_pages,
)
from pawtally.feeds.listings import validate_listings
from pawtally.presets import NEVER_TRENDED
from pawtally.schemas import GIF_SEARCH_PAGES, LISTING_FEED
from pawtally.sources.tables import read_table
from tests.support import write_input_tables, collect_sorted_rows

MORNING = "2021-04-02 09:00:00"
NOON = "2021-04-02 12:00:00"


def decode_bodies(spark, data_dir, bodies):
    write_input_tables(
        data_dir,
        gif_search_pages=[
            {"page_id": n, "body": body} for n, body in enumerate(bodies)
        ],
    )
    return decode_search_pages(read_table(spark, data_dir, GIF_SEARCH_PAGES))


def page(**times_by_id):
    return json.dumps(
        {
            "data": [
                {"id": id_, "trending_datetime": t} for id_, t in times_by_id.items()
            ]
        }
    )


def test_page_without_records_has_failure_reason(spark, data_dir):
    expected_failures = {
        '{"data": [{"id": "a"}], "meta": {"status": 200}}': None,
        '{"data": [{"id": "a", "id": "b"}]}': None,
        None: "request_failed",
        "": "unreadable",
        "null": "unreadable",
        '[{"data": [{"id": "a"}]}]': "unreadable",
        '{"data": [{"id": "a"}], "meta": {': "unreadable",
        '{"data": [{"id": "a"}]} and more': "unreadable",
        '{"data": [{"id": "a"},]}': "unreadable",
        '{"data": [{"id": "a"}], "score": NaN}': "unreadable",
        '{"data": [{"id": "line\nbreak"}]}': "unreadable",
        '{"data":[{"id":"b"}]}],"x":[1': "unreadable",
        '{"data":[{"id":"a"}]}],"whole":true} junk': "unreadable",
        '{}],"page":[{},{"data":[{"id":"a"}]}': "unreadable",
        '"{\\"data\\":[{}]}"': "unreadable",
        '{"data":[{"id":"c"},"junk"],"meta":1,"meta":2}': None,
        '{"data":{"a":1,"a":2}}': "no_data",
        '{"meta": {"status": 429}}': "no_data",
        '{"data": {"id": "a"}}': "no_data",
        '{"data": []}': "empty",
    }
    pages_df = decode_bodies(spark, data_dir, expected_failures).select(
        "page_id", "failure", "raw_content"
    )
    assert collect_sorted_rows(pages_df) == [
        (n, reason, body if reason else None)
        for n, (body, reason) in enumerate(expected_failures.items())
    ]


def test_corrupted_body_is_readable_iff_valid_json_object(spark, data_dir):
    valid_body = '{"data":[{"id":"a\\n","slug":null},{"id":12}],"meta":{"tags":[1.5,"\\u00e9",true]}}'
    splits = [(valid_body[:i], valid_body[i:]) for i in range(len(valid_body) + 1)]
    bodies = [head for head, _ in splits] + [head + tail[1:] for head, tail in splits]
    bodies += [head + char + tail for head, tail in splits for char in '{}[]",:\\0 \n']

    def is_json_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    pages = collect_sorted_rows(
        decode_bodies(spark, data_dir, bodies).select("page_id", "failure")
    )
    readable_by_body = {
        bodies[page_id]: failure != "unreadable" for page_id, failure in pages
    }
    assert readable_by_body == {body: is_json_object(body) for body in bodies}


def test_malformed_record_does_not_affect_parsing_of_other_records(spark, data_dir):
    long_id = "1" * 40
    double_encoded = json.dumps('{"id": "no record"}')
    body = f'{{"data":[{{"id":{long_id}}},"junk",{double_encoded},[{{"id":"x"}}]],"meta":1,"meta":2}}'
    records_df = explode_raw_records(decode_bodies(spark, data_dir, [body])).select(
        "pos", "gif_id"
    )
    assert collect_sorted_rows(records_df) == [
        (0, long_id),
        (1, None),
        (2, None),
        (3, None),
    ]


def test_malformed_record_does_not_fail_page(spark, data_dir):
    body = '{"data": [{"id": 7, "slug": "caf\\u00e9\\/x"}, "junk", null, {"slug": ""}]}'
    records_df = explode_raw_records(decode_bodies(spark, data_dir, [body])).select(
        "pos", "gif_id", "slug"
    )
    assert collect_sorted_rows(records_df) == [
        (0, "7", "café/x"),
        (1, None, None),
        (2, None, None),
        (3, None, ""),
    ]


def test_drops_all_records_with_duplicate_timestamp_within_page(spark, data_dir):
    first_page = page(
        a=MORNING, b=NEVER_TRENDED, c=NEVER_TRENDED, d=NOON, e=NOON, x=None, y=None
    )
    second_page = page(f=MORNING, g=NEVER_TRENDED, h=None)
    accepted_df, rejected_df = split_validated_records(
        validate_pages(decode_bodies(spark, data_dir, [first_page, second_page]))
    )
    assert collect_sorted_rows(accepted_df.select("gif_id", "trending_datetime")) == [
        ("a", datetime(2021, 4, 2, 9)),
        ("f", datetime(2021, 4, 2, 9)),
        ("h", None),
    ]
    rejection_details_df = rejected_df.select("gif_id", "pos", "raw_time", "reasons")
    assert collect_sorted_rows(rejection_details_df) == [
        ("g", 1, NEVER_TRENDED, "bad_time")
    ]


def test_large_page_is_validated_without_pairwise_comparison(spark, data_dir):
    body = page(**{f"g{n}": f"time {n % 40_000}" for n in range(60_000)})
    validated_df = validate_pages(decode_bodies(spark, data_dir, [body]))
    assert collect_sorted_rows(validated_df.select(array_size("records"))) == [
        (20_000,)
    ]


def test_rejected_listing_keeps_raw_values_and_lists_all_reasons(spark, data_dir):
    records = [
        {"record_id": 1, "id": 3_000_000_000, "species": "🐈🐈🐈🐈"},
        {
            "record_id": 2,
            "species": "Rabbit",
            "gender": "Unknown",
            "published_at": "pending",
        },
    ]
    write_input_tables(data_dir, listing_feed=records)
    accepted_df, rejected_df = validate_listings(
        read_table(spark, data_dir, LISTING_FEED)
    )
    assert collect_sorted_rows(accepted_df.select("id", "date_published")) == [
        (3_000_000_000, None)
    ]
    assert rejected_df.columns == [*LISTING_FEED.columns, "reasons"]
    assert collect_sorted_rows(rejected_df.select("published_at", "reasons")) == [
        ("pending", "null_id,long_species,long_gender,bad_time")
    ]
