from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pawtally.functions.arrays import drop_repeated_keys
from pawtally.functions.geo import great_circle_miles
from pawtally.functions.text import ascii_lower, matches_any, slug_terms
from pawtally.functions.times import (
    parse_publication_time,
    parse_report_date,
    parse_trending_time,
)
from pawtally.periods import Period
from pawtally.presets import EXCLUDE_RULES, SUFFIX_RULES
from tests.support import frame, collect_rows


def apply_to_texts(spark, column_fn, texts):
    df = frame(spark, "text string", [(text,) for text in texts])
    return dict(collect_rows(df.select("text", column_fn(col("text")))))


def test_parse_publication_time_keeps_local_time_and_rejects_invalid_formats(spark):
    local_time = datetime(2021, 4, 6, 23, 30)
    expected = {
        "2021-04-06T23:30:00": local_time,
        "2021-04-06T23:30:00Z": local_time,
        "2021-04-06T23:30:00-0400": local_time,
        "2021-04-06T23:30:00+05:30": local_time,
        "2021-04-06 23:30:00": None,
        "2021-04-06T23:30:00\n": None,
        "2021-04-06T23:30": None,
        "2021-02-29T10:00:00": None,
        "0000-01-01T00:00:00": None,
        None: None,
    }
    assert apply_to_texts(spark, parse_publication_time, expected) == expected


def test_parse_trending_time_rejects_invalid_timestamps(spark):
    expected = {
        "2020-02-29 00:00:01": datetime(2020, 2, 29, 0, 0, 1),
        "1970-01-01 00:00:00": datetime(1970, 1, 1),
        "0000-00-00 00:00:00": None,
        "2021-04-06 24:00:00": None,
        "2021-04-06": None,
        "": None,
    }
    assert apply_to_texts(spark, parse_trending_time, expected) == expected


def test_parse_report_date_supports_three_formats(spark):
    expected = {
        "2021-04-01": date(2021, 4, 1),
        "2021/04/01": date(2021, 4, 1),
        "4/1/21": date(2021, 4, 1),
        "12/31/99": date(2099, 12, 31),
        "2021-04/01": None,
        "4/31/21": None,
        "soon": None,
    }
    assert apply_to_texts(spark, parse_report_date, expected) == expected


@pytest.mark.parametrize(
    ("rules", "accepted"),
    [
        (SUFFIX_RULES, {"funny-cat", "vacation", "hot-dog", "cat-doggo", "doggy-dog"}),
        (EXCLUDE_RULES, {"funny-cat", "vacation", "hot-dog", "cat-doggo", "dog-park"}),
    ],
)
def test_keyword_rules(spark, rules, accepted):
    slugs = {*accepted, "dog-park", "doggy-dog", "doggo", "CAT", "bird", None}
    matches = apply_to_texts(spark, lambda slug: matches_any(slug, rules), slugs)
    assert matches == {slug: slug in accepted for slug in slugs}


def test_ascii_lower_preserves_non_ascii_letters(spark):
    assert apply_to_texts(spark, lambda _: ascii_lower("text"), ["CAFÉ"]) == {
        "CAFÉ": "cafÉ"
    }


def test_slug_terms_are_distinct_and_exclude_id(spark):
    gifs_df = frame(
        spark,
        "slug string, id string",
        [("a--b-a-x1", "x1"), ("a-b", None), (None, "x")],
    )
    assert collect_rows(gifs_df.select(slug_terms("slug", "id"))) == [
        (["a", "b"],),
        (["a", "b"],),
        (None,),
    ]


def test_great_circle_miles(spark):
    destinations = [(25.76, -80.0), (26.26, -80.0), (26.76, -80.0), (-25.76, 100.0)]
    miles = great_circle_miles(lit(25.76), lit(-80.0), col("lat"), col("lon"))
    distances = collect_rows(
        frame(spark, "lat double, lon double", destinations).select(F.round(miles, 1))
    )
    assert distances == [(0.0,), (34.5,), (69.1,), (12436.9,)]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from([None, "", "a", "A", "b", "c"])), min_size=5))
def test_drop_repeated_keys_keeps_only_keys_occurring_once(spark, pages):
    records = [
        ([{"time": time, "pos": pos} for pos, time in enumerate(page)],)
        for page in pages
    ]
    df = frame(spark, "records array<struct<time: string, pos: int>>", records)
    retained_positions = collect_rows(
        df.select(drop_repeated_keys(col("records"), "time")["pos"])
    )
    for page, (positions,) in zip(pages, retained_positions, strict=True):
        assert sorted(positions) == [
            pos for pos, time in enumerate(page) if page.count(time) == 1
        ]


def test_period_parses_all_date_formats():
    week = Period(date(2021, 4, 1), date(2021, 4, 8))
    assert (
        Period.parse("2021-04-01", "2021/04/08")
        == Period.parse("4/1/21", week.end)
        == week
    )


@pytest.mark.parametrize("end", ["soon", "2021-04-31", "2021-03-31"])
def test_period_rejects_invalid_and_reversed_dates(end):
    with pytest.raises(ValueError, match=end):
        Period.parse("2021-04-01", end)
