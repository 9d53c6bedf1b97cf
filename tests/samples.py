"""Factories for valid synthetic input rows. Tests override only the fields they exercise."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta

NOON = datetime(2021, 4, 2, 12)


def make_listing_record(record_id: int, **overrides) -> dict:
    return {
        "record_id": record_id,
        "pull_id": record_id,
        "topic": "cat",
        "fetched_at": NOON,
        "id": record_id,
        "animal_type": "Cat",
        "species": "Cat",
        "age": "Baby",
        "status": "adoptable",
        "lat": 40.0,
        "lon": -75.0,
        "published_at": NOON.isoformat(),
    } | overrides


def search_page(
    number: int,
    gif_ids: Iterable[str],
    minutes: int = 0,
    trended: datetime = NOON,
    **overrides,
) -> dict:
    """Build a page fetched ``minutes`` after ``NOON``, with trending times one second apart."""
    records = [
        {
            "id": gif_id,
            "slug": gif_id,
            "trending_datetime": str(trended + timedelta(seconds=n)),
        }
        for n, gif_id in enumerate(gif_ids)
    ]
    return {
        "page_id": number,
        "run_id": 1,
        "topic": "cat",
        "rating": "g",
        "lang": "en",
        "page_limit": 100,
        "page_offset": 0,
        "fetched_at": NOON + timedelta(minutes=minutes),
        "body": json.dumps({"data": records}),
    } | overrides


def make_saved_search(search_id: int, **overrides) -> dict:
    return {
        "search_id": search_id,
        "animal_type": "cat",
        "status": "adoptable",
        "place": "somewhere",
        "lat": 40.0,
        "lon": -75.0,
        "miles": 50,
        "after_date": date(2021, 1, 1),
        "before_date": date(2021, 8, 24),
        "page_size": 20,
        "page_count": 1,
    } | overrides


def make_stored_listing(listing_id: int, days: int = 0, **overrides) -> dict:
    """Build a stored cat listing published ``days`` after ``NOON``."""
    published = NOON + timedelta(days=days)
    return {
        "id": listing_id,
        "topic": "cat",
        "species": "Cat",
        "date_published": published,
    } | overrides
