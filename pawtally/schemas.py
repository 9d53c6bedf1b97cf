"""Schemas and keys of all tables read by the jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table's name, key columns and column types in Spark DDL.

    The key is unique in staging and final tables. A feed may redeliver a row, in which case it is
    an exact duplicate with the same key.
    """

    name: str
    key: tuple[str, ...]
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {data_type}" for column, data_type in self.types.items()
        )


def string_struct_array_type(fields: Sequence[str]) -> str:
    """Return the DDL type for an array of structs whose fields are all strings."""
    return f"array<struct<{', '.join(f'{field}: string' for field in fields)}>>"


GIF_RECORD_FIELDS = ("id", "slug", "bitly_gif_url", "trending_datetime")

# Columns that a merge updates in an existing listing.
LISTING_DETAILS = {
    "species": "string",
    "age": "string",
    "gender": "string",
    "animal_id": "bigint",
    "city": "string",
    "date_published": "timestamp_ntz",
}

LISTING_FEED = Table(
    name="listing_feed",
    key=("record_id",),
    types={
        "record_id": "bigint",
        "pull_id": "bigint",
        "topic": "string",
        "page_no": "int",
        "fetched_at": "timestamp_ntz",
        "id": "bigint",
        "animal_type": "string",
        "species": "string",
        "age": "string",
        "gender": "string",
        "animal_id": "bigint",
        "status": "string",
        "contact": "struct<address: struct<city: string>>",
        "lat": "double",
        "lon": "double",
        "published_at": "string",
    },
)

GIF_SEARCH_PAGES = Table(
    name="gif_search_pages",
    key=("page_id",),
    types={
        "page_id": "bigint",
        "run_id": "bigint",
        "topic": "string",
        "rating": "string",
        "lang": "string",
        "page_limit": "int",
        "page_offset": "int",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
)

GIF_TRENDING_PAGES = Table(
    name="gif_trending_pages",
    key=("page_id",),
    types={
        "page_id": "bigint",
        "run_id": "bigint",
        "page_offset": "int",
        "fetched_at": "timestamp_ntz",
        "error_text": "string",
        "records": string_struct_array_type(GIF_RECORD_FIELDS),
    },
)

LISTING_STAGE = Table(
    name="listing_stage",
    key=("stage_id",),
    types={
        "stage_id": "bigint",
        "batch_id": "bigint",
        "topic": "string",
        "id": "bigint",
        **LISTING_DETAILS,
    },
)

GIF_STAGE = Table(
    name="gif_stage",
    key=("stage_id",),
    types={
        "stage_id": "bigint",
        "batch_id": "bigint",
        "topic": "string",
        "gif_url": "string",
        "slug": "string",
        "gif_id": "string",
        "trending_datetime": "timestamp_ntz",
    },
)

LISTING_STORE = Table(
    name="listing_store",
    key=("id", "topic"),
    types={"id": "bigint", "topic": "string", **LISTING_DETAILS},
)

GIF_STORE = Table(
    name="gif_store",
    key=("gif_id", "species"),
    types={
        "gif_id": "string",
        "slug": "string",
        "gif_url": "string",
        "species": "string",
        "trending_datetime": "timestamp_ntz",
    },
)

TRENDING_STORE = Table(name="trending_store", key=("gif_id",), types=GIF_STORE.types)

GIF_CATALOG = Table(
    name="gif_catalog",
    key=("entry_id",),
    types={
        "entry_id": "bigint",
        "gif_id": "string",
        "slug": "string",
        "trending_datetime": "timestamp_ntz",
    },
)

REPORT_LINES = Table(
    name="report_lines",
    key=("file_id", "line_no"),
    types={"file_id": "bigint", "line_no": "int", "line_text": "string"},
)

LISTING_SEARCHES = Table(
    name="listing_searches",
    key=("search_id",),
    types={
        "search_id": "bigint",
        "animal_type": "string",
        "status": "string",
        "place": "string",
        "lat": "double",
        "lon": "double",
        "miles": "int",
        "after_date": "date",
        "before_date": "date",
        "page_size": "int",
        "page_count": "int",
    },
)

DAILY_REPORT = Table(
    name="daily_report",
    key=("date",),
    types={
        "date": "string",
        "cat_adoption": "bigint",
        "dog_adoption": "bigint",
        "cat_post": "bigint",
        "dog_post": "bigint",
    },
)

FEEDS = (LISTING_FEED, GIF_SEARCH_PAGES, GIF_TRENDING_PAGES)

INPUT_TABLES = (
    *FEEDS,
    LISTING_STAGE,
    GIF_STAGE,
    LISTING_STORE,
    GIF_STORE,
    TRENDING_STORE,
    GIF_CATALOG,
    REPORT_LINES,
    LISTING_SEARCHES,
)
