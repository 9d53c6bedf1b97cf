"""A small edge-case dataset. All values, including corrupt ones, are synthetic test data.

Rows are sampled with a fixed seed from short lists of edge-case values, so that key collisions,
timestamp ties and boundary values occur far more often than in real data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

MICROSECOND = timedelta(microseconds=1)

# Default period boundaries, plus times in New York's daylight saving gap and overlap.
_BOUNDARIES = [
    datetime(2020, 11, 1, 1, 30),
    datetime(2020, 12, 29),
    datetime(2021, 1, 1),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 4, 1),
    datetime(2021, 4, 8),
    datetime(2021, 4, 18),
    datetime(2021, 5, 18),
    datetime(2021, 6, 1),
    datetime(2021, 7, 27),
    datetime(2021, 8, 24),
]
_TIME_OFFSETS = [
    timedelta(hours=hours) for hours in (-72, -24, -1, 0, 0, 1, 6, 24, 48, 72, 336)
]

_LISTING_IDS = [None, -5, 0, *range(1, 70), 2**31, 2**63 - 1]
_GIF_IDS = [
    None,
    "",
    "a",
    "A",
    "é",
    "\uffff",
    "🐾",
    "i" * 256,
    *(f"g{n}" for n in range(40)),
]
_TOPICS = ["cat"] * 4 + ["dog"] * 4 + ["Cat", "rabbit", ""]
_SPECIES = ["Cat"] * 5 + ["Dog"] * 5 + [None, "", "cat", "Dog ", "Rabbit", "🐈🐈🐈🐈"]
_AGES = ["Baby", "Baby", "Adult", "Adult", None, "", "Très jeune", "Young adult"]
_GENDERS = ["Female", "Female", "Male", "Male", None, "Fêmea", "Unknown"]
_CITIES = [
    None,
    "",
    " ",
    'O"Neil, \\n',
    "line\nbreak",
    "🐾",
    "\uffff",
    "x" * 400,
    *"abcdefghAB",
]
_COORDINATES = [
    *[(25.76, -80.19)] * 4,
    (26.26, -80.19),
    (26.76, -80.19),
    (0.0, 0.0),
    (0.1, 179.9),
    (0.1, -180.0),
    (0.1, 180.0),
    (89.9, 10.0),
    (90.0, -170.0),
    (-33.9, 151.2),
    (91.0, 0.0),
    (25.76, 279.81),
    (None, -80.19),
    (float("nan"), -80.19),
    (25.76, float("inf")),
]
_BAD_PUBLICATION_TIMES = [
    None,
    "",
    "0000-00-00 00:00:00",
    "2021-02-30T10:00:00Z",
    "2021-04-02 10:00:00",
    "2021-04-02T24:00:00",
    "2021-04-02T10:00:60",
    "2021-04-02T10:00:00.5",
    "2021-04-02T10:00:00+04",
    "2021-04-02T10:00:00\n",
    " 2021-04-02T10:00:00",
    "2021-4-2T10:00:00",
    "２０２１-04-02T10:00:00",
]
_BAD_TRENDING_TIMES = [
    None,
    "",
    "0000-00-00 00:00:00",
    "0000-00-00 00:00:00",
    "2021-02-30 10:15:00",
    "2021-04-02T10:00:00",
    "2021-04-02 10:00:00 ",
    "2021-04-02",
]
_SLUGS = [
    None,
    "",
    "--",
    "funny-cat",
    "vacation",
    "hot-dog",
    "dog-park",
    "doggo",
    "cat-doggo",
    "doggy-dog",
    "CAT",
    "Dog-ねこ-🐾",
    'say-"hi"-hi-hi',
    "a-b-c-d-e-f-g-h-i-j-k-l",
    "cat-" + "🐾" * 251,
    "cat-" + "s" * 252,
]
_BAD_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    "{}",
    "<html>down</html>",
    '{"data": []}',
    '{"data": null}',
    '{"data": "[]"}',
    '{"data": {"id": "g1"}}',
    '{"Data": [{"id": "g1"}]}',
    '[{"data": [{"id": "g1"}]}]',
    "{'data': [{'id': 'g1'}]}",
    '{"data": [{"id": "g1"}]',
    '{"data": [{"id": "g1"}], "meta": {"status": 2',
    '{"data": [{"id": "g1"}]} trailing',
    '{"data": [{"id": "g1"}]}]}',
    '{"data": [{"id": "g1"}]}, {"data": []}',
    '\n {"data": [{"id": 12, "slug": "cat", "trending_datetime": "2021-04-02 10:00:00"}]} \n',
    '{"data": [5, {"id": "g2", "slug": "dog", "trending_datetime": "2021-04-03 10:00:00"}]}',
    '{"data": [null]}',
]
_REPORT_LINES = [
    None,
    "",
    "2021-04-01,1,2,3,4",
    "2021/04/01,5,6,7,8",
    "4/1/21,0,0,0,0",
    "04/02/99,007,999999999,999999999,999999999",
    "2/29/21,1,1,1,1",
    "2/29/20,1,1,1,1",
    "2021-04/03,1,1,1,1",
    "2021-4-3,1,1,1,1",
    "4/3/2021,1,1,1,1",
    "total,1,1,1,1",
    " ,1,2,3,4",
    ",1,2,3,4",
    '"2021-04-04",1,2,3,4',
    "\ufeff2021-04-04,1,2,3,4",
    "2021-04-05, 1,2,3,4",
    "2021-04-05,-1,2,3,4",
    "2021-04-05,1000000000,2,3,4",
    "2021-04-05,١,2,3,4",
    "2021-04-05,1,2,3,4\n",
    "2021-04-05,1,2,3",
    "2021-04-05,1,2,3,4,",
    "2021-04-05,1,,3,4.0",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomRowGenerator(seed)
    return {
        "listing_feed": rng.delivered([rng.feed_record(n) for n in range(900)]),
        "gif_search_pages": rng.delivered([rng.search_page(n) for n in range(160)]),
        "gif_trending_pages": rng.delivered([rng.trending_page(n) for n in range(90)]),
        "listing_stage": [rng.staged(n) | rng.listing() for n in range(200)],
        "gif_stage": [rng.staged(n, "trending") | rng.gif() for n in range(200)],
        "listing_store": _deduplicate_by_key(
            [rng.listing() for _ in range(400)], "id", "topic"
        ),
        "gif_store": _deduplicate_by_key(
            [rng.gif() for _ in range(90)], "gif_id", "species"
        ),
        "trending_store": _deduplicate_by_key([rng.gif() for _ in range(25)], "gif_id"),
        "report_lines": [
            line for file_id in range(3) for line in rng.report_file(file_id)
        ],
        "listing_searches": [rng.search(n) for n in range(40)],
        "gif_catalog": [{"entry_id": n} | rng.gif() for n in range(90)],
    }


def _deduplicate_by_key(rows: list[dict], *key: str) -> list[dict]:
    by_key = {tuple(row[column] for column in key): row for row in rows}
    return [row for key_values, row in by_key.items() if None not in key_values]


class _RandomRowGenerator(random.Random):
    def second(self) -> datetime:
        jitter = timedelta(seconds=self.choice([-1, 0, 0, 1]))
        return self.choice(_BOUNDARIES) + self.choice(_TIME_OFFSETS) + jitter

    def instant(self) -> datetime:
        return self.second() + self.choice([-1, 0, 0, 0, 1]) * MICROSECOND

    def sometimes(self, default, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.15 else default

    def delivered(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(with_duplicates, len(with_duplicates))

    def staged(self, index: int, *extra_topics: str) -> dict:
        topic = self.choice(_TOPICS + list(extra_topics) * 5)
        return {"stage_id": 7 * index - 50, "batch_id": index // 9, "topic": topic}

    def listing(self) -> dict:
        listing_id = self.sometimes(self.choice(_LISTING_IDS), [1])
        return {
            "id": listing_id,
            "topic": self.choice(_TOPICS),
            "species": self.choice(_SPECIES),
            "age": self.choice(_AGES),
            "gender": self.choice(_GENDERS),
            "animal_id": self.choices(
                [listing_id, None, self.randrange(140)], [40, 2, 1]
            )[0],
            "city": self.choice(_CITIES),
            "date_published": self.sometimes(self.instant(), [None]),
        }

    def feed_record(self, index: int) -> dict:
        listing = self.listing()
        # Seed by listing ID so most fetches match, giving its history runs of unchanged values.
        listing_rng = _RandomRowGenerator(
            f"{listing['id']} {self.sometimes(0, range(5))}"
        )
        details = listing_rng.listing()
        published = listing_rng.second().isoformat() + listing_rng.choice(
            ["", "Z", "-0400", "+05:30"]
        )
        lat, lon = listing_rng.choice(_COORDINATES)
        return listing | {
            "record_id": 3 * index - 100,
            "pull_id": index // 7,
            "page_no": 1,
            "fetched_at": self.instant(),
            "animal_type": listing_rng.choice(["Cat", "cat", "CAT", "Dog", "É", None]),
            **{column: details[column] for column in ("species", "age", "gender")},
            "status": self.choice(
                ["adoptable"] * 6 + ["adopted"] * 2 + ["Adoptable", None]
            ),
            "contact": listing_rng.sometimes(
                {"address": {"city": details["city"]}}, [None, {}]
            ),
            "lat": lat,
            "lon": lon,
            "published_at": self.sometimes(published, _BAD_PUBLICATION_TIMES),
        }

    def gif(self) -> dict:
        gif_id = self.choice(_GIF_IDS)
        slug = self.choice(_SLUGS)
        urls = [
            f"gif.example/{gif_id}",
            None,
            "",
            f"gif.example/g{self.randrange(40)}",
            "u" * 256,
        ]
        return {
            "gif_id": gif_id,
            "slug": self.sometimes(slug, [f"{slug}-{gif_id}"]),
            "gif_url": self.choices(urls, [1000, 30, 30, 3, 2])[0],
            "species": self.choice(_SPECIES),
            "trending_datetime": self.sometimes(self.instant(), [None]),
        }

    def gif_records(self) -> list[dict | None]:
        records = []
        for gif in (self.gif() for _ in range(self.choice([1, 2, 6, 70]))):
            record = {
                "id": gif["gif_id"],
                "slug": gif["slug"],
                "bitly_gif_url": gif["gif_url"],
                "trending_datetime": self.sometimes(
                    str(self.second()), _BAD_TRENDING_TIMES
                ),
            }
            records.append(
                self.choices([record, None, {"id": gif["gif_id"]}], [30, 1, 1])[0]
            )
        return records

    def page(self, index: int) -> dict:
        return {
            "page_id": index - 10,
            "run_id": self.randrange(3),
            "page_offset": self.sometimes(0, [-1, 4999, 5000]),
            "fetched_at": self.instant(),
        }

    def search_page(self, index: int) -> dict:
        body = json.dumps({"data": self.gif_records()}, ensure_ascii=index % 2 == 0)
        return self.page(index) | {
            "topic": self.choice(_TOPICS),
            "rating": self.sometimes("g", ["G", "pg"]),
            "lang": self.sometimes("en", ["es"]),
            "page_limit": 100,
            "body": _BAD_BODIES[index] if index < len(_BAD_BODIES) else body,
        }

    def trending_page(self, index: int) -> dict:
        return self.page(index) | {
            "error_text": self.sometimes(None, ["", "timed out"]),
            "records": self.sometimes(self.gif_records(), [None, []]),
        }

    def report_file(self, file_id: int) -> list[dict]:
        header = "date,cat_adoption,dog_adoption,cat_post,dog_post"
        lines = [header, *self.sample(_REPORT_LINES, len(_REPORT_LINES))]
        return [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, 1)
        ]

    def search(self, index: int) -> dict:
        lat, lon = self.choice(
            [position for position in _COORDINATES if position[0] is not None]
        )
        return {
            "search_id": index - 2,
            "animal_type": self.choice(["cat", "cAt", "dog", "é"]),
            "status": self.choice(["adoptable", "adoptable", "adopted"]),
            "place": "somewhere",
            "lat": lat,
            "lon": lon,
            "miles": self.choice([-1, 0, 50, 50, 50, 500, 7000]),
            "after_date": self.choice(
                [date(2020, 1, 1), date(2021, 1, 1), date(2021, 4, 18)]
            ),
            "before_date": self.choice([date(2021, 4, 8), date(2021, 8, 24)]),
            "page_size": self.choice([-1, 0, 1, 2, 3, 3]),
            "page_count": self.choice([-1, 1, 2, 2, 2**31 - 1]),
        }
