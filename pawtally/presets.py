"""Default request, validation and report settings for the cat and dog data collection."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pawtally.functions.text import KeywordRule
from pawtally.periods import Period

# Maps each report column name to the source and species it counts.
Series = Mapping[str, tuple[str, str]]

# A topic is a collector's query term; the species is the label on its results.
SPECIES_BY_TOPIC = {"cat": "Cat", "dog": "Dog"}
TOPICS = tuple(SPECIES_BY_TOPIC)
SPECIES = tuple(SPECIES_BY_TOPIC.values())
TRENDING_TOPIC = "trending"

# Listing statuses.
ADOPTABLE = "adoptable"
ADOPTED = "adopted"

# Sentinel timestamp that the GIF service returns for a GIF that has never trended.
NEVER_TRENDED = "0000-00-00 00:00:00"

# Date ranges for the main report, the long-range reports and the full collection.
REPORT_WEEK = Period(date(2021, 4, 1), date(2021, 4, 8))
LONG_RANGE = Period(date(2021, 1, 1), date(2021, 4, 18))
COLLECTION_PERIOD = Period(date(2021, 1, 1), date(2021, 8, 24))

# Main report columns. An "adoption" is a published listing and a "post" is a trending GIF.
REPORT_SERIES: Series = {
    "cat_adoption": ("listing", "Cat"),
    "dog_adoption": ("listing", "Dog"),
    "cat_post": ("gif", "Cat"),
    "dog_post": ("gif", "Dog"),
}

# Label for each source in the long-format statistics.
SEARCH_TYPE_BY_SOURCE = {"listing": "adoption", "gif": "giphy"}

# Maximum string lengths, in characters, allowed in the staging and final tables.
LISTING_TEXT_LIMITS = {"species": 4, "age": 10, "gender": 6}
GIF_TEXT_LIMIT = 255

# Two alternative rule sets for identifying pet GIFs in the trending feed by slug.
SUFFIX_RULES = (KeywordRule("%cat%"), KeywordRule("%dog"))
RULE_BY_SPECIES = {
    "Cat": KeywordRule("%cat%"),
    "Dog": KeywordRule("%dog%", unless="%dogg%"),
}
EXCLUDE_RULES = tuple(RULE_BY_SPECIES.values())

# Default result count and radii (in miles) for listing searches.
SEARCH_RESULTS = 20
SEARCH_RADII = (10, 50)


@dataclass(frozen=True)
class GifSearch:
    """Settings for loading or running GIF searches. ``None`` disables ``max_offset`` or ``quota``.

    A collector run stops loading pages once it has staged ``quota`` records.
    """

    species_by_topic: Mapping[str, str] = field(default_factory=SPECIES_BY_TOPIC.copy)
    rating: str = "g"
    lang: str = "en"
    page_size: int = 100
    max_offset: int | None = 5000
    quota: int | None = 200

    @property
    def topic_by_species(self) -> dict[str, str]:
        return {species: topic for topic, species in self.species_by_topic.items()}


@dataclass(frozen=True)
class Area:
    """A circular area, with its centre in degrees and its radius in miles."""

    lat: float
    lon: float
    miles: float = 50


@dataclass(frozen=True)
class ListingRequest:
    """Filters for the listings to load.

    Setting ``published`` or ``area`` to ``None`` disables that filter, so even listings with no
    publication date or location pass it. ``max_pages`` limits the pages loaded from each pull.
    """

    topics: tuple[str, ...] = TOPICS
    status: str = ADOPTABLE
    published: Period | None = COLLECTION_PERIOD
    area: Area | None = None
    max_pages: int | None = None


def species_for_topic(topic: str) -> str:
    """Return the species label that the source services use for a topic."""
    return topic.capitalize()


def report_series(
    search: GifSearch, request: ListingRequest
) -> dict[str, tuple[str, str]]:
    """Return a report column for each collected topic. Default settings yield `REPORT_SERIES`."""
    listing_series = {
        f"{topic}_adoption": ("listing", species_for_topic(topic))
        for topic in request.topics
    }
    gif_series = {
        f"{topic}_post": ("gif", label)
        for topic, label in search.species_by_topic.items()
    }
    return listing_series | gif_series
