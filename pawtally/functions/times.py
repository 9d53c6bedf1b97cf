"""Strict parsing of feed timestamps and report dates, and date arithmetic.

All timestamps are wall-clock values (``timestamp_ntz``), so no result depends on the session time
zone. Spark's casts accept many more formats than the feeds use, so each parser first validates the
format with a regex. Unparseable text gives null.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_replace, replace, trunc, when

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_TRENDING_TIME_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d {_TIME_PATTERN}\z"
_PUBLICATION_TIME_PATTERN = (
    rf"\A{_YEAR_PATTERN}-\d\d-\d\dT{_TIME_PATTERN}(?:Z|[+-]\d\d:?\d\d)?\z"
)
_WALL_CLOCK_LENGTH = len("2021-04-06T23:30:00")

_YEAR_FIRST_DATE_PATTERN = rf"\A{_YEAR_PATTERN}([-/])\d\d\1\d\d\z"
_MONTH_FIRST_DATE_PATTERN = r"\A(\d\d?)/(\d\d?)/(\d\d)\z"


def parse_trending_time(text: Column) -> Column:
    """Read ``2021-04-06 23:30:00``. The all-zero time of a never-trended GIF gives null."""
    return when(text.rlike(_TRENDING_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_publication_time(text: Column) -> Column:
    """Read ``2021-04-06T23:30:00-0400`` as the shelter's own clock showed it, without the zone."""
    wall_clock = text.substr(1, _WALL_CLOCK_LENGTH)
    return when(
        text.rlike(_PUBLICATION_TIME_PATTERN), wall_clock.try_cast("timestamp_ntz")
    )


def parse_report_date(text: Column) -> Column:
    """Parse ``2021-04-08``, ``2021/04/08`` or ``4/8/21``. Two-digit years are treated as 20xx."""
    year_first = replace(text, lit("/"), lit("-"))
    month_first = regexp_replace(text, _MONTH_FIRST_DATE_PATTERN, "20$3-$1-$2")
    return (
        when(text.rlike(_YEAR_FIRST_DATE_PATTERN), year_first)
        .when(text.rlike(_MONTH_FIRST_DATE_PATTERN), month_first)
        .try_cast("date")
    )


def midnight(day: date) -> Column:
    return lit(day.isoformat()).cast("timestamp_ntz")


def day_of(column: str) -> Column:
    return col(column).cast("date")


def format_iso_date(column: str) -> Column:
    """Format the date as an ISO 8601 string, such as ``2021-04-08``."""
    return day_of(column).cast("string")


def week_start(column: str) -> Column:
    """Truncate the date to the Monday of its week."""
    return trunc(day_of(column), "week")


def month_start(column: str) -> Column:
    return trunc(day_of(column), "month")


def seconds_between(start_column: str, end_column: str) -> Column:
    """Return the wall-clock seconds between two timestamps, with microsecond precision."""
    return (col(end_column) - col(start_column)).cast("decimal(18, 6)")
