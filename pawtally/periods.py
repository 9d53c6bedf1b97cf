"""Date ranges, validated before any Spark job starts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from pawtally.functions.times import midnight

# Examples: 2021-04-08, 2021/04/08 and 4/8/21.
_DATE_FORMATS = ("%Y-%m-%d", "%Y/%m/%d", "%m/%d/%y")


def parse_day(value: date | str) -> date:
    """Parse a date argument, raising ``ValueError`` if it is not a valid date."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    for date_format in _DATE_FORMATS:
        try:
            return datetime.strptime(value, date_format).date()
        except ValueError:
            continue
    raise ValueError(
        f"{value!r} is not a date; write it as 2021-04-08, 2021/04/08 or 4/8/21"
    )


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before its start on {self.start}"
            )

    def __str__(self) -> str:
        return f"{self.start} up to {self.end}"

    @classmethod
    def parse(cls, start: date | str, end: date | str) -> Period:
        return cls(parse_day(start), parse_day(end))

    @property
    def day_count(self) -> int:
        return (self.end - self.start).days

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    def widened(self, *, before: int = 0, after: int = 0) -> Period:
        """Return this period extended by the given number of days at each end."""
        return Period(
            self.start - timedelta(days=before), self.end + timedelta(days=after)
        )

    def covers(self, other: Period) -> bool:
        return self.start <= other.start and other.end <= self.end

    def contains(self, column: str) -> Column:
        """Check whether a date or wall-clock timestamp falls within the period.

        The predicate can be pushed down to Parquet scans.
        """
        return (col(column) >= midnight(self.start)) & (
            col(column) < midnight(self.end)
        )
