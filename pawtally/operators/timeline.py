"""Point-in-time lookups against an event stream without a range join."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode, struct, when

from pawtally.operators.columns import union_by_name
from pawtally.operators.ordered import (
    reverse_running_min,
    running_sum,
    with_running_aggregates,
)


def locate_among_events(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    **offsets: timedelta,
) -> DataFrame:
    """Locate each distinct probe row in the event timeline for its key.

    Each keyword argument adds a struct column for the timestamp ``time + offset``: ``earlier`` is
    the number of events before it and ``next_event`` is the time of the first event at or after it.
    The event count for a range is the difference between two ``earlier`` values, so the cost scales
    with the sum of probes and events rather than their product. Keys and times must not be null.
    """
    event_counts = events.groupBy(*key, col(time).alias("moment")).agg(
        count("*").alias("events")
    )
    probe_times = array(*(col(time) + lit(offset) for offset in offsets.values()))
    markers = probes.select("*", posexplode(probe_times).alias("mark", "moment"))

    # Markers have a null event count and nulls sort first, so they precede events at the same time.
    # Sorting by the probe columns lets the markers of a skewed timestamp be split across slices.
    tiebreakers = [column for column in probes.columns if column not in key]
    timeline = with_running_aggregates(
        union_by_name([markers, event_counts]),
        key,
        ["moment", "events", *tiebreakers],
        earlier=running_sum("events"),
        next_event=reverse_running_min(when(col("events").isNotNull(), col("moment"))),
    )

    offset_structs = [
        struct(
            *(
                F.max(when(col("mark") == offset_index, col(field))).alias(field)
                for field in ("earlier", "next_event")
            )
        ).alias(name)
        for offset_index, name in enumerate(offsets)
    ]
    return (
        timeline.filter(col("mark").isNotNull())
        .groupBy(probes.columns)
        .agg(*offset_structs)
    )
