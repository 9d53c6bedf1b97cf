"""Greedy maximum coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    arrays_overlap,
    col,
    collect_set,
    count,
    desc,
    element_at,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    when,
)

from pawtally.workspace import materialize


def greedy_cover(
    pairs: DataFrame, option_col: str, item_col: str, max_picks: int
) -> DataFrame:
    """Greedily pick up to ``max_picks`` options, maximising newly covered items at each step.

    ``pairs`` maps options to the items they cover; ties go to the smaller option. Returns one row
    per pick: ``pick_no``, the option, and the ``added`` and cumulative ``covered`` item counts.

    Items with the same options are interchangeable, so the pairs are scanned once and aggregated
    to a count per option set. The size of each set is bounded by the number of distinct options.
    """
    option_set_counts = materialize(
        pairs.groupBy(item_col)
        .agg(sort_array(collect_set(option_col)).alias("options"))
        .groupBy("options")
        .agg(count("*").alias("items"))
    )
    options_type = option_set_counts.schema["options"].dataType.simpleString()

    selected = []
    for _ in range(max_picks):
        best = (
            option_set_counts.filter(
                ~arrays_overlap("options", lit(selected).cast(options_type))
            )
            .select(explode("options").alias(option_col), "items")
            .groupBy(option_col)
            .agg(F.sum("items").alias("added"))
            .orderBy(desc("added"), option_col)
            .first()
        )
        if best is None:
            break
        selected.append(best[option_col])

    # An item counts as added for the first pick that covers it, and as covered from then on.
    selected_array = lit(selected).cast(options_type)
    first_pick = array_position(
        selected_array, get(array_intersect(selected_array, "options"), 0)
    ).cast("int")
    is_newly_covered = col("pick_no") == col("first_pick")
    return (
        option_set_counts.withColumn("first_pick", first_pick)
        .withColumn("pick_no", explode(sequence("first_pick", lit(len(selected)))))
        .groupBy(
            "pick_no", element_at(selected_array, col("pick_no")).alias(option_col)
        )
        .agg(
            F.sum(when(is_newly_covered, col("items"))).alias("added"),
            F.sum("items").alias("covered"),
        )
    )
