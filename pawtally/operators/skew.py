"""Helpers for keeping tasks balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. A lookup that was just grouped by the join key needs no further shuffle, which
    would leave a hot key in a single task. Rebalancing the lookup first enables the split.
    """
    return df.join(lookup.hint("rebalance"), list(key), how)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Count a narrow DataFrame and hint a broadcast join, or a sort-merge join above ``max_rows``.

    Intended for exploded rows, whose size the optimizer underestimates.
    """
    return broadcast(df) if df.count() <= max_rows else df.hint("merge")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def split_skewed_keys(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows with non-skewed keys and those with skewed keys (``None`` if there are none).

    A key is skewed if it has more rows than the average shuffle partition. There are always fewer
    such keys than partitions, which bounds the list collected to the driver.
    """
    key_hash = xxhash64(*key)
    key_counts = df.groupBy(key_hash.alias("fingerprint")).count()
    avg_partition_rows = key_counts.agg(
        F.sum("count")
    ).scalar() / get_shuffle_partitions(df)
    skewed_hashes = [
        row.fingerprint
        for row in key_counts.filter(col("count") > avg_partition_rows).collect()
    ]
    if not skewed_hashes:
        return df, None
    return df.filter(~key_hash.isin(skewed_hashes)), df.filter(
        key_hash.isin(skewed_hashes)
    )
