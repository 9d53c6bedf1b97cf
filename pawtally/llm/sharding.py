"""Deterministic shuffling into shards using a Feistel permutation of the row numbers.

A Feistel network permutes two-digit numbers whose base is the square root of the row count, rounded
up. The few out-of-range results are permuted again until they are in range (cycle walking; Black
and Rogaway, "Ciphers with arbitrary finite domains", CT-RSA 2002). A row's shard and slot can be
computed from its row number and vice versa, so a loader can resume anywhere without an index.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    from_json,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from pawtally.operators.skew import get_shuffle_partitions

_ROUNDS = 8


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``row_no``, and its ``shard`` and ``slot`` after shuffling with ``seed``.

    Shard sizes differ by at most one row, and slots are contiguous from 0. Row numbers depend only
    on the table's keys, not on the seed or the partitioning. The three columns replace any of the
    same name; other columns pass through unchanged and may hold null, empty or large values.

    Every row gets a unique slot, including duplicates and rows with a null key. Rows with equal
    keys are numbered by a single task in content-hash order, so use an ID as the key to avoid skew.
    Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    numbered, row_count = _assign_row_numbers(df, key)
    shuffled = numbered.withColumn(
        "position", shuffled_position(col("row_no"), row_count, seed)
    )
    row = (
        col("row")
        .withField("row_no", col("row_no"))
        .withField("shard", (col("position") % num_shards).cast("int"))
        .withField("slot", _integer_divide(col("position"), num_shards))
    )
    return shuffled.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a new ``shard=N`` directory, with file name order matching slot order.

    Multiple tasks write each shard, so the number of shards does not limit parallelism.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def shuffled_position(row_no: Column, row_count: int, seed: int = 0) -> Column:
    """Map a row number below ``row_count`` to its shuffled position, ``slot * num_shards + shard``."""
    base = _feistel_base(row_count)

    def apply_round(value: Column, round_no: Column) -> Column:
        high = _integer_divide(value, base)
        low = value % base
        return low * base + (high + _round_key(low, round_no, seed, base)) % base

    return _walk_cycle(row_no, row_count, sequence(lit(1), lit(_ROUNDS)), apply_round)


def unshuffle_position(position: Column, row_count: int, seed: int = 0) -> Column:
    """Map a position back to its row number. This is the inverse of `shuffled_position`."""
    base = _feistel_base(row_count)

    def invert_round(value: Column, round_no: Column) -> Column:
        high = _integer_divide(value, base)
        low = value % base
        return (
            pmod(low - _round_key(high, round_no, seed, base), lit(base)) * base + high
        )

    return _walk_cycle(
        position, row_count, sequence(lit(_ROUNDS), lit(1)), invert_round
    )


def _walk_cycle(
    start: Column,
    row_count: int,
    rounds: Column,
    round_fn: Callable[[Column, Column], Column],
) -> Column:
    """Apply the Feistel network until the result is below ``row_count``.

    A cycle never repeats a value, so the number of steps is bounded by the number of out-of-range
    values. That is at most ``2 * sqrt(row_count)``, which also bounds how many rows need to walk.
    """

    def permute(value: Column) -> Column:
        return aggregate(rounds, value, round_fn)

    def step(value: Column, _: Column) -> Column:
        return when(value < row_count, value).otherwise(permute(value))

    def walk_into_range(value: Column) -> Column:
        steps = array_repeat(lit(0), _feistel_base(row_count) ** 2 - row_count)
        return when(value < row_count, value).otherwise(aggregate(steps, value, step))

    return aggregate(rounds, start.cast("long"), round_fn, walk_into_range)


def _feistel_base(row_count: int) -> int:
    return isqrt(max(row_count - 1, 0)) + 1


def _round_key(digit: Column, round_no: Column, seed: int, base: int) -> Column:
    return pmod(xxhash64(lit(seed).cast("long"), round_no, digit), lit(base))


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _assign_row_numbers(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return a ``(row, row_no)`` DataFrame numbered in key-hash order, and the row count.

    Hash ranges give balanced partitions without sampling, and can be counted from the key column
    alone. Only one count per shuffle partition is collected, and the full rows are shuffled once.
    """
    num_partitions = get_shuffle_partitions(df)
    hashed = df.select(xxhash64(key).alias("hash"), struct("*").alias("row"))
    top_bits = shiftright("hash", 32) + (1 << 31)
    with_partition_id = hashed.withColumn(
        "slice", shiftright(top_bits * num_partitions, 32).cast("int")
    )

    partition_sizes = dict(with_partition_id.groupBy("slice").count().collect())
    offsets, row_count = [], 0
    for partition_id in range(num_partitions):
        offsets.append(row_count)
        row_count += partition_sizes.get(partition_id, 0)
    partition_offset = from_json(lit(str(offsets)), "array<long>")[col("slice")]

    hashable_columns = [
        f"row.`{f.name.replace('`', '``')}`" for f in df.schema if _is_hashable(f)
    ]
    window = Window.partitionBy("slice").orderBy("hash", xxhash64(*hashable_columns))
    row_no = partition_offset + row_number().over(window) - 1
    return (
        with_partition_id.repartitionById(num_partitions, "slice").select(
            "row", row_no.alias("row_no")
        ),
        row_count,
    )


def _is_hashable(field: StructField) -> bool:
    return not any(
        type_name in field.dataType.simpleString() for type_name in ("map<", "variant")
    )
