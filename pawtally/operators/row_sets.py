"""Compact storage for large sets of row numbers, using two bytes per member.

A set has one row per ``block`` of consecutive numbers, with its members' offsets within that block
in ``places``. A block may be split into several chunks. Row size is bounded regardless of set size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, explode, shiftleft, shiftright

BLOCK_BITS = 14
BLOCK_SIZE = 1 << BLOCK_BITS
CHUNK_SCHEMA = "block long, places array<smallint>"


def block_id(row_no_col: str) -> Column:
    return shiftright(row_no_col, BLOCK_BITS)


def block_offset(row_no_col: str) -> Column:
    return col(row_no_col).bitwiseAND(BLOCK_SIZE - 1).cast("smallint")


def to_row_number(block: Column, offset: Column) -> Column:
    return shiftleft(block, BLOCK_BITS) + offset


def pack(df: DataFrame, group: str, row_no_col: str) -> DataFrame:
    """Pack each group's row numbers into a row set."""
    blocks = df.groupBy(group, block_id(row_no_col).alias("block"))
    return blocks.agg(collect_list(block_offset(row_no_col)).alias("places"))


def members(row_sets: DataFrame, row_no_col: str) -> DataFrame:
    """Explode row sets into one row per member, with its row number in ``row_no_col``."""
    exploded = row_sets.withColumn("places", explode("places"))
    numbered = exploded.withColumn(
        row_no_col, to_row_number(col("block"), col("places"))
    )
    return numbered.drop("block", "places")


def pack_sorted(
    groups: np.ndarray, row_numbers: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Pack sorted (group, row number) pairs within a task, like `pack`.

    Returns each chunk's group and the `CHUNK_SCHEMA` columns.
    """
    blocks = row_numbers >> BLOCK_BITS
    starts = np.flatnonzero(np.diff(groups, prepend=-1) | np.diff(blocks, prepend=-1))
    list_offsets = np.append(starts, len(row_numbers)).astype(np.int32)
    block_offsets = pa.ListArray.from_arrays(
        list_offsets, (row_numbers & (BLOCK_SIZE - 1)).astype(np.int16)
    )
    return groups[starts], {"block": pa.array(blocks[starts]), "places": block_offsets}
