"""Keyset pagination for long result lists, with the same cost per page at any depth.

Offset pagination has to sort all preceding rows. A cursor (the last row of the previous page)
replaces that sort with a filter that can use the statistics of a sorted Parquet table to skip
data. A cursor also stays valid when earlier rows are inserted or deleted.

Each row is sorted and stored once, however many lists contain it. Lists are stored as `row_sets`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    collect_list,
    desc_nulls_last,
    flatten,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
)

from pawtally.operators.ordered import running_sum, with_running_aggregates
from pawtally.operators.row_sets import BLOCK_SIZE, members, to_row_number, pack
from pawtally.operators.skew import join_lookup
from pawtally.sources.versioned import overwrite_table, move_to_replaced
from pawtally.workspace import materialize

Cursor = Row | Mapping[str, Any]

ROW_NO = "row_no"


@dataclass(frozen=True)
class Ordering:
    """A sort order on ``columns`` that uniquely identify a row. Nulls sort last in both directions."""

    columns: tuple[str, ...]
    descending: tuple[str, ...] = ()

    def sort_keys(self) -> list[Column]:
        return [
            desc_nulls_last(name) if name in self.descending else asc_nulls_last(name)
            for name in self.columns
        ]

    def after(self, cursor: Cursor) -> Column:
        """Return a predicate for rows after the cursor, which need not match an existing row."""

        def is_after(name: str, value: Any) -> Column:
            if value is None:
                return lit(False)
            column, bound = col(name), _literal(value)
            return (
                column < bound if name in self.descending else column > bound
            ) | column.isNull()

        return self._first_difference(cursor, is_after, if_equal=False)

    def up_to(self, cursor: Cursor) -> Column:
        """Return the complement of `after`, built explicitly as a negation cannot be pushed down."""

        def is_before(name: str, value: Any) -> Column:
            if value is None:
                return col(name).isNotNull()
            column, bound = col(name), _literal(value)
            return column > bound if name in self.descending else column < bound

        return self._first_difference(cursor, is_before, if_equal=True)

    def _first_difference(
        self, cursor: Cursor, compare: Callable[[str, Any], Column], if_equal: bool
    ) -> Column:
        predicate = lit(if_equal)
        for name in reversed(self.columns):
            is_equal = col(name).eqNullSafe(_literal(cursor[name]))
            predicate = compare(name, cursor[name]) | (is_equal & predicate)
        return predicate


@dataclass(frozen=True)
class PagedLists:
    """One list per ``group`` value, stored in ``folder`` as rows, row sets and a page index."""

    spark: SparkSession
    folder: str
    group: str
    ordering: Ordering

    def save(
        self,
        df: DataFrame,
        page_size: int,
        build_row_sets: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Sort, paginate and save the lists, splitting long ones across tasks.

        Returns the page index, with one row per page: its ``page_offset`` and ``row_count``, its
        list's ``total_count``, and the cursors of its ``first`` and ``last`` rows.

        The ``group`` column assigns each row to a list. For rows shared between lists, omit that
        column and pass ``build_row_sets``, which receives the rows with a `ROW_NO` column and
        returns each group's set of row numbers.
        """
        if page_size < 1:
            raise ValueError(f"a page needs room for a row, not {page_size}")
        order = [*([] if build_row_sets else [self.group]), *self.ordering.sort_keys()]
        sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
        numbered = sorted_rows.withColumn(ROW_NO, monotonically_increasing_id())
        # Move the old page index first, so a failed save cannot leave it pointing at renumbered rows.
        move_to_replaced(self.spark, f"{self.folder}/pages")
        saved_rows = overwrite_table(numbered, f"{self.folder}/rows")
        chunks = (
            build_row_sets(saved_rows)
            if build_row_sets
            else pack(saved_rows, self.group, ROW_NO)
        )
        sized_chunks = chunks.sortWithinPartitions(self.group).withColumn(
            "size", array_size("places")
        )

        pages = self._cut(
            overwrite_table(sized_chunks, f"{self.folder}/sets"), page_size
        )
        cursors = saved_rows.select(ROW_NO, struct(*self.ordering.columns))
        for boundary in ("first", "last"):
            pages = pages.join(
                cursors.toDF(f"{boundary}_no", boundary), f"{boundary}_no"
            )
        page_index = pages.select(
            self.group,
            "page_offset",
            "row_count",
            "first",
            "last",
            lit(page_size).alias("page_size"),
            "total_count",
            "first_no",
            "last_no",
        )
        saved_index = overwrite_table(
            page_index.sortWithinPartitions(self.group), f"{self.folder}/pages"
        )
        return saved_index.drop("first_no", "last_no")

    def page(self, name: Any, after: Cursor | None = None) -> DataFrame:
        """Return a list's sorted page after a cursor, or its first page if no cursor is given.

        The page index gives the end of the second page from the cursor, so the scan is bounded on
        both sides and yields at most two pages.
        """
        in_group = col(self.group) == name
        after_cursor = lit(True) if after is None else self.ordering.after(after)
        order = self.ordering.sort_keys()
        read_parquet = self.spark.read.parquet
        pages = read_parquet(f"{self.folder}/pages").filter(in_group)
        page_bounds = pages.select("page_size", "first_no", "last_no", "last.*")
        next_pages = page_bounds.filter(after_cursor).orderBy(order).take(2)
        df = read_parquet(f"{self.folder}/rows")
        if self.group not in df.columns:
            df = df.select(lit(name).alias(self.group), "*")
        if not next_pages:
            return df.drop(ROW_NO).limit(0)

        first_no = next_pages[0].first_no
        last_no = next_pages[-1].last_no
        in_block_range = col("block").between(
            first_no // BLOCK_SIZE, last_no // BLOCK_SIZE
        )
        list_members = members(
            read_parquet(f"{self.folder}/sets").filter(in_group & in_block_range),
            ROW_NO,
        )
        row_numbers = (
            list_members.filter(col(ROW_NO).between(first_no, last_no))
            .select(ROW_NO)
            .collect()
        )
        is_member = col(ROW_NO).isin([row_no for (row_no,) in row_numbers])
        candidates = df.filter(
            after_cursor & self.ordering.up_to(next_pages[-1]) & is_member
        )
        return candidates.drop(ROW_NO).orderBy(order).limit(next_pages[0].page_size)

    def _cut(self, row_sets: DataFrame, page_size: int) -> DataFrame:
        """Compute each page's ``first_no`` and ``last_no`` from a running count over blocks."""
        key = [self.group, "block"]
        size = col("size")
        total = col("total_count")
        block_sizes = materialize(row_sets.groupBy(key).agg(F.sum(size).alias("size")))
        totals = block_sizes.groupBy(self.group).agg(F.sum(size).alias("total_count"))
        running_counts = with_running_aggregates(
            block_sizes, [self.group], ["block"], through=running_sum(size)
        )
        block_offsets = sort_array(flatten(collect_list("places"))).alias("places")
        blocks = (
            row_sets.groupBy(key)
            .agg(block_offsets)
            .join(join_lookup(running_counts, totals, [self.group]), key)
        )
        rows_before = col("through") - size

        def get_row_number(offset: Column) -> Column:
            """Return the row number at a list offset, or null if it falls in another block."""
            offset_in_block = get("places", (offset - rows_before).try_cast("int"))
            return to_row_number(col("block"), offset_in_block)

        def build_page(offset: Column) -> Column:
            row_count = least(total - offset, lit(page_size))
            return struct(
                offset.alias("page_offset"),
                row_count.alias("row_count"),
                get_row_number(offset).alias("first_no"),
                get_row_number(offset + row_count - 1).alias("last_no"),
            )

        page_offsets = sequence(
            rows_before - rows_before % page_size, col("through") - 1, lit(page_size)
        )
        return (
            blocks.select(
                self.group, total, inline(transform(page_offsets, build_page))
            )
            .dropna("all", subset=["first_no", "last_no"])
            .groupBy(self.group, "page_offset", "row_count", total)
            .agg(F.max("first_no").alias("first_no"), F.max("last_no").alias("last_no"))
        )


def _literal(value: Any) -> Column:
    """Build a literal, avoiding the session time zone that ``lit`` would apply to a datetime."""
    if isinstance(value, datetime):
        return lit(value.isoformat()).cast("timestamp_ntz")
    return lit(value)
