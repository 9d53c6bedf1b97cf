"""Array expressions that operate within a single row and need no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, get, sort_array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it.

    Spark does not eliminate common subexpressions inside lambdas or across ``when`` branches.
    """
    return transform(array(value), body)[0]


def drop_repeated_keys(records: Column, key_field: str) -> Column:
    """Keep the structs whose key occurs exactly once in the array, using null-safe equality.

    ``key_field`` must be the first struct field: the array is sorted so that each struct only
    needs comparing with its neighbours.
    """

    def keep_unique(sorted_records: Column) -> Column:
        def is_unique(record: Column, index: Column) -> Column:
            def has_same_key_at(other_index: Column) -> Column:
                is_equal = get(sorted_records, other_index)[key_field].eqNullSafe(
                    record[key_field]
                )
                return is_equal & other_index.between(0, array_size(sorted_records) - 1)

            return ~(has_same_key_at(index - 1) | has_same_key_at(index + 1))

        return F.filter(sorted_records, is_unique)

    return let(sort_array(records), keep_unique)
