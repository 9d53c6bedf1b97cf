"""Parquet tables registered in the Spark catalog, bucketed and sorted by key.

Bucketing acts as an index on the key. Joins and aggregations on the key read the table without a
shuffle, and a lookup of a single id scans only one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, first, struct

from pawtally.schemas import Table
from pawtally.sources import folders

MIN_BUCKETS = 4
BUCKET_BYTES = 256 << 20

_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"


class KeyViolationError(ValueError):
    """Raised when rows for a keyed table have a null or duplicate key."""


def create_namespace(spark: SparkSession, name: str, folder: str) -> None:
    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
        args={"name": name, "folder": folder},
    )


def create_table(
    spark: SparkSession,
    namespace: str,
    table: Table,
    folder: str,
    expected_bytes: int = 0,
) -> str:
    """Create a table under ``folder`` if it does not exist, and return its qualified name."""
    table_name = f"{namespace}.{table.name}"
    path = f"{folder}/{table.name}"
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({table.ddl}) USING parquet
            CLUSTERED BY ({table.key[0]}) SORTED BY ({", ".join(table.key)})
            INTO {_bucket_count(spark, path, expected_bytes)} BUCKETS LOCATION :path""",
        args={"name": table_name, "path": path},
    )
    return table_name


def filter_new_keys(df: DataFrame, table_name: str, table: Table) -> DataFrame:
    """Return rows whose key is not in the table. Only ``df`` is shuffled, to match the buckets."""
    new_df = df.alias("new")
    existing_df = df.sparkSession.table(table_name).alias("held")
    bucket_column, *other_keys = table.key
    condition = col(f"new.{bucket_column}") == col(f"held.{bucket_column}")
    for column in other_keys:
        # A second equality predicate would make Spark shuffle both sides on both columns.
        condition &= col(f"new.{column}").between(
            col(f"held.{column}"), col(f"held.{column}")
        )
    return new_df.join(existing_df, condition, "left_anti").to(existing_df.schema)


def insert_new_keys(df: DataFrame, table_name: str, table: Table) -> None:
    """Append the rows from `filter_new_keys`, matching columns by name, as one file per bucket."""
    spark = df.sparkSession
    metadata = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": table_name}
    ).collect()
    (num_buckets,) = (
        int(row.data_type) for row in metadata if row.col_name == "Num Buckets"
    )
    filter_new_keys(df, table_name, table).repartition(
        num_buckets, table.key[0]
    ).write.insertInto(table_name)


def validate_key(df: DataFrame, table: Table) -> None:
    """Raise `KeyViolationError` on a null or duplicate key, since Parquet does not enforce keys."""
    has_null = array_contains(
        array(*(col(column).isNull() for column in table.key)), True
    )
    violations_df = df.groupBy(*table.key).count().filter(has_null | (col("count") > 1))
    (violation,) = violations_df.agg(first(struct("*"))).first()
    if violation:
        raise KeyViolationError(
            f"{table.name} has a null or repeated key: {violation.asDict()}"
        )


def _bucket_count(spark: SparkSession, path: str, expected_bytes: int) -> int:
    """Return the bucket count, computing it on first use.

    It is stored with the data because any other catalog must declare the same bucket count.
    """
    metadata_path = f"{path}/_buckets"
    if not folders.exists(spark, metadata_path):
        max_buckets = int(spark.conf.get(_MAX_BUCKETS_SETTING))
        num_buckets = min(max(expected_bytes // BUCKET_BYTES, MIN_BUCKETS), max_buckets)
        folders.write_text_file(spark, metadata_path, str(num_buckets))
    return int(folders.read_text_file(spark, metadata_path))
