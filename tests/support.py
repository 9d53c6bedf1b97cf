"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pawtally.schemas import INPUT_TABLES

TABLES = {table.name: table for table in INPUT_TABLES}

# Simulate large-data execution on small inputs: many partitions and no automatic broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def frame(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = _arrow_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def write_input_tables(data_dir: Path | str, **tables: list[dict]) -> str:
    """Append one Parquet file to each named input table, filling missing columns with nulls."""
    for name, rows in tables.items():
        folder = Path(data_dir, f"{name}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(rows, _arrow_schema(TABLES[name].ddl))
        # Spark ignores underscore-prefixed files, so a running stream never reads a partial write.
        pq.write_table(arrow_table, folder / "_arriving")
        (folder / "_arriving").rename(folder / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def table_files(folder: str) -> set[Path]:
    """Return the Parquet files under a folder, excluding hidden (underscore-prefixed) paths."""
    files = Path(folder).rglob("*.parquet")
    return {file for file in files if "/_" not in f"/{file.relative_to(folder)}"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows without sorting, using Arrow to preserve wall-clock times in any time zone."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def collect_sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted in ascending order, nulls first."""
    rows = collect_rows(result) if isinstance(result, DataFrame) else result
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def query_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLES:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        relation = connection.sql(sql)
        return relation.columns, relation.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that ``df`` matches the DuckDB query's columns and rows, and return the row count."""
    columns, expected = query_duckdb(data_dir, sql)
    assert df.columns == columns
    approx = partial(pytest.approx, rel=1e-9, abs=1e-6, nan_ok=True)
    expected_approx = [
        tuple(approx(value) if isinstance(value, float) else value for value in row)
        for row in collect_sorted_rows(expected)
    ]
    assert collect_sorted_rows(df) == expected_approx
    return len(expected)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    previous = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
