"""Test Parquet table overwrites, appends and updates, including recovery from partial failures."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from pawtally import jobs
from pawtally.sources import folders
from pawtally.sources.versioned import (
    AppendOnlyTable,
    KeyedTable,
    MergedTable,
    overwrite_table,
)
from tests.support import get_executed_plan, collect_sorted_rows, table_files


def inject_failure_after(df, last_good_id):
    return df.withColumn(
        "id",
        when(col("id") <= last_good_id, col("id")).otherwise(raise_error("stopped")),
    )


def read_ids(spark, table_dir):
    """Return the sorted IDs visible to a plain Parquet reader that bypasses this library."""
    return sorted(row.id for row in spark.read.parquet(table_dir).collect())


def create_union_table(spark, base_dir):
    source_table = AppendOnlyTable(spark, f"{base_dir}/loads", ["id"])
    return MergedTable(
        f"{base_dir}/table",
        source_table,
        lambda df, new_df: new_df if df is None else df.union(new_df),
        ["id"],
    )


@pytest.fixture
def small_files(monkeypatch):
    monkeypatch.setattr(KeyedTable, "FILES", 8)
    monkeypatch.setattr(KeyedTable, "MIN_FILE_BYTES", 1)


def delete_ids(table, version, ids):
    """Delete the given IDs from a table seeded with IDs 0 to 7,999 and return its data files."""
    spark = table._spark
    table.update(1, lambda _: spark.range(8000), spark.range(0), added_bytes=32_000)
    keys_df = spark.range(8000).filter(col("id").isin(ids))
    table.update(version, lambda df: df.join(keys_df, "id", "left_anti"), keys_df)
    return table_files(table.folder)


def test_failed_overwrite_leaves_existing_table_readable(spark, out_dir):
    overwrite_table(spark.range(3), out_dir)
    with pytest.raises(SparkRuntimeException, match="stopped"):
        overwrite_table(inject_failure_after(spark.range(100), 90), out_dir)
    assert read_ids(spark, out_dir) == [0, 1, 2]
    assert collect_sorted_rows(
        overwrite_table(spark.read.parquet(out_dir).filter("id > 1"), out_dir)
    ) == [(2,)]


@pytest.mark.parametrize("job", [jobs.city_daily_report, jobs.dashboard_extract])
def test_reruns_are_idempotent_and_delete_no_files(spark, odd_dir, out_dir, job):
    first_run_df = job(spark, odd_dir, out_dir)
    row_count = first_run_df.count()
    unrelated_file = Path(out_dir, "notes.txt")
    unrelated_file.write_text("mine")
    for _ in range(4):
        job(spark, odd_dir, out_dir)
    output_df = spark.read.parquet(f"{out_dir}/{job.__name__}")
    assert (output_df.count(), output_df.columns, unrelated_file.read_text()) == (
        row_count,
        first_run_df.columns,
        "mine",
    )
    assert len(list(Path(out_dir, "_replaced").iterdir())) == 4


def test_uncommitted_load_files_are_ignored(spark, out_dir):
    table = AppendOnlyTable(spark, out_dir, ["id"])
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.append(inject_failure_after(spark.range(100), 90))
    assert table.last_load() == 0
    table.append(spark.range(2))
    assert read_ids(spark, out_dir) == [0, 1]


def test_append_skips_replayed_loads_and_deduplicates_overlapping_loads(spark, out_dir):
    table = AppendOnlyTable(spark, out_dir, ["id"])
    for id_range in [(0, 3), (3, 6), (3, 6), (5, 7), (0, 0)]:
        table.append(spark.range(*id_range))
    assert [table.read(after=n).count() for n in range(table.last_load())] == [7, 4, 1]
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(7)]


def test_empty_load_writes_nothing(spark, out_dir, monkeypatch):
    table = AppendOnlyTable(spark, out_dir, ["id"])
    table.append(spark.range(3))
    monkeypatch.setattr(table, "_draft", pytest.fail)
    table.append(spark.range(3).filter("id > 5"))
    assert table.last_load() == 1


def test_append_deduplicates_against_rows_matching_predicate(spark, out_dir):
    table = AppendOnlyTable(spark, out_dir, ["id"])
    for id_range in [(0, 3), (2, 4), (2, 4)]:
        table.append(spark.range(*id_range), may_repeat=col("id") >= 2)
    assert (table.last_load(), read_ids(spark, out_dir)) == (2, [0, 1, 2, 3])


def test_small_loads_are_compacted(spark, out_dir, monkeypatch):
    monkeypatch.setattr(AppendOnlyTable, "COMPACTED_TOGETHER", 2)
    for i in range(7):
        table = AppendOnlyTable(spark, out_dir, ["id"])
        table.append(spark.range(i + 1))
        table.compact()
    partition_names = sorted(path.name for path in Path(out_dir).glob("loads=*"))
    assert partition_names == ["loads=1-4", "loads=5-6", "loads=7-7"]
    assert read_ids(spark, out_dir) == list(range(7))
    assert collect_sorted_rows(table.read(after=6)) == [(6,)]


def test_inserts_rewrite_no_files_until_compaction_threshold(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "SCRAPS", 2)
    table = create_union_table(spark, out_dir)
    snapshots = []
    for row_count in (100_000, 100_001, 100_001, 100_002, 100_003):
        table.source.append(spark.range(row_count))
        table.catch_up()
        snapshots.append(table_files(table.folder))
    assert read_ids(spark, table.folder) == list(range(100_003))
    assert [len(files - snapshots[0]) for files in snapshots] == [
        0,
        1,
        1,
        2,
        1,
    ] and snapshots[0] < snapshots[-1]
    assert not Path(table.folder, "_replaced").exists()


@pytest.mark.parametrize("named_keys", [12, 500])
def test_update_rewrites_only_files_with_matching_keys(
    spark, out_dir, small_files, monkeypatch, named_keys
):
    monkeypatch.setattr(KeyedTable, "NAMED_KEYS", named_keys)
    table = KeyedTable(spark, out_dir, ["id"])
    deleted_ids = [0, *range(7975, 8000)]
    files_before = delete_ids(table, 1, [])
    files_after = delete_ids(table, 2, deleted_ids)
    assert (len(files_before), len(files_before - files_after)) == (8, 2)
    assert read_ids(spark, out_dir) == list(range(1, 7975))


def test_large_batch_prunes_files_by_single_key_range(spark, out_dir, small_files):
    table = KeyedTable(spark, out_dir, ["id"])
    deletes_df = spark.range(2500, 8000)
    files_before = delete_ids(table, 1, [])
    plan = get_executed_plan(
        table.read().filter(table._may_hold(table.read(), deletes_df))
    )
    assert " IN " not in plan and ">= 2500" in plan
    table.update(2, lambda df: df.join(deletes_df, "id", "left_anti"), deletes_df)
    assert len(files_before & table_files(out_dir)) == 2 and read_ids(
        spark, out_dir
    ) == list(range(2500))


@pytest.mark.parametrize("good_moves", range(6))
def test_update_interrupted_between_file_moves_completes_on_retry(
    spark, out_dir, small_files, monkeypatch, good_moves
):
    def update(version):
        delete_ids(KeyedTable(spark, out_dir, ["id"]), version, [0, 4500, 7999])

    update(1)
    remaining_moves = [folders.move] * good_moves
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(folders, "move", lambda *args: remaining_moves.pop()(*args))
        update(2)
    update(2)
    assert read_ids(spark, out_dir) == [*range(1, 4500), *range(4501, 7999)]
    assert len(list(Path(out_dir).glob("_replaced/version=1/part-*"))) == 3


def test_update_splits_growing_file_and_allows_empty_table(spark, out_dir, small_files):
    table = KeyedTable(spark, out_dir, ["id"])
    table.update(1, lambda _: spark.range(1), spark.range(0))
    table.update(2, lambda _: spark.range(8000), spark.range(1), added_bytes=32_000)
    assert len(table_files(out_dir)) == 8 and read_ids(spark, out_dir) == list(
        range(8000)
    )

    table.update(3, lambda df: df.limit(0), spark.range(8000))
    assert (
        read_ids(spark, out_dir)
        == []
        == KeyedTable(spark, out_dir, ["id"]).read().collect()
    )
    assert [path.name for path in Path(out_dir).glob("version=*")] == ["version=3"]
