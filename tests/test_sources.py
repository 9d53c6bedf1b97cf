import os
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from pawtally import jobs, workspace
from pawtally.periods import Period
from pawtally.schemas import (
    GIF_TRENDING_PAGES,
    LISTING_FEED,
    LISTING_STAGE,
    LISTING_STORE,
)
from pawtally.sources import catalog, folders, report_files
from pawtally.sources.landing import land_json_lines, read_json_lines
from pawtally.sources.report_files import read_report_folder
from pawtally.sources.tables import read_table
from tests.support import (
    get_executed_plan,
    frame,
    write_input_tables,
    collect_rows,
    settings,
    collect_sorted_rows,
)


def test_landed_json_round_trips(spark, odd_dir, out_dir):
    pages_df = read_table(spark, odd_dir, GIF_TRENDING_PAGES)
    landed_df = read_json_lines(
        spark, land_json_lines(pages_df, out_dir), GIF_TRENDING_PAGES
    )
    assert collect_rows(landed_df.orderBy("page_id")) == collect_rows(
        pages_df.orderBy("page_id")
    )


def test_reads_table_from_json_lines_directory(spark, tmp_path):
    feed_dir = tmp_path / "listing_feed.json"
    feed_dir.mkdir()
    (feed_dir / "a.json").write_text(
        '{"id": 5, "contact": {"address": {"city": "Ely"}}, "x": 1}\n'
    )
    feed_df = read_table(spark, str(tmp_path), LISTING_FEED)
    assert collect_rows(feed_df.select("id", "contact.address.city")) == [(5, "Ely")]

    # Intentionally truncated file.
    (feed_dir / "b.json").write_text('{"id": 6, "conta')
    assert collect_rows(
        read_table(spark, str(tmp_path), LISTING_FEED).select("id")
    ) == [(5,)]


def test_malformed_record_raises_for_non_feed_table(spark, tmp_path):
    # Intentionally truncated file.
    (tmp_path / "listing_stage.json").write_text('{"id": 6, "cit')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_table(spark, str(tmp_path), LISTING_STAGE).collect()


def test_byte_order_mark_is_preserved_in_first_report_line(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(
        "\ufeff4/1/21,1,1,1,1\r\n\r\n4/2/21,2,2,2,2\r\n".encode()
    )
    (tmp_path / "2.csv").write_text("4/3/21,3,3,3,3\n")
    lines_df = read_report_folder(spark, str(tmp_path)).orderBy("file_id", "line_order")
    assert [row.line_text for row in lines_df.collect()] == [
        "\ufeff4/1/21,1,1,1,1",
        "",
        "4/2/21,2,2,2,2",
        "4/3/21,3,3,3,3",
    ]


def test_report_lines_are_written_to_one_file_per_file_id(spark, tmp_path):
    lines = [
        (7, 3, "é"),
        (-1, 1, "a\rb"),
        (7, 1, " first"),
        (7, 2, None),
        (None, 1, "stray"),
    ]
    lines_df = frame(spark, "file_id long, line_no int, line_text string", lines)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        report_files.land_report_files(lines_df, str(tmp_path / "a b"))
    assert {file.name: file.read_bytes() for file in (tmp_path / "a b").iterdir()} == {
        "7.csv": " first\n\né\n".encode(),
        "-1.csv": b"\n",
        "unnumbered.csv": b"stray\n",
    }


def test_small_reports_share_partitions_and_are_read_once(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    files = [tmp_path / f"{file_id}.csv" for file_id in range(20 * parallelism)]
    for file in files:
        file.write_text("old\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8m"}):
        lines_df = read_report_folder(spark, str(tmp_path))
        assert lines_df.rdd.getNumPartitions() <= 2 * parallelism
    for file in files:
        file.write_text("new\n")
    assert collect_rows(lines_df.groupBy("line_text").count()) == [("old", len(files))]


@pytest.mark.parametrize("small_bytes", [0, 5, 100])
def test_report_lines_do_not_depend_on_small_file_threshold(
    spark, tmp_path, monkeypatch, small_bytes
):
    monkeypatch.setattr(report_files, "SMALL_FILE_BYTES", small_bytes)
    # The invalid UTF-8 is synthetic test data.
    contents = [b"", b"\n", b"a\r\rb\xff\r\n\xc2\x85c", b"\xef\xbb\xbfd\n\n"]
    for file_id, content in enumerate(contents):
        (tmp_path / f"{file_id}.csv").write_bytes(content)
    lines_df = read_report_folder(spark, str(tmp_path)).orderBy("file_id", "line_order")
    assert collect_rows(lines_df.selectExpr("file_id", "binary(line_text)")) == [
        (file_id, line)
        for file_id, content in enumerate(contents)
        for line in content.splitlines()
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="listing_feed.parquet"):
        read_table(spark, str(tmp_path), LISTING_FEED)


def test_daily_report_overwrites_single_csv_and_preserves_other_files(
    spark, data_dir, out_dir
):
    noon = datetime(2021, 4, 1, 12)
    same_time_listings = [
        {"id": n, "topic": "cat", "species": "Cat", "date_published": noon}
        for n in (1, 2)
    ]
    after_cutoff = {
        "id": 3,
        "topic": "dog",
        "species": "Dog",
        "date_published": datetime(2021, 4, 3),
    }
    gif = {"gif_id": "g", "species": "Cat", "trending_datetime": noon}
    write_input_tables(
        data_dir, listing_store=[*same_time_listings, after_cutoff], gif_store=[gif]
    )

    jobs.daily_report(spark, data_dir, out_dir)
    unrelated_file = Path(out_dir, "notes.txt")
    unrelated_file.write_text("mine")
    jobs.daily_report(
        spark, data_dir, out_dir, Period.parse("2021-04-01", "2021-04-03")
    )

    assert Path(out_dir, "daily_report.csv").read_text().splitlines() == [
        "date,cat_adoption,dog_adoption,cat_post,dog_post",
        "2021-04-01,1,0,1,0",
        "2021-04-02,0,0,0,0",
        "2021-04-03,0,0,0,0",
    ]
    assert unrelated_file.read_text() == "mine"


def test_replace_file_is_atomic(spark, tmp_path):
    target = tmp_path / "report.csv"
    source = tmp_path / "new.csv"
    target.write_text("old")
    source.write_text("new")
    with target.open() as reader:
        folders.replace_file(spark, str(source), str(target))
        assert (reader.read(), target.read_text()) == ("old", "new")
    with pytest.raises(Py4JJavaError):
        folders.replace_file(spark, str(tmp_path / "missing.csv"), str(target))
    assert target.read_text() == "new"


def test_catalog_table_uses_bucketed_join_and_bucket_pruning(
    spark, as_if_large, odd_dir, out_dir
):
    def register_table(namespace, size_bytes):
        catalog.create_namespace(spark, namespace, f"{out_dir}/{namespace}")
        return catalog.create_table(
            spark, namespace, LISTING_STORE, out_dir, size_bytes
        )

    listings_df = read_table(spark, odd_dir, LISTING_STORE)
    first_table_name = register_table("first_session", 6 * catalog.BUCKET_BYTES)
    catalog.insert_new_keys(
        listings_df.filter("topic = 'cat'"), first_table_name, LISTING_STORE
    )
    table_name = register_table("later_session", 9 * catalog.BUCKET_BYTES)
    assert len(spark.table(table_name).inputFiles()) == 6

    new_df = catalog.filter_new_keys(listings_df, table_name, LISTING_STORE)
    plan = get_executed_plan(new_df)
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
    assert collect_sorted_rows(new_df) == collect_sorted_rows(
        listings_df.filter("topic <> 'cat'")
    )
    point_lookup_df = spark.table(table_name).filter("id = 1").groupBy("id").count()
    assert "SelectedBucketsCount: 1 out of 6" in get_executed_plan(point_lookup_df)


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    shared_dir = Path(workspace.shared_folder(spark).removeprefix("file:"))
    (file,) = workspace.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(shared_dir)


def test_scratch_scope_deletes_only_its_own_directories(spark):
    outer_dir = workspace.create_scratch_folder(spark)
    with workspace.scratch_scope():
        scoped_dir = workspace.create_scratch_folder(spark)
        assert folders.exists(spark, scoped_dir)
    assert folders.exists(spark, outer_dir) and not folders.exists(spark, scoped_dir)


def test_operator_deletes_intermediate_tables_and_keeps_result(spark):
    intermediate_dfs = []

    @workspace.keeps_only_its_result
    def materialize_and_filter(df):
        intermediate_dfs.append(workspace.materialize(df))
        return intermediate_dfs[0].filter("id > 0")

    assert collect_sorted_rows(materialize_and_filter(spark.range(2))) == [(1,)]
    assert not any(
        folders.exists(spark, file) for file in intermediate_dfs[0].inputFiles()
    )


def test_parsing_does_not_depend_on_ansi_mode(spark, odd_dir):
    ansi_rows = collect_sorted_rows(jobs.listing_rejects(spark, odd_dir))
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert collect_sorted_rows(jobs.listing_rejects(spark, odd_dir)) == ansi_rows
