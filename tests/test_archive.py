"""Tests for the weekly archive: partition rewrites, failure recovery and partition pruning."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pawtally import jobs
from pawtally.periods import Period
from pawtally.plans.staging.archive import WeeklyArchive, write_report_from_archive
from pawtally.schemas import LISTING_STAGE, LISTING_STORE
from pawtally.sources import folders
from pawtally.sources.tables import read_table
from tests.samples import NOON, make_stored_listing
from tests.support import write_input_tables, collect_sorted_rows, table_files

# NOON is a Friday, so these fall in the weeks of 1, 1, 8, 15 and 22 April; the last has no week.
STORED_LISTINGS = [
    *(
        make_stored_listing(listing_id, days)
        for listing_id, days in enumerate([-1, 5, 6, 14, 21], 1)
    ),
    make_stored_listing(6, date_published=None),
]
CORRECTIONS = [
    make_stored_listing(2, 5, age="Adult"),
    make_stored_listing(3, 5),
    make_stored_listing(4, 14),
    make_stored_listing(6, 28),
    make_stored_listing(7, 0, species="Dog"),
    make_stored_listing(None),
]


@pytest.fixture
def corrected_dir(data_dir):
    staged = [row | {"stage_id": stage_id} for stage_id, row in enumerate(CORRECTIONS)]
    gif = {"gif_id": "g", "species": "Cat", "trending_datetime": NOON}
    return write_input_tables(
        data_dir,
        listing_store=STORED_LISTINGS,
        listing_stage=staged,
        gif_store=[gif],
        gif_stage=[],
    )


def test_corrections_move_rows_and_report_prunes_partitions(
    spark, corrected_dir, out_dir
):
    assert collect_sorted_rows(
        jobs.weekly_archive_update(spark, corrected_dir, out_dir)
    ) == [
        ("gif", date(2021, 4, 1), 1, 0, 0, 0, 0, 1, 1, 0),
        ("listing", None, 1, 0, 0, 1, 0, 0, 0, 0),
        ("listing", date(2021, 4, 1), 2, 1, 1, 0, 1, 4, 2, 1),
        ("listing", date(2021, 4, 8), 1, 0, 0, 1, 0, 0, 0, 0),
        ("listing", date(2021, 4, 15), 1, 0, 0, 0, 0, 1, 1, 0),
        ("listing", date(2021, 4, 22), 1, 0, 0, 0, 0, 1, 1, 0),
        ("listing", date(2021, 4, 29), 0, 0, 1, 0, 0, 1, 1, 0),
    ]
    assert (
        spark.read.parquet(f"{out_dir}/weekly_archive/listing_quarantine").count() == 1
    )

    archive = WeeklyArchive(spark, out_dir, "listing")
    input_files = archive.read_period(
        Period.parse("2021-04-21", "2021-04-29")
    ).inputFiles()
    assert {Path(file).parent.name[-5:] for file in input_files} == {"04-15", "04-22"}
    # Corrupt the out-of-range partitions so the report fails if it reads them.
    for file in Path(archive.folder).glob("week_start=2021-04-[12]*/*.parquet"):
        file.write_text("spoilt")
    daily_counts = {
        row[0][-2:]: row[1:]
        for row in collect_sorted_rows(write_report_from_archive(spark, out_dir))
    }
    nonzero_counts = {"01": (1, 0, 0, 0), "02": (0, 1, 1, 0), "07": (1, 0, 0, 0)}
    assert (
        daily_counts
        == {f"0{day}": (0, 0, 0, 0) for day in range(1, 9)} | nonzero_counts
    )


@pytest.mark.parametrize("good_moves", [1, 3, 6])
def test_interrupted_update_recovers_and_rewrites_only_changed_partitions(
    spark, corrected_dir, out_dir, monkeypatch, good_moves
):
    def open_archive():
        return WeeklyArchive(spark, out_dir, "listing")

    open_archive().start_from(read_table(spark, corrected_dir, LISTING_STORE))
    files_before = table_files(out_dir)
    staged = read_table(spark, corrected_dir, LISTING_STAGE).limit(5)
    remaining_moves = [folders.move] * good_moves
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(folders, "move", lambda *args: remaining_moves.pop()(*args))
        open_archive().apply(staged)

    # If the interrupted update passed its commit point, reapplying the staged rows is a no-op.
    assert open_archive().apply(staged).filter("inserted + moved_in > 0").isEmpty() == (
        good_moves > 1
    )
    weeks = collect_sorted_rows(
        spark.read.parquet(open_archive().folder).select("id", "week_start")
    )
    assert [week.day for _, week in weeks] == [1, 1, 1, 15, 22, 29, 1]
    assert {path.parent.name[-2:] for path in files_before & table_files(out_dir)} == {
        "15",
        "22",
    }


def test_stream_recovers_from_failure_and_ignores_stale_version(
    spark, data_dir, out_dir, monkeypatch
):
    def write_staged_rows(by_stage_id):
        rows = [
            row | {"stage_id": stage_id, "batch_id": 1}
            for stage_id, row in by_stage_id.items()
        ]
        write_input_tables(data_dir, listing_stage=rows)

    write_input_tables(
        data_dir, listing_store=STORED_LISTINGS, gif_store=[], gif_stage=[]
    )
    write_staged_rows({9: make_stored_listing(3, 5), 8: make_stored_listing(None)})
    jobs.stream_weekly_archive(spark, data_dir, out_dir)
    folder = WeeklyArchive(spark, f"{out_dir}/streams", "listing").folder
    files_before = table_files(folder)

    def apply_then_fail(archive, staged, original_apply=WeeklyArchive.apply):
        original_apply(archive, staged)
        raise OSError("stopped")

    write_staged_rows({2: make_stored_listing(3, 21), 3: make_stored_listing(6, 28)})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(WeeklyArchive, "apply", apply_then_fail)
        jobs.stream_weekly_archive(spark, data_dir, out_dir)

    assert collect_sorted_rows(
        jobs.stream_weekly_archive(spark, data_dir, out_dir)
    ) == [
        ("listing", date(2021, 4, 1), 3, 2, 0),
        *(("listing", date(2021, 4, day), 1, 1, 0) for day in (15, 22, 29)),
    ]
    assert {path.parent.name[-2:] for path in files_before & table_files(folder)} == {
        "01",
        "15",
        "22",
    }
    assert spark.read.parquet(f"{folder}_quarantine").count() == 1
