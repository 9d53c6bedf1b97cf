from datetime import datetime
from pathlib import Path

import pytest

from pawtally import jobs
from pawtally.cli import main
from pawtally.operators.merge import MergeConflictError
from pawtally.sources.tables import read_table
from pawtally.sources.versioned import AppendOnlyTable
from tests.samples import make_listing_record, search_page
from tests.support import write_input_tables, collect_sorted_rows


def test_full_refresh_accepts_paths_and_date_range(odd_dir, out_dir, capsys, caplog):
    dates = ["--start", "2021/04/07", "--end", "4/9/21"]
    main(["full_refresh", "--input", odd_dir, "--output", out_dir, *dates])
    report = Path(out_dir, "daily_report.csv")
    days = [line.split(",")[0] for line in report.read_text().splitlines()]
    assert days == ["date", "2021-04-07", "2021-04-08", "2021-04-09"]
    assert "2021-04-09" in capsys.readouterr().out
    assert "final_added" in caplog.text


def test_job_without_sink_is_saved_under_job_name(spark, odd_dir, out_dir):
    main(["gif_daily_volume", "--input", odd_dir, "--output", out_dir])
    saved_df = spark.read.parquet(f"{out_dir}/gif_daily_volume")
    assert collect_sorted_rows(saved_df) == collect_sorted_rows(
        jobs.gif_daily_volume(spark, odd_dir)
    )


@pytest.mark.parametrize(
    "dates",
    [
        ["--start", "soon", "--end", "2021-04-08"],
        ["--start", "2021-04-08", "--end", "2021-04-01"],
        ["--start", "2021-04-01"],
    ],
)
def test_invalid_dates_are_rejected_before_writing_output(odd_dir, out_dir, dates):
    with pytest.raises(SystemExit, match="2"):
        main(["full_refresh", "--input", odd_dir, "--output", out_dir, *dates])
    assert not Path(out_dir).exists()


def test_stream_accepts_files_per_batch(spark, data_dir, out_dir):
    for page_id in (1, 2):
        page = {"page_id": page_id, "topic": "cat", "fetched_at": datetime(2021, 4, 1)}
        write_input_tables(data_dir, gif_search_pages=[page])
    trigger_args = ["--files-per-batch", "1"]
    main(
        ["stream_fetch_health", "--input", data_dir, "--output", out_dir, *trigger_args]
    )
    assert (
        AppendOnlyTable(spark, f"{out_dir}/fetch_health/pages", ["page_id"]).last_load()
        == 2
    )
    periods = spark.read.parquet(f"{out_dir}/fetch_health/periods")
    assert collect_sorted_rows(periods.select("page_count")) == [(2,)] * 4


def test_full_refresh_accepts_ingest_options(data_dir, out_dir):
    birds = [
        make_listing_record(n, topic="bird", species="Bird", lat=40.0 + n)
        for n in range(2)
    ]
    birds[1]["published_at"] = "2021-04-02T13:00:00"
    page = search_page(1, "ab", topic="funny", rating="pg", lang="es")
    write_input_tables(data_dir, listing_feed=birds, gif_search_pages=[page])
    options = """--gif-topics funny --rating pg --lang es --listing-topics bird
        --published 2021-04-01 2021-04-08 --near 40 -75 50"""
    main(["full_refresh", "--input", data_dir, "--output", out_dir, *options.split()])
    lines = Path(out_dir, "daily_report.csv").read_text().splitlines()
    assert (lines[0], lines[2]) == ("date,bird_adoption,funny_post", "2021-04-02,1,2")


def test_strict_merge_raises_on_conflict(odd_dir):
    with pytest.raises(MergeConflictError):
        main(["listing_stage_merge", "--input", odd_dir, "--strict"])


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert set(jobs.__all__) <= set(capsys.readouterr().out.split())
