"""Tests that landing a feed minimizes shuffled rows and output size."""

from pathlib import Path

import pytest

from pawtally.operators import versions
from pawtally.schemas import LISTING_FEED
from pawtally.sources import landing
from pawtally.sources.tables import read_table
from tests.samples import make_listing_record
from tests.support import frame, write_input_tables, collect_sorted_rows


@pytest.mark.parametrize(("limit", "shuffled"), [(2, 5), (1, 104)])
def test_shuffles_only_duplicate_key_rows_unless_limit_is_exceeded(
    spark, monkeypatch, limit, shuffled
):
    shuffled_counts = []
    original_drop_copies = versions.drop_copies

    def drop_copies_spy(df, key):
        shuffled_counts.append(df.count())
        return original_drop_copies(df, key)

    monkeypatch.setattr(versions, "drop_copies", drop_copies_spy)
    monkeypatch.setattr(versions, "MAX_REPEATED_KEYS", limit)
    distinct_rows = [(None, "none"), *((n, str(n)) for n in range(100))]
    df = frame(
        spark,
        "id long, text string",
        [*distinct_rows, *distinct_rows[:2], distinct_rows[1]],
    )
    assert (
        collect_sorted_rows(versions.drop_sparse_duplicates(df, ["id"]))
        == distinct_rows
    )
    assert shuffled_counts == [shuffled]


def test_append_lines_compresses_output_and_limits_lines_per_file(
    spark, data_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(landing, "LINES_PER_FILE", 200)
    write_input_tables(
        data_dir, listing_feed=[make_listing_record(n) for n in range(500)]
    )
    feed_df = read_table(spark, data_dir, LISTING_FEED)
    lines_df = feed_df.select(landing.json_line())
    landing_dir = Path(out_dir, "listing_feed.json")
    landing.append_lines(lines_df, str(landing_dir))

    file_sizes = [file.stat().st_size for file in landing_dir.glob("part-*")]
    assert len(file_sizes) == 3 and 3 * sum(file_sizes) < sum(
        len(line) for (line,) in lines_df.collect()
    )
    assert collect_sorted_rows(
        read_table(spark, out_dir, LISTING_FEED)
    ) == collect_sorted_rows(feed_df)
