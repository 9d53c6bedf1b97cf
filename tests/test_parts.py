"""Tests that parts derived from a table's files refresh incrementally and cover each row exactly once."""

from pathlib import Path

import pytest

from pawtally.schemas import GIF_CATALOG
from pawtally.sources.parts import DerivedParts
from tests.support import write_input_tables, collect_rows


def list_entries(rows, folder):
    Path(folder).mkdir(parents=True)
    Path(folder, "ids").write_text(" ".join(str(row[0]) for row in collect_rows(rows)))


@pytest.fixture
def refresh(spark, data_dir, out_dir):
    """Provide a function that refreshes the derived parts and returns each part's entry IDs."""

    def refresh_parts(build=list_entries):
        parts = DerivedParts(spark, out_dir)
        parts.refresh(data_dir, GIF_CATALOG, build)
        part_contents = (
            Path(part.removeprefix("file:"), "ids").read_text()
            for part in parts.paths()
        )
        return sorted(sorted(map(int, ids.split())) for ids in part_contents)

    return refresh_parts


def test_equal_sized_batches_are_compacted_into_fewer_parts(refresh, data_dir, out_dir):
    Path(data_dir, "gif_catalog.parquet").mkdir(parents=True)
    assert refresh() == refresh() == [[]]
    for entry_id in range(7):
        write_input_tables(data_dir, gif_catalog=[{"entry_id": entry_id}])
        parts = refresh()
    assert parts == [[0, 1, 2, 3], [4, 5], [6]]
    assert refresh(build=pytest.fail) == parts


def test_refresh_rebuilds_only_part_with_changed_file_even_after_failure(
    refresh, data_dir
):
    catalog_dir = Path(data_dir, "gif_catalog.json")
    catalog_dir.mkdir(parents=True)
    (catalog_dir / "large").write_text(
        "\n".join(f'{{"entry_id": {entry_id}}}' for entry_id in range(5))
    )
    refresh()
    (catalog_dir / "small").write_text('{"entry_id": 5}')
    assert refresh() == [[0, 1, 2, 3, 4], [5]]

    def build_then_fail(df, staging_dir):
        list_entries(df, staging_dir)
        raise InterruptedError(df.count())

    (catalog_dir / "small").write_text('{"entry_id": 66}')
    with pytest.raises(InterruptedError, match="^1$"):
        refresh(build=build_then_fail)
    assert refresh() == [[0, 1, 2, 3, 4], [66]]
