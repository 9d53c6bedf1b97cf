import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pawtally.operators.merge import (
    MergeConflictError,
    changed_keys,
    preview_upsert,
    upsert,
    with_null_order_columns,
)
from tests.support import frame, collect_sorted_rows

STORED_SCHEMA = "id string, slug string, species string"
CHANGES_SCHEMA = f"{STORED_SCHEMA}, sequence int"


@pytest.fixture
def target(spark):
    return frame(
        spark,
        STORED_SCHEMA,
        [("g1", "old", "Cat"), ("g2", "keep", "Cat"), ("g4", "set", "Cat")],
    )


@pytest.fixture
def changes(spark):
    id_slug_pairs = [
        ("g1", "v1"),
        ("g1", "v2"),
        ("g3", "new"),
        ("g3", "new"),
        ("g4", None),
    ]
    return frame(
        spark,
        CHANGES_SCHEMA,
        [(*pair, "Dog", sequence) for sequence, pair in enumerate(id_slug_pairs)],
    )


def test_upsert_applies_latest_change_including_nulls(target, changes):
    assert collect_sorted_rows(upsert(target, changes, ["id"], ["sequence"])) == [
        ("g1", "v2", "Dog"),
        ("g2", "keep", "Cat"),
        ("g3", "new", "Dog"),
        ("g4", None, "Dog"),
    ]


def test_upsert_sets_keep_columns_on_insert_only(target, changes):
    assert collect_sorted_rows(
        upsert(target, changes, ["id"], ["sequence"], keep=["species"])
    ) == [
        ("g1", "v2", "Cat"),
        ("g2", "keep", "Cat"),
        ("g3", "new", "Dog"),
        ("g4", None, "Cat"),
    ]


def test_strict_upsert_rejects_conflicts_but_allows_duplicates(target, changes):
    with pytest.raises(MergeConflictError, match="id='g1'"):
        upsert(target, changes, ["id"], ["sequence"], strict=True)
    conflict_free_df = changes.filter("id <> 'g1'")
    assert (
        upsert(target, conflict_free_df, ["id"], ["sequence"], strict=True).count() == 4
    )


def test_late_arriving_change_does_not_overwrite_newer_row(target, changes):
    target_df = with_null_order_columns(target, changes, ["sequence"])
    for batch_filter in ("sequence = 1", "sequence = 0"):
        target_df = upsert(
            target_df, changes.filter(batch_filter), ["id"], ["sequence"]
        )
    assert collect_sorted_rows(target_df)[0] == ("g1", "v2", "Dog", 1)


def test_late_arriving_change_does_not_overwrite_insert_only_column(target, changes):
    target_df = with_null_order_columns(target, changes, ["sequence"])
    for batch_filter in ("sequence = 1", "sequence = 0"):
        target_df = upsert(
            target_df,
            changes.filter(batch_filter),
            ["id"],
            ["sequence"],
            keep=["species"],
        )
    assert collect_sorted_rows(target_df)[0] == ("g1", "v2", "Cat", 1)


def test_preview_upsert_reports_action_per_key(spark, target, changes):
    unchanged_df = frame(spark, CHANGES_SCHEMA, [("g1", "old", "Cat", 9)])
    assert collect_sorted_rows(
        preview_upsert(target, changes.union(unchanged_df), ["id"], ["sequence"])
    ) == [
        ("g1", "unchanged", None),
        ("g2", "untouched", None),
        ("g3", "insert", None),
        ("g4", "update", "slug,species"),
    ]


keys = st.sampled_from("abcdef")
values = st.tuples(*[st.sampled_from([None, "", "x", "y"])] * 2)


@settings(max_examples=8, deadline=None, database=None)
@given(st.dictionaries(keys, values), st.lists(st.tuples(keys, values), min_size=4))
def test_batch_upsert_matches_row_by_row_merge_and_is_idempotent(
    spark, stored, incoming
):
    expected = dict(stored)
    for key, (slug, species) in incoming:
        expected[key] = (slug, expected[key][1] if key in expected else species)

    target_df = frame(
        spark, STORED_SCHEMA, [(key, *row) for key, row in stored.items()]
    )
    batch_df = frame(
        spark, CHANGES_SCHEMA, [(key, *row, n) for n, (key, row) in enumerate(incoming)]
    )
    for _ in range(2):
        target_df = upsert(target_df, batch_df, ["id"], ["sequence"], keep=["species"])
        assert collect_sorted_rows(target_df) == collect_sorted_rows(
            (key, *row) for key, row in expected.items()
        )


def test_changed_keys_detects_swapped_null_and_ignores_type_widening(spark):
    stored_rows = [(1, "x", None), (2, "x", None), (3, None, None), (4, "x", "y")]
    merged_rows = [(1, "x", None), (2, None, "x"), (4, "y", "x"), (5, None, None)]
    before_df = frame(spark, "id int, a string, b string", stored_rows)
    after_df = frame(spark, "id long, a string, b string", merged_rows)
    changes_df = changed_keys(before_df, after_df, ["id"], after_df.columns)
    assert collect_sorted_rows(changes_df) == [(2, 0), (3, -1), (4, 0), (5, 1)]
