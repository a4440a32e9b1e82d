"""Tests for the store's atomic multi-table commits, crash recovery and write conflict detection."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from rowferry.jobs.maintenance import compact
from rowferry.sources.store import (
    ConcurrentCommitError,
    adopt,
    append,
    merge,
    replace,
    rewrite,
)
from rowferry.tables import LEDGER
from tests.support.builders import PEOPLE, frame, read_sorted
from tests.support.faults import stopping_at_commit


@pytest.fixture
def people(spark):
    return lambda *ids, version=1: frame(
        spark, PEOPLE, ({"id": key, "version": version} for key in ids)
    )


def test_unwritten_table_is_empty_with_expected_schema(store):
    assert store.read(PEOPLE).schema == PEOPLE.schema
    assert store.read(PEOPLE).isEmpty()


def test_merge_is_last_write_wins_and_allows_reinsert_after_delete(store, people):
    store.commit(replace(PEOPLE, people(1, 2, 3)))
    store.commit(merge(PEOPLE, people(1, 2, 4, version=5), deleted=col("id") == 2))
    assert read_sorted(store, PEOPLE, "id", "version") == [(1, 5), (3, 1), (4, 5)]
    store.commit(merge(PEOPLE, people(2, 4, version=2)))
    assert read_sorted(store, PEOPLE, "id", "version") == [
        (1, 5),
        (2, 2),
        (3, 1),
        (4, 2),
    ]


def test_merge_is_idempotent(store, people):
    for _ in range(2):
        store.commit(merge(PEOPLE, people(1, 2), deleted=col("id") == 2))
    assert read_sorted(store, PEOPLE, "id") == [1]


def test_interrupted_commit_leaves_all_tables_unchanged(spark, store, people):
    writes = (
        merge(PEOPLE, people(1)),
        append(LEDGER, frame(spark, LEDGER, [{"event_id": "e"}])),
    )
    with stopping_at_commit(store):
        store.commit(*writes)
    assert (
        read_sorted(store, PEOPLE, "id"),
        read_sorted(store, LEDGER, "event_id"),
    ) == ([], [])
    store.commit(*writes)
    assert (
        read_sorted(store, PEOPLE, "id"),
        read_sorted(store, LEDGER, "event_id"),
    ) == ([1], ["e"])


def test_snapshot_is_isolated_from_later_commits(store, people):
    snapshot = store.commit(replace(PEOPLE, people(1)))
    store.commit(replace(PEOPLE, people(2, 3)))
    assert snapshot.read(PEOPLE).count() == 1


def test_replace_preserves_concurrently_appended_rows(store, people):
    snapshot = store.commit(append(PEOPLE, people(1, 2)))
    store.commit(append(PEOPLE, people(3)))
    snapshot.commit(replace(PEOPLE, snapshot.read(PEOPLE).filter("id <> 1")))
    assert read_sorted(store, PEOPLE, "id") == [2, 3]


@pytest.mark.parametrize("has_file_context", [True, False])
def test_concurrent_updates_to_same_table_or_mark_conflict(
    store, people, monkeypatch, has_file_context
):
    if not has_file_context:
        monkeypatch.setattr(store.files, "_context", None)
    snapshot = store.commit(replace(PEOPLE, people(1)))
    snapshot.commit(merge(PEOPLE, people(1, version=2)), marks={"last": 1})
    with pytest.raises(ConcurrentCommitError):
        snapshot.commit(merge(PEOPLE, people(1, version=3)))
    with pytest.raises(ConcurrentCommitError):
        snapshot.commit(marks={"last": 1})
    assert read_sorted(store, PEOPLE, "version") == [2]


def test_compaction_consolidates_commits_without_changing_rows(spark, store, people):
    num_commits = 18
    store.commit(replace(PEOPLE, people(0, 100)))
    for number in range(num_commits):
        ledger_df = frame(spark, LEDGER, [{"event_id": f"{number:02}"}])
        store.commit(
            merge(PEOPLE, people(number, 100, version=number), col("id") == 0),
            append(LEDGER, ledger_df),
        )
    assert [len(parts) for parts in store.snapshot().parts.values()] == [
        num_commits + 1,
        num_commits,
    ]
    compact(store, [PEOPLE, LEDGER])
    assert read_sorted(store, PEOPLE, "id", "version") == [
        *((key, key) for key in range(1, num_commits)),
        (100, num_commits - 1),
    ]
    assert read_sorted(store, LEDGER, "event_id") == [
        f"{number:02}" for number in range(num_commits)
    ]
    assert all(len(parts) == 1 for parts in store.snapshot().parts.values())


def test_rewrite_preserves_concurrent_merge_but_conflicts_with_concurrent_rewrite(
    store, people
):
    snapshot = store.commit(append(PEOPLE, people(1, 2, 3)))
    store.commit(merge(PEOPLE, people(1, 2, version=5), deleted=col("id") == 2))
    snapshot.commit(rewrite(PEOPLE, snapshot.read(PEOPLE)))
    with pytest.raises(ConcurrentCommitError):
        snapshot.commit(rewrite(PEOPLE, snapshot.read(PEOPLE)))
    assert read_sorted(store, PEOPLE, "id", "version") == [(1, 5), (3, 1)]


def test_adopted_files_are_unchanged_and_compaction_makes_old_commits_obsolete(
    spark, store, people, tmp_path
):
    people(1, 2).write.parquet(str(tmp_path / "dump"))
    store.commit(adopt(PEOPLE, str(tmp_path / "dump")))
    store.commit(merge(PEOPLE, people(1), deleted=True))
    compact(store, [PEOPLE, LEDGER])
    store.commit()
    assert read_sorted(store, PEOPLE, "id") == [2]
    assert spark.read.parquet(str(tmp_path / "dump")).count() == 2
    assert [int(folder.rsplit("/")[-1]) for folder in store.obsolete_folders()] == [
        1,
        2,
    ]


def test_pre_gregorian_timestamps_round_trip(spark, store):
    min_timestamp = datetime(1, 1, 1, tzinfo=UTC)
    store.commit(
        merge(PEOPLE, frame(spark, PEOPLE, [{"id": 1, "updated_at": min_timestamp}]))
    )
    assert read_sorted(store, PEOPLE, "updated_at") == [min_timestamp]
