"""Tests for per-operation apply rules and the equivalence of batch and sequential application."""

from __future__ import annotations

import dataclasses
import random
from datetime import date
from types import SimpleNamespace

import pytest

from rowferry.operators.apply import apply_changes, compute_net_changes
from rowferry.operators.conflicts import resolve_conflicts
from rowferry.operators.mixed import MixedRows
from rowferry.plans.shop import USERS
from rowferry.session import checkpoint
from rowferry.settings import CONFLICT_POLICIES, LAST_WRITE_WINS, SKIP
from rowferry.tables import METADATA_COLUMNS, TableSpec
from tests.support import model
from tests.support.builders import PEOPLE, PETS, make_changes, event, frame, messages
from tests.support.compare import assert_same_rows, records, to_tuples

# Operation, stored version, incoming version, and the outcome under each of CONFLICT_POLICIES.
RULES = [
    ("INSERT", None, 1, ("inserted", "inserted", "inserted")),
    ("INSERT", 5, 6, ("updated", "conflict_skipped", "conflict")),
    ("INSERT", 5, 5, ("conflict_skipped", "conflict_skipped", "conflict")),
    ("UPDATE", None, 2, ("inserted", "inserted", "inserted")),
    ("UPDATE", 5, 10, ("updated", "updated", "updated")),
    ("UPDATE", 5, 5, ("conflict_skipped", "conflict_skipped", "conflict")),
    ("UPDATE", 6, 5, ("conflict_skipped", "conflict_skipped", "conflict")),
    ("DELETE", 9, 1, ("deleted", "deleted", "deleted")),
    ("DELETE", None, 1, ("delete_noop", "delete_noop", "delete_noop")),
]


def apply_and_collect(spark, stored_rows, *payloads):
    result_df = apply_changes(
        frame(spark, PEOPLE, stored_rows), make_changes(spark, payloads), PEOPLE
    )
    return sorted(to_tuples(result_df.select("id", "version", "name", "email")))


@pytest.mark.parametrize("policy", CONFLICT_POLICIES)
def test_event_outcomes_follow_conflict_policy(spark, policy):
    base_df = frame(
        spark,
        PEOPLE,
        ({"id": key, "version": rule[1]} for key, rule in enumerate(RULES) if rule[1]),
    )
    changes_df = make_changes(
        spark, (event(rule[0], key, rule[2]) for key, rule in enumerate(RULES))
    )
    expected = [
        (str(key), rule[1], rule[3][CONFLICT_POLICIES.index(policy)])
        for key, rule in enumerate(RULES)
    ]
    resolved_df = resolve_conflicts(changes_df, MixedRows.of({PEOPLE: base_df}), policy)
    assert_same_rows(
        resolved_df.select("row_key", "stored_version", "outcome"), expected
    )


def test_stale_update_after_delete_reinserts_row_without_previous_values(spark):
    stored = [{"id": 1, "version": 9, "name": "old", "email": "old@example.org"}]
    assert apply_and_collect(
        spark, stored, event("DELETE", 1, 9), event("UPDATE", 1, 2, name="back")
    ) == [(1, 2, "back", None)]


def test_late_insert_does_not_overwrite_newer_update(spark):
    assert apply_and_collect(
        spark, [], event("UPDATE", 1, 2, name="b"), event("INSERT", 1, 1, name="a")
    ) == [(1, 2, "b", None)]


def test_missing_field_preserves_column_and_explicit_null_clears_it(spark):
    stored = [{"id": 1, "version": 1, "name": "kept", "email": "a@example.org"}]
    assert apply_and_collect(spark, stored, event("UPDATE", 1, 2, email=None)) == [
        (1, 2, "kept", None)
    ]


def test_skipped_event_does_not_update_columns(spark):
    payloads = (
        event("UPDATE", 1, 5),
        event("UPDATE", 1, 4, name="stale"),
        event("UPDATE", 1, 6),
    )
    assert apply_and_collect(
        spark, [{"id": 1, "version": 1, "name": "kept"}], *payloads
    ) == [(1, 6, "kept", None)]


def test_stored_null_version_compares_as_one_and_stays_null(spark):
    rows = apply_and_collect(
        spark,
        [{"id": 1}, {"id": 2}],
        event("UPDATE", 1, 1, name="x"),
        event("UPDATE", 2, 2, name="x"),
    )
    assert rows == [(1, None, None, None), (2, 2, "x", None)]


def test_net_changes_exclude_rows_with_unchanged_final_state(spark):
    base = MixedRows.of(
        {PEOPLE: frame(spark, PEOPLE, [{"id": 1, "version": 3, "name": "same"}])}
    )
    payloads = (
        event("DELETE", 1),
        event("INSERT", 1, 3, name="same"),
        event("INSERT", 2),
        event("DELETE", 2),
    )
    assert compute_net_changes(
        base, resolve_conflicts(make_changes(spark, payloads), base)
    ).frame.isEmpty()


def test_multi_table_feed_uses_per_table_ordering(spark):
    time_ordered_spec = dataclasses.replace(PETS, order_by=("updated_at",))
    early = "2024-01-01T12:00:00+05:00"
    late = "2024-01-01T08:00:00Z"
    payloads = [
        event("UPDATE", 1, version, table=table, updated_at=timestamp)
        for table in ("people", "pets")
        for version, timestamp in ((5, early), (4, late))
    ]
    replicas = MixedRows.of(
        {spec: frame(spark, spec, []) for spec in (PEOPLE, time_ordered_spec)}
    )
    resolved_df = resolve_conflicts(
        make_changes(spark, payloads, PEOPLE, time_ordered_spec), replicas
    ).filter("version = 4")
    assert_same_rows(
        resolved_df.select("table_name", "outcome"),
        [("people", "conflict_skipped"), ("pets", "updated")],
    )


def test_order_by_accepts_any_table_column_and_ranks_missing_values_lowest(spark):
    spec = dataclasses.replace(PEOPLE, order_by=("name", "version"))
    payloads = [
        event("UPDATE", 1, 2, name="b"),
        event("UPDATE", 1, 9, name="a"),
        event("UPDATE", 1, 9),
    ]
    payloads += [event("UPDATE", 1, 3, name="b", email="won")]
    result_df = apply_changes(
        frame(spark, spec, [{"id": 1, "name": "a", "version": 5}]),
        make_changes(spark, payloads),
        spec,
    )
    assert to_tuples(result_df.select("name", "version", "email")) == [("b", 3, "won")]
    with pytest.raises(ValueError):
        dataclasses.replace(PEOPLE, order_by=("height",))


def test_supports_string_keys_and_boolean_date_and_map_columns(spark):
    columns = {
        "realm": "string",
        "code": "string",
        "active": "boolean",
        "place": "date",
        "step": "map<string,double>",
    }
    spec = TableSpec(
        "settings", {**columns, **METADATA_COLUMNS}, keys=("realm", "code")
    )
    first_key = {"realm": "a:b", "code": "c +%"}
    second_key = {"realm": "a", "code": "b:c +%"}
    payloads = (
        event(
            "INSERT",
            first_key,
            table="settings",
            active=True,
            place="2024-02-29",
            step={"x": 1.5},
        ),
        event("INSERT", second_key, table="settings", active=False),
        event("UPDATE", second_key, 2, table="settings", active="yes"),
        event("UPDATE", second_key, 3, table="settings", place="2023-02-29"),
    )
    base = MixedRows.of({spec: frame(spark, spec, [])})
    net_changes_df = compute_net_changes(
        base, resolve_conflicts(make_changes(spark, payloads, spec), base)
    ).table(spec)
    expected = [
        ("a:b", "c +%", True, date(2024, 2, 29), [("x", 1.5)]),
        ("a", "b:c +%", False, None, None),
    ]
    assert_same_rows(net_changes_df.select("new.*").select(*columns), expected)


@pytest.mark.parametrize(
    ("policy", "wins"),
    [(LAST_WRITE_WINS, model.higher_version), (SKIP, model.higher_update)],
)
def test_large_batch_with_hot_key_matches_sequential_apply(spark, policy, wins):
    rng = random.Random(7)
    payloads = [
        event(
            rng.choices(("INSERT", "UPDATE", "DELETE"), (200, 800, 1))[0],
            rng.choice((1, rng.randrange(500), rng.randrange(500))),
            offset // 20 + rng.randrange(-30, 30),
            table="users",
            **{
                name: f"{name} {offset}"
                for name in ("name", "email")
                if rng.random() < 0.05
            },
        )
        for offset in range(45_000)
    ]
    tables = {"users": {}}
    events = model.decode_all(
        SimpleNamespace(**row) for row in records(messages(spark, payloads))
    )
    results = [model.apply_event(tables, change, wins) for change in events]

    changes_df = checkpoint(make_changes(spark, payloads, USERS))
    base_df = frame(spark, USERS, [])
    outcomes_df = resolve_conflicts(
        changes_df, MixedRows.of({USERS: base_df}), policy
    ).select("event_id", "outcome", "stored_version")
    assert_same_rows(
        outcomes_df,
        (
            (result.event.id, result.outcome, result.stored_version)
            for result in results
        ),
    )
    assert_same_rows(
        apply_changes(base_df, changes_df, USERS, policy),
        (tuple(row.values()) for row in tables["users"].values()),
    )
