"""In-memory reference implementations that compute expected query results. Each is named after the query it checks."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count, pairwise, zip_longest
from types import SimpleNamespace
from unittest import mock

from tests.support import model
from tests.support.model import (
    MONEY_COLUMNS,
    Event,
    Row,
    Site,
    Tables,
    apply_event,
    consume,
    first_deliveries,
)

A, B = "contour_a", "contour_b"
AS_OF = datetime(2024, 1, 31, tzinfo=UTC)
BACKED_UP_AT = datetime(2024, 1, 23, tzinfo=UTC)
TRIGGER_TABLES = ("users", "orders", "order_items")

Rows = Iterator[tuple]


def group_by(
    items: Iterable, key: Callable[[object], Hashable]
) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def _least(values: Iterable) -> object:
    return min((value for value in values if value is not None), default=None)


def _greatest(values: Iterable) -> object:
    return max((value for value in values if value is not None), default=None)


def _nulls_first(value: object) -> tuple:
    return () if value is None else (value,)


def seconds(start: datetime | None, end: datetime | None) -> float | None:
    return (end - start).total_seconds() if start and end else None


def truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.astimezone(UTC).replace(minute=0, second=0, microsecond=0)


def _get_fields(row: Row | None, *names: str) -> list:
    return [(row or {}).get(name) for name in names]


def _get_string(image: dict | None, name: str) -> str | None:
    value = (image or {}).get(name)
    return value if isinstance(value, str) else None


def _tables_after_apply(
    site: Site,
    table: str | None = None,
    wins: Callable[[Event, Row], bool] = model.higher_version,
) -> Tables:
    tables = site.tables()
    for event in site.fresh(table):
        apply_event(tables, event, wins)
    return tables


def _to_tuples(rows: dict[str, Row]) -> Rows:
    return (tuple(row.values()) for row in rows.values())


def _summarize_replicas(tables: Tables) -> Rows:
    for table, rows in tables.items():
        for key, row in rows.items():
            yield table, key, *_get_fields(
                row, "version", "updated_at", "updated_by", MONEY_COLUMNS[table]
            )


def _order_details(row: Row) -> list:
    tags = (
        None
        if row.get("tags") is None
        else "|".join(tag for tag in row["tags"] if tag is not None)
    )
    shipping = _get_fields(row.get("shipping"), "city", "postcode")
    return [
        *_get_fields(row, "user_id", "status", "total"),
        tags,
        *shipping,
        row.get("note"),
    ]


def _diff_rows(
    old: dict[str, Row], new: dict[str, Row]
) -> Iterator[tuple[str, Row | None, Row | None]]:
    return (
        (key, old.get(key), new.get(key))
        for key in old | new
        if old.get(key) != new.get(key)
    )


def decode_events(site: Site) -> Rows:
    for e in site.events:
        malformed = e.fault == "malformed"
        image_flags = (
            (None, None) if malformed else (e.before is not None, e.after is not None)
        )
        fields = (
            e.id,
            e.time,
            e.contour,
            e.database,
            e.table,
            e.operation,
            e.key,
            e.version,
        )
        yield *e.position, malformed, *fields, *image_flags


def validate_events(site: Site) -> Rows:
    invalid = (e for e in site.events if e.fault not in (None, "malformed"))
    return ((*e.position, e.id, e.table, e.operation, e.fault) for e in invalid)


def dedup_processed(site: Site) -> Rows:
    delivery_counts = Counter(event.id for event in site.foreign)
    return (
        (
            e.id,
            *e.position,
            e.table,
            e.operation,
            e.key,
            e.version,
            delivery_counts[e.id],
        )
        for e in site.fresh()
    )


def dispatch_tables(site: Site) -> Rows:
    for e in (event for event in site.valid if event.table == "orders"):
        row, present_columns = (
            ({}, None)
            if e.operation == "DELETE"
            else (e.values, ",".join(sorted(e.after)))
        )
        yield *e.position, e.operation, int(e.key), e.version, *_order_details(
            row
        ), row.get("updated_at"), present_columns


def ledger_append(site: Site) -> Rows:
    yield from ((*vars(entry).values(), False) for entry in site.ledger.values())
    yield from ((event.id, event.table, AS_OF, True) for event in site.fresh())


def consumer_service(site: Site) -> Rows:
    return _summarize_replicas(_tables_after_apply(site))


def _counts_by_partition(site: Site, events: Iterable[Event]) -> dict[tuple, tuple]:
    counts = {}
    for partition, results in group_by(
        consume(site.tables(), events, site.ledger), lambda r: r[0].position[:2]
    ).items():
        skipped = sum(result.outcome == "own" for result in results)
        failed = sum(result.outcome in ("malformed", "invalid") for result in results)
        next_offset = results[-1].event.position[2] + 1
        counts[partition] = (
            len(results) - skipped - failed,
            skipped,
            failed,
            failed / len(results),
            next_offset,
        )
    return counts


def consumer_metrics(site: Site) -> Rows:
    return (
        (*partition, *counts)
        for partition, counts in _counts_by_partition(site, site.events).items()
    )


def consumer_resume(site: Site) -> Rows:
    counts = _counts_by_partition(
        site, (event for event in site.events if site.is_unread(event, A))
    )
    for partition in {event.position[:2] for event in site.events}:
        yield *partition, *(
            counts.get(partition) or (0, 0, 0, None, site.offsets[A, *partition])
        )


def initial_sync(site: Site) -> Rows:
    tables = {name: {} for name in model.COLUMNS}
    last_event_ids = {
        result.event.row: result.event.id
        for result in consume(tables, site.events, (), "contour_c")
        if result.row
    }
    return ((*row, last_event_ids[row[:2]]) for row in _summarize_replicas(tables))


def dead_letter_routing(site: Site) -> Rows:
    reasons = {
        "malformed": "malformed",
        "invalid": "invalid",
        "conflict_skipped": "conflict",
    }
    for event, outcome, *_ in consume(
        site.tables(), site.events, site.ledger, wins=model.higher_update
    ):
        if outcome in reasons:
            yield *event.position, reasons[outcome], event.id, event.raw


def _latest_attempts(site: Site) -> dict:
    by_position = group_by(
        site.rows("dead_letters"), lambda d: (d.topic, d.partition_no, d.msg_offset)
    )
    return {
        position: max(rows, key=lambda d: (d.attempt, d.failed_at))
        for position, rows in by_position.items()
    }


def _next_retry_at(attempt: int, failed_at: datetime) -> datetime | None:
    return (
        failed_at + timedelta(seconds=2 ** (max(attempt, 1) - 1))
        if attempt < 5
        else None
    )


def retry_schedule(site: Site) -> Rows:
    for position, d in _latest_attempts(site).items():
        due_at = _next_retry_at(d.attempt, d.failed_at)
        status = "exhausted" if not due_at else "due" if due_at <= AS_OF else "waiting"
        if d.event_id in site.ledger:
            status, due_at = "resolved", None
        yield *position, d.event_id, d.reason, d.attempt, d.failed_at, status, due_at


def dead_letter_redrive(site: Site) -> Rows:
    dead_letters = _latest_attempts(site)
    due = [
        d
        for d in dead_letters.values()
        if d.attempt < 5 and _next_retry_at(d.attempt, d.failed_at) <= AS_OF
    ]
    for event, outcome, *_ in consume(
        site.tables(), model.decode_all(due), site.ledger
    ):
        yield *event.position, dead_letters[event.position].attempt + 1, outcome


def apply_last_write_wins(site: Site) -> Rows:
    return _to_tuples(_tables_after_apply(site, "users")["users"])


def apply_policy_skip(site: Site) -> Rows:
    return _to_tuples(_tables_after_apply(site, "users", model.higher_update)["users"])


def apply_policy_error(site: Site) -> Rows:
    tables = site.tables()
    for event in site.fresh("users"):
        result = apply_event(tables, event, model.higher_update)
        if result.outcome == "conflict_skipped":
            kind = "row_exists" if event.operation == "INSERT" else "stale_version"
            yield event.id, int(event.key), kind, result.stored_version, event.version


def apply_partial_updates(site: Site) -> Rows:
    for row in _tables_after_apply(site, "orders")["orders"].values():
        yield row["id"], *_order_details(row), *_get_fields(
            row, "version", "updated_at", "updated_by"
        )


def apply_composite_key(site: Site) -> Rows:
    return _to_tuples(_tables_after_apply(site, "order_items")["order_items"])


def apply_by_timestamp(site: Site) -> Rows:
    def is_newer(event: Event, row: Row) -> bool:
        return _nulls_first(event.values.get("updated_at")) > _nulls_first(
            row["updated_at"]
        )

    return _to_tuples(_tables_after_apply(site, "order_items", is_newer)["order_items"])


def apply_custom_order(site: Site) -> Rows:
    tables = site.tables()
    site_by_key = {key: row["updated_by"] for key, row in tables["users"].items()}

    def takes_precedence(event: Event, row: Row) -> bool:
        stored_sort_key = (
            model.stored_version(row),
            _nulls_first(site_by_key[event.key]),
        )
        return (event.version, _nulls_first(event.contour)) > stored_sort_key

    for event in site.fresh("users"):
        if apply_event(tables, event, takes_precedence).row:
            site_by_key[event.key] = event.contour
    return ((*row.values(), site_by_key[key]) for key, row in tables["users"].items())


def apply_audit(site: Site) -> Rows:
    for event, outcome, stored_version, _ in consume(
        site.tables(), site.events, site.ledger
    ):
        filtered_out = outcome in ("malformed", "own", "duplicate", "invalid")
        yield *event.position, outcome, *(
            [None] * 4 if filtered_out else [*event.row, stored_version, event.version]
        )


def replica_merge(site: Site) -> Rows:
    before = site.tables()
    for table, rows in _tables_after_apply(site).items():
        for key, old, new in _diff_rows(before[table], rows):
            change_type = "update" if old and new else "delete" if old else "insert"
            yield table, key, change_type, *_get_fields(old, "version"), *_get_fields(
                new, "version", MONEY_COLUMNS[table]
            )


def replay_recovery(site: Site) -> Rows:
    tables = site.backup()
    end = datetime(2024, 1, 30, tzinfo=UTC)
    for event in first_deliveries(
        e for e in site.valid if e.table == "users" and BACKED_UP_AT <= e.arrival < end
    ):
        apply_event(tables, event)
    return _to_tuples(tables["users"])


def foreign_key_orphans(site: Site) -> Rows:
    return (
        (*child, column, parent[0], int(parent[1]))
        for child, column, parent in model.orphaned_references(
            _tables_after_apply(site)
        )
    )


def _parents_by_row(tables: Tables) -> dict[tuple, set]:
    parents = {(table, key): set() for table, rows in tables.items() for key in rows}
    for child, _, parent in model.foreign_key_references(tables):
        parents[child] |= {parent} - {child}
    return parents


def dependency_load_order(site: Site) -> Rows:
    pending = _parents_by_row(site.tables())
    loaded = set()
    for level in count(1):
        ready = [row for row, parents in pending.items() if parents <= loaded]
        if not ready:
            break
        for row in ready:
            del pending[row]
            yield *row, level
        loaded.update(ready)
    yield from ((*row, None) for row in pending)


def orphan_cascade(site: Site) -> Rows:
    remaining = _parents_by_row(site.tables())
    for depth in count(1):
        orphans = [
            row
            for row, parents in remaining.items()
            if any(parent not in remaining for parent in parents)
        ]
        if not orphans:
            return
        for row in orphans:
            del remaining[row]
            yield *row, depth


def enroll_tables(site: Site) -> Rows:
    tables = site.tables() | {
        "customer": {str(row["c_custkey"]): row for row in site.records("customer")}
    }
    for table, rows in tables.items():
        for key, row in rows.items():
            version, updated_at, updated_by = _get_fields(
                row, "version", "updated_at", "updated_by"
            )
            yield table, key, (
                1 if version is None else version
            ), updated_at or AS_OF, updated_by, None in (version, updated_at)


def stamp_versions(site: Site) -> Rows:
    tables = site.tables("users")
    model.apply_writes(tables, site.rows("row_writes"))
    return _to_tuples(tables["users"])


def capture_changes(site: Site) -> Rows:
    """Yield the captured changes, with before and after images in place of ``record_data``."""
    last_id = max((row.id for row in site.outbox), default=0)
    for row_number, (w, key, old, new) in enumerate(
        model.apply_writes(site.tables(*TRIGGER_TABLES), site.rows("row_writes")),
        start=1,
    ):
        output_columns = ("version", MONEY_COLUMNS[w.table_name])
        values = (
            value
            for name in output_columns
            for row in (old, new)
            for value in _get_fields(row, name)
        )
        yield w.seq, last_id + row_number, w.table_name, w.operation, key, w.written_at, *values, old, new


def stream_capture(site: Site) -> Rows:
    output_columns = ("version", "name", "balance")
    for write, key, old, new in model.apply_writes(
        site.tables("users"), site.rows("row_writes")
    ):
        yield write.seq, int(key), write.operation, *_get_fields(
            old, *output_columns
        ), *_get_fields(new, *output_columns)


def capture_snapshot_diff(site: Site) -> Rows:
    for key, old, new in _diff_rows(site.backup()["users"], site.tables()["users"]):
        operation = "UPDATE" if old and new else "DELETE" if old else "INSERT"
        changed_columns = (
            ",".join(sorted(name for name in old if old[name] != new[name]))
            if old and new
            else None
        )
        values = (
            value
            for name in ("version", "balance")
            for row in (old, new)
            for value in _get_fields(row, name)
        )
        yield int(key), operation, *values, changed_columns


def replicate_end_to_end(site: Site) -> Rows:
    source = site.tables(*TRIGGER_TABLES)
    replica = site.tables(*TRIGGER_TABLES)
    for write, key, _, new in model.apply_writes(source, site.rows("row_writes")):
        rows = replica[write.table_name]
        if new is None:
            rows.pop(key, None)
        elif key not in rows or new["version"] > model.stored_version(rows[key]):
            rows[key] = new
    for table in TRIGGER_TABLES:
        output_columns = ("version", MONEY_COLUMNS[table])
        for key in source[table] | replica[table]:
            source_row = source[table].get(key)
            replica_row = replica[table].get(key)
            yield table, key, *_get_fields(source_row, *output_columns), *_get_fields(
                replica_row, *output_columns
            ), source_row == replica_row


def hybrid_change_feed(site: Site) -> Rows:
    for r in (row for row in site.pending if row.table_name in TRIGGER_TABLES):
        yield "trigger", r.id, f"{r.table_name}_changes", r.table_name, r.operation, r.key, r.version, r.created_at
    watermarks = {
        state.table_name: state.last_sync_timestamp for state in site.rows("sync_state")
    }
    for p in site.rows("app_products"):
        if p.updated_at and p.updated_at > watermarks.get(
            "products", datetime(1970, 1, 1, tzinfo=UTC)
        ):
            change = (
                "products",
                "DELETE" if p.deleted_at else "UPDATE",
                str(p.id),
                p.version,
                p.updated_at,
            )
            yield "periodic", p.id, "products_changes_periodic", *change


def stream_dedup(site: Site) -> Rows:
    return (
        (e.id, *e.position, e.table, e.operation, e.arrival)
        for e in first_deliveries(site.events)
        if e.id
    )


def stream_row_state(site: Site) -> Rows:
    tables = site.tables()
    for event, outcome, _, row in (
        apply_event(tables, event) for event in site.fresh("users")
    ):
        if outcome in ("inserted", "updated", "deleted"):
            yield event.id, int(event.key), outcome, *_get_fields(
                row, "name", "email", "balance", "version", "updated_at"
            )


def _is_invalid_peer_event(event: Event) -> bool:
    return bool(event.fault) and event.contour != A


def stream_health_windows(site: Site) -> Rows:
    for key, events in group_by(
        site.events, lambda e: (e.position[0], truncate_to_hour(e.arrival))
    ).items():
        failed = sum(map(_is_invalid_peer_event, events))
        error_rate = failed / len(events)
        max_delay = _greatest(seconds(e.time, e.arrival) for e in events if not e.fault)
        severity = (
            "critical"
            if (max_delay or 0) > 30
            else "warning" if (max_delay or 0) > 10 or error_rate > 0.01 else "ok"
        )
        yield *key, len(events), failed, error_rate, max_delay, severity


def _versioned_updates(events: Iterable[Event]) -> dict[tuple, list[Event]]:
    return group_by(
        (e for e in events if e.operation == "UPDATE" and e.version > 0),
        lambda e: (*e.row, e.version),
    )


def stream_conflict_watch(site: Site) -> Rows:
    for key, events in _versioned_updates(site.valid).items():
        pairs = (
            (a, b) for a in events for b in events if (a.contour, b.contour) == (A, B)
        )
        yield from {
            (*key, a.id, b.id)
            for a, b in pairs
            if abs(seconds(a.arrival, b.arrival)) <= 30
        }


def latest_events(site: Site) -> Rows:
    for rank, row in enumerate(site.outbox[::-1][:10], start=1):
        yield row.id, rank, row.table_name, row.operation, row.key, row.created_at, row.published


def update_diffs(site: Site) -> Rows:
    for row in [
        row
        for row in site.outbox
        if (row.table_name, row.operation) == ("users", "UPDATE")
    ][-10:]:
        yield row.id, row.key, _get_string(row.old, "name"), _get_string(
            row.new, "name"
        ), row.version, row.created_at


def deleted_rows(site: Site) -> Rows:
    for table, r in {
        row.table_name: row for row in site.outbox if row.operation == "DELETE"
    }.items():
        yield table, r.id, r.key, _get_string(r.old, "name"), _get_string(
            r.old, "updated_by"
        ), r.version, r.created_at


def replication_lag(site: Site) -> Rows:
    for table, events in group_by(site.fresh(), lambda event: event.table).items():
        lags = [seconds(event.time, AS_OF) for event in events]
        yield table, len(events), _least(lags), _greatest(lags)


def health_alerts(site: Site) -> Rows:
    lag = seconds(
        _least(event.time for event in site.foreign if site.is_unread(event, A)), AS_OF
    )
    yield "replication_lag", lag, (
        "critical" if (lag or 0) > 30 else "warning" if (lag or 0) > 10 else "ok"
    )
    for metric, observed, threshold in (
        ("consumer_lag", sum(site.is_unread(event, A) for event in site.events), 1_000),
        (
            "error_rate",
            (
                sum(map(_is_invalid_peer_event, site.events)) / len(site.events)
                if site.events
                else None
            ),
            0.01,
        ),
        ("backlog", len(site.pending), 10_000),
    ):
        yield metric, observed, "warning" if (observed or 0) > threshold else "ok"


def _group_by_row_key(rows: Iterable) -> dict[tuple, list]:
    return group_by(
        (row for row in rows if row.key), lambda row: (row.table_name, row.key)
    )


def record_event_count(site: Site) -> Rows:
    for row_key, rows in _group_by_row_key(site.outbox).items():
        operations = Counter(row.operation for row in rows)
        yield *row_key, len(rows), operations["INSERT"], operations[
            "UPDATE"
        ], operations["DELETE"], rows[-1].id


def json_value(value: object) -> object:
    """Normalize a value for comparison under JSON semantics, since Python treats ``True`` as equal to 1."""
    if isinstance(value, dict):
        return "object", *((name, json_value(value[name])) for name in sorted(value))
    if isinstance(value, list):
        return "array", *map(json_value, value)
    return ("boolean", value) if isinstance(value, bool) else value


def column_diffs(site: Site) -> Rows:
    """Yield column-level changes, with normalized values in place of their JSON strings."""
    for row in (
        row for row in site.outbox if row.old is not None and row.new is not None
    ):
        for name in (row.old | row.new).keys() - {"version", "updated_at"}:
            old = json_value(row.old.get(name))
            new = json_value(row.new.get(name))
            if old != new:
                kind = (
                    "filled" if old is None else "cleared" if new is None else "changed"
                )
                yield row.id, name, row.table_name, row.key, kind, old, new


def row_history(site: Site) -> Rows:
    for (table, key), rows in _group_by_row_key(
        row for row in site.outbox if row.table_name in model.COLUMNS
    ).items():
        for row, next_row in zip_longest(rows, rows[1:]):
            if row.operation != "DELETE":
                is_valid = not model.fault(table, row.operation, key, row.new)
                amount = (
                    model.cast_image(table, row.new).get(MONEY_COLUMNS[table])
                    if is_valid
                    else None
                )
                end_fields = (
                    (next_row.created_at, next_row.operation)
                    if next_row
                    else (None, None)
                )
                yield row.id, table, key, row.version, amount, row.created_at, *end_fields, next_row is None


def publish_delivery_audit(site: Site) -> Rows:
    deliveries_by_change = group_by(
        (e for e in site.valid if e.contour == A),
        lambda e: (*e.row, e.operation, e.version),
    )
    for r in site.outbox:
        if r.key and r.published and r.published_at and r.published_at >= BACKED_UP_AT:
            deliveries = deliveries_by_change[
                r.table_name, r.key, r.operation, r.version
            ]
            status = ("missing", "once", "repeated")[min(len(deliveries), 2)]
            event_ids = {e.id for e in deliveries}
            first_arrival = _least(e.arrival for e in deliveries)
            yield r.id, r.table_name, r.key, r.version, len(deliveries), len(
                event_ids
            ), first_arrival, status


def requeue_undelivered(site: Site) -> Rows:
    missing_ids = {
        row[0] for row in publish_delivery_audit(site) if row[-1] == "missing"
    }
    return (
        (r.id, r.table_name, r.operation, False)
        for r in site.outbox
        if r.id in missing_ids
    )


def lost_events_audit(site: Site) -> Rows:
    recorded_ids = site.ledger.keys() | {
        dead_letter.event_id for dead_letter in site.rows("dead_letters")
    }
    for e in first_deliveries(
        event
        for event in site.foreign
        if not site.is_unread(event, A) and event.id not in recorded_ids
    ):
        yield e.id, *e.position, e.table, e.operation, e.key, e.version, e.arrival


def failover_exposure(site: Site) -> Rows:
    local_events_by_id = group_by(
        (event for event in site.valid if event.contour == A), lambda event: event.id
    )
    unread_by_peer = (
        deliveries[0]
        for deliveries in local_events_by_id.values()
        if all(site.is_unread(e, B) for e in deliveries)
    )
    unpublished = _group_by_row_key(site.pending)
    unread = group_by(unread_by_peer, lambda event: event.row)
    for row_key in unpublished.keys() | unread.keys():
        rows, events = unpublished[row_key], unread[row_key]
        pending_since = _least(
            [*(row.created_at for row in rows), *(event.arrival for event in events)]
        )
        has_delete = any(change.operation == "DELETE" for change in rows + events)
        yield *row_key, len(rows), len(events), max(
            change.version for change in rows + events
        ), has_delete, pending_since


def uncaptured_changes(site: Site) -> Rows:
    captured_keys = {
        r.key
        for r in site.outbox
        if r.table_name == "users" and (r.created_at or AS_OF) >= BACKED_UP_AT
    }
    captured_keys |= {
        event.key
        for event in site.foreign
        if event.table == "users" and event.id in site.ledger
    }
    for key, old, new in _diff_rows(site.backup()["users"], site.tables()["users"]):
        if key not in captured_keys:
            kind = "modified" if old and new else "vanished" if old else "appeared"
            yield int(key), kind, *_get_fields(old, "version"), *_get_fields(
                new, "version"
            )


def version_gaps(site: Site) -> Rows:
    for row_key, events in group_by(site.valid, lambda event: event.row).items():
        versions = sorted(
            {
                event.version
                for event in events
                if event.operation != "DELETE" and event.version > 0
            }
        )
        yield from (
            (*row_key, low + 1, high - 1, high - low - 1)
            for low, high in pairwise(versions)
            if high > low + 1
        )


def schema_drift(site: Site) -> Rows:
    json_types = {
        bool: "boolean",
        int: "number",
        Decimal: "number",
        str: "string",
        list: "array",
        dict: "object",
    }
    events_by_field = defaultdict(list)
    for event in (event for event in site.events if event.table in model.COLUMNS):
        for name, value in (event.after or {}).items():
            events_by_field[
                event.table, name, json_types.get(type(value), "null")
            ].append(event)
    for (table, name, json_type), events in events_by_field.items():
        local_count = sum(event.contour == A for event in events)
        arrivals = [event.arrival for event in events]
        yield table, name, json_type, name in model.COLUMNS[table], local_count, len(
            events
        ) - local_count, min(arrivals), max(arrivals)


def concurrent_write_conflicts(site: Site) -> Rows:
    for key, events in _versioned_updates(first_deliveries(site.valid)).items():
        a, b = (
            next((event for event in events if event.contour == contour), None)
            for contour in (A, B)
        )
        if a and b and a.values.get("updated_at") != b.values.get("updated_at"):
            amounts = (event.values.get(MONEY_COLUMNS[event.table]) for event in (a, b))
            yield *key, a.id, b.id, *amounts, seconds(a.arrival, b.arrival)


def site_divergence(site: Site) -> Rows:
    def replay_users(contour: str) -> dict[str, Row]:
        tables = site.backup()
        for event in (
            event for event in first_deliveries(site.valid) if event.table == "users"
        ):
            apply_event(
                tables,
                event,
                lambda event, row: event.contour == contour
                or model.higher_version(event, row),
            )
        return tables["users"]

    for key, a, b in _diff_rows(replay_users(A), replay_users(B)):
        kind = "same_version" if a["version"] == b["version"] else "version_differs"
        yield int(key), kind, a["version"], b["version"], a["balance"], b["balance"]


def out_of_order_changes(site: Site) -> Rows:
    for group_key, events in group_by(
        first_deliveries(site.valid), lambda event: (event.contour, *event.row)
    ).items():
        max_version = 0
        for event in events:
            if event.operation == "UPDATE" and 0 < event.version < max_version:
                yield event.id, *group_key, event.version, max_version, event.arrival
            max_version = (
                max(max_version, event.version) if event.operation == "UPDATE" else 0
            )


def resurrected_rows(site: Site) -> Rows:
    for row_key, events in group_by(site.fresh(), lambda event: event.row).items():
        for index, (delete, event) in enumerate(pairwise(events), start=1):
            if (delete.operation, event.operation) == ("DELETE", "UPDATE"):
                still_exists = all(
                    later_event.operation != "DELETE" for later_event in events[index:]
                )
                is_stale = event.version <= delete.version
                yield event.id, *row_key, event.version, delete.id, delete.version, is_stale, still_exists


def repeated_changes(site: Site) -> Rows:
    upserts = (
        e
        for e in first_deliveries(site.valid)
        if e.operation != "DELETE" and e.values.get("updated_at")
    )
    for first, *duplicates in group_by(
        upserts, lambda e: (*e.row, e.operation, e.version, e.values["updated_at"])
    ).values():
        for event in duplicates:
            kind = "resent" if event.contour == first.contour else "echo"
            yield event.id, first.id, *event.row, event.version, kind, seconds(
                first.arrival, event.arrival
            )


def early_children(site: Site) -> Rows:
    inserts = [event for event in site.valid if event.operation == "INSERT"]
    initial_inserts = group_by(
        (event for event in inserts if event.version == 1), lambda event: event.row
    )
    for e in (event for event in inserts if event.table in ("orders", "order_items")):
        parent = (
            ("users", str(e.after.get("user_id")))
            if e.table == "orders"
            else ("orders", e.key.split(":")[0])
        )
        wait_seconds = seconds(
            e.arrival,
            _least(parent_insert.arrival for parent_insert in initial_inserts[parent]),
        )
        if wait_seconds and wait_seconds > 0:
            yield *e.position, *e.row, parent[0], int(
                parent[1]
            ), wait_seconds, wait_seconds > 15


def active_site_periods(site: Site) -> Rows:
    eligible_events = (
        event
        for event in first_deliveries(site.valid)
        if event.time and event.contour in (A, B)
    )
    periods = []
    for hour, events in sorted(
        group_by(eligible_events, lambda event: truncate_to_hour(event.time)).items()
    ):
        count_a, count_b = (
            sum(event.contour == contour for event in events) for contour in (A, B)
        )
        active_site = A if count_a > count_b else B if count_b > count_a else "both"
        extends_period = periods and periods[-1][2] == active_site
        first_hour, _, _, hours, total_a, total_b = (
            periods.pop() if extends_period else (hour, hour, active_site, 0, 0, 0)
        )
        periods.append(
            (
                first_hour,
                hour,
                active_site,
                hours + 1,
                total_a + count_a,
                total_b + count_b,
            )
        )
    return iter(periods)


def live_site_runbook(site: Site) -> Rows:
    as_of = AS_OF + timedelta(days=1)
    outbox = list(site.outbox)
    null_padding = (None, None, None)
    for write, key, old, new in model.apply_writes(
        site.tables(*TRIGGER_TABLES), site.rows("row_writes")
    ):
        captured = {
            "key": key,
            "old": old,
            "new": new,
            "version": (new or old)["version"],
            "published": False,
        }
        next_id = outbox[-1].id + 1 if outbox else 1
        outbox.append(
            SimpleNamespace(
                **vars(write), **captured, id=next_id, created_at=write.written_at
            )
        )
    hour_ago = as_of - timedelta(hours=1)
    for table, rows in group_by(outbox, lambda row: row.table_name).items():
        timestamped_rows = [row for row in rows if row.created_at]
        if stale_timestamps := [
            row.created_at
            for row in timestamped_rows
            if row.published is False and row.created_at < hour_ago
        ]:
            yield "stale_backlog", table, "", len(stale_timestamps), min(
                stale_timestamps
            ), None, None
        if recent_count := sum(row.created_at > hour_ago for row in timestamped_rows):
            yield "recent_activity", table, "", recent_count, *null_padding
        for operation, event_count in Counter(row.operation for row in rows).items():
            yield "operation_distribution", table, operation, event_count, *null_padding
        for key, event_count in Counter(row.key for row in rows if row.key).items():
            yield "record_event_count", table, key, event_count, *null_padding
    yield "service_table_sizes", "replication_queue", "", len(outbox), *null_padding
    yield "service_table_sizes", "processed_events", "", len(site.ledger), *null_padding
    for row in [
        row for row in outbox if (row.table_name, row.operation) == ("users", "UPDATE")
    ][-10:]:
        names = (_get_string(row.old, "name"), _get_string(row.new, "name"))
        yield "update_diffs", "users", str(row.id), row.version, row.created_at, *names


def outage_catch_up(site: Site) -> Rows:
    backlogs = {
        "publisher": [(row.id, row.created_at) for row in site.pending],
        "consumer": [
            (event.position[2], event.arrival)
            for event in site.events
            if site.is_unread(event, A)
        ],
    }
    for service, backlog in backlogs.items():
        batch_size = -(-len(backlog) // 4)
        batch_numbers = count(1)
        while backlog:
            batch, backlog = backlog[:batch_size], backlog[batch_size:]
            oldest_timestamp = _least(timestamp for _, timestamp in backlog)
            yield service, next(batch_numbers), len(batch), batch[0][0], batch[-1][
                0
            ], len(backlog), oldest_timestamp


def reclaim_storage(site: Site) -> Rows:
    for name, timestamp_column, retention_days, payload_column in (
        ("replication_queue", "created_at", 7, "record_data"),
        ("topic_messages", "msg_time", 7, "msg_value"),
        ("processed_events", "processed_at", 30, "event_id"),
    ):
        cutoff = AS_OF - timedelta(days=retention_days)
        for day, rows in group_by(
            site.records(name),
            lambda row: row[timestamp_column] and row[timestamp_column].date(),
        ).items():
            expired = [
                row
                for row in rows
                if day and row[timestamp_column] < cutoff and row.get("published", True)
            ]
            freed_bytes = sum(
                len((row[payload_column] or "").encode()) for row in expired
            )
            action = (
                "untouched"
                if not expired
                else "dropped" if expired == rows else "trimmed"
            )
            yield name, str(day or "undated"), len(expired), len(rows) - len(
                expired
            ), freed_bytes, action


def replica_schema_migration(site: Site) -> Rows:
    added_columns = {"loyalty_tier": model.text, "region_code": model.integer}
    dead_letters = _latest_attempts(site).values()
    tables = site.tables()
    rejected_positions = {
        event.position for event in model.decode_all(dead_letters) if event.fault
    }
    with mock.patch.dict(
        model.COLUMNS,
        {table: columns | added_columns for table, columns in model.COLUMNS.items()},
    ):
        redriven = [
            event
            for event in model.decode_all(dead_letters)
            if event.position in rejected_positions
        ]
        unread = [
            event
            for event in model.decode_all(site.rows("topic_messages"))
            if site.is_unread(event, A)
        ]
        consume(tables, redriven + unread, site.ledger)
    for table, rows in tables.items():
        for key, row in rows.items():
            yield table, key, *_get_fields(
                row, "version", "updated_at", MONEY_COLUMNS[table]
            ), *map(row.get, added_columns)


def site_takeover(site: Site) -> Rows:
    tables = site.tables()
    results = consume(
        tables,
        (event for event in site.events if site.is_unread(event, A)),
        site.ledger,
    )
    peer_change_counts = Counter(
        result.event.row
        for result in results
        if result.outcome in ("inserted", "updated", "deleted")
    )
    local_changes = model.apply_writes(
        {name: tables[name] for name in TRIGGER_TABLES}, site.rows("row_writes")
    )
    local_change_counts = Counter(
        (change.write.table_name, change.key) for change in local_changes
    )
    return (
        (*row, peer_change_counts[row[:2]], local_change_counts[row[:2]])
        for row in _summarize_replicas(tables)
    )
