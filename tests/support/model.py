"""Reference model of replication in plain Python, processing records sequentially. It shares no code with the library."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, cached_property
from types import SimpleNamespace
from typing import NamedTuple

import pyarrow.parquet as pq

Row = dict[str, object]
Tables = dict[str, dict[str, Row]]

_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", re.ASCII
)


def _raise_value_error(text: str) -> None:
    raise ValueError(text)


def parse_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text, parse_float=Decimal, parse_constant=_raise_value_error)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _require_type(value: object, expected_type: type) -> object:
    if type(value) is not expected_type:
        raise ValueError(value)
    return value


def text(value: object) -> str:
    return _require_type(value, str)


def mapping(value: object) -> dict:
    return _require_type(value, dict)


def integer(value: object) -> int:
    if not -(2**63) <= _require_type(value, int) < 2**63:
        raise ValueError(value)
    return value


def money(value: object) -> Decimal:
    if type(value) not in (int, Decimal) or abs(value) >= Decimal("999999999999.995"):
        raise ValueError(value)
    return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


def time(value: object) -> datetime:
    if not _TIMESTAMP_PATTERN.fullmatch(text(value)):
        raise ValueError(value)
    return datetime.fromisoformat(value)


def convert_nullable(converter: Callable[[object], object], value: object) -> object:
    return None if value is None else converter(value)


def tags(value: object) -> list:
    return [convert_nullable(text, tag) for tag in _require_type(value, list)]


def address(value: object) -> dict:
    return {
        name: convert_nullable(text, mapping(value).get(name))
        for name in ("city", "postcode")
    }


def numeric_version(value: object) -> int | None:
    return (
        int(value)
        if type(value) in (int, Decimal) and -(2**63) <= int(value) < 2**63
        else None
    )


_METADATA = {"version": numeric_version, "updated_at": time, "updated_by": text}
COLUMNS = {
    "users": {
        "id": integer,
        "name": text,
        "email": text,
        "balance": money,
        "referrer_id": integer,
        **_METADATA,
    },
    "orders": {
        **{"id": integer, "user_id": integer, "status": text, "total": money},
        **{"tags": tags, "shipping": address, "note": text, **_METADATA},
    },
    "order_items": {
        **{"order_id": integer, "item_id": integer, "product_id": integer},
        **{"quantity": integer, "price": money, **_METADATA},
    },
    "products": {
        "id": integer,
        "title": text,
        "price": money,
        "description": text,
        "deleted_at": time,
        **_METADATA,
    },
}
MONEY_COLUMNS = {
    "users": "balance",
    "orders": "total",
    "order_items": "price",
    "products": "price",
}
FOREIGN_KEYS = [
    ("users", "referrer_id", "users"),
    ("orders", "user_id", "users"),
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
]


def key_names(table: str | None) -> tuple[str, ...]:
    return ("order_id", "item_id") if table == "order_items" else ("id",)


def get_row_key(table: str | None, image: dict | None) -> str | None:
    try:
        return ":".join(
            str(integer((image or {}).get(name))) for name in key_names(table)
        )
    except ValueError:
        return None


def get_version(image: dict | None) -> int | None:
    return None if image is None else numeric_version(image.get("version")) or 0


def cast_image(table: str, image: dict) -> Row:
    return {
        name: convert_nullable(COLUMNS[table][name], value)
        for name, value in image.items()
    }


def fault(
    table: str | None, operation: str | None, key: str | None, image: dict | None
) -> str | None:
    if table not in COLUMNS:
        return "unknown_table"
    if operation not in ("INSERT", "UPDATE", "DELETE"):
        return "unknown_operation"
    if key is None:
        return "missing_key"
    if operation == "DELETE":
        return None
    if image is None:
        return "missing_after"
    if set(image) - set(COLUMNS[table]):
        return "unknown_column"
    try:
        cast_image(table, image)
    except ValueError:
        return "bad_value"
    return None


@dataclass
class Event:
    """A raw message and its decoded fields. ``fault`` is None for a valid event."""

    position: tuple[str, int, int]
    raw: str | None
    arrival: datetime | None
    fault: str | None = "malformed"
    id: str | None = None
    time: datetime | None = None
    contour: str | None = None
    database: str | None = None
    table: str | None = None
    operation: str | None = None
    key: str | None = None
    version: int | None = None
    before: dict | None = None
    after: dict | None = None

    @property
    def row(self) -> tuple[str, str]:
        return self.table, self.key

    @property
    def values(self) -> Row:
        return cast_image(self.table, self.after)


def decode(message: SimpleNamespace) -> Event:
    position = (message.topic, message.partition_no, message.msg_offset)
    envelope = (position, message.msg_value, getattr(message, "msg_time", None))
    try:
        body = mapping(parse_object(message.msg_value))
        source = convert_nullable(mapping, body.get("source")) or {}
        event_id, table, operation = (
            convert_nullable(text, body.get(name))
            for name in ("event_id", "table", "operation")
        )
        contour, database = (
            convert_nullable(text, source.get(name)) for name in ("contour", "database")
        )
        key, before, after = (
            convert_nullable(mapping, body.get(name))
            for name in ("primary_key", "before", "after")
        )
        event_time = convert_nullable(time, body.get("timestamp"))
    except ValueError:
        return Event(*envelope)
    key = get_row_key(table, key)
    version = get_version(before if after is None else after) or 0
    reason = fault(table, operation, key, after) if event_id else "missing_event_id"
    return Event(
        *envelope,
        reason,
        event_id,
        event_time,
        contour,
        database,
        table,
        operation,
        key,
        version,
        before,
        after,
    )


def decode_all(messages: Iterable[SimpleNamespace]) -> list[Event]:
    return [
        decode(message)
        for message in sorted(
            messages, key=lambda m: (m.msg_offset, m.topic, m.partition_no)
        )
    ]


def first_deliveries(events: Iterable[Event]) -> list[Event]:
    first_by_id = {}
    for event in events:
        first_by_id.setdefault(event.id, event)
    return list(first_by_id.values())


def stored_version(row: Row) -> int:
    return 1 if row["version"] is None else row["version"]


def higher_version(event: Event, row: Row) -> bool:
    return event.version > stored_version(row)


def higher_update(event: Event, row: Row) -> bool:
    return event.operation == "UPDATE" and higher_version(event, row)


class Result(NamedTuple):
    event: Event
    outcome: str
    stored_version: int | None = None
    row: Row | None = None


def apply_event(
    tables: Tables, event: Event, wins: Callable[[Event, Row], bool] = higher_version
) -> Result:
    rows = tables[event.table]
    existing = rows.get(event.key)
    existing_version = existing and stored_version(existing)
    if event.operation == "DELETE":
        return Result(
            event,
            "deleted" if rows.pop(event.key, None) else "delete_noop",
            existing_version,
        )
    if existing and not wins(event, existing):
        return Result(event, "conflict_skipped", existing_version)
    key = dict(zip(key_names(event.table), map(int, event.key.split(":"))))
    rows[event.key] = (
        (existing or dict.fromkeys(COLUMNS[event.table]))
        | event.values
        | key
        | {"version": event.version}
    )
    return Result(
        event, "updated" if existing else "inserted", existing_version, rows[event.key]
    )


def consume(
    tables: Tables,
    events: Iterable[Event],
    ledger: Iterable[str],
    contour: str = "contour_a",
    wins: Callable[[Event, Row], bool] = higher_version,
) -> list[Result]:
    processed_ids, results = set(ledger), []
    for event in events:
        if event.fault == "malformed":
            results.append(Result(event, "malformed"))
        elif event.contour == contour:
            results.append(Result(event, "own"))
        elif event.id in processed_ids:
            results.append(Result(event, "duplicate"))
        elif event.fault:
            results.append(Result(event, "invalid"))
        else:
            processed_ids.add(event.id)
            results.append(apply_event(tables, event, wins))
    return results


class CapturedWrite(NamedTuple):
    write: SimpleNamespace
    key: str
    old: Row | None
    new: Row | None


def apply_writes(
    tables: Tables, writes: Iterable[SimpleNamespace]
) -> list[CapturedWrite]:
    """Apply writes to ``tables`` in sequence order and return those that are captured."""
    captured = []
    for write in sorted(writes, key=lambda w: w.seq):
        table = write.table_name
        image = parse_object(write.row_data)
        key = get_row_key(table, image)
        if table not in tables or fault(table, write.operation, key, image):
            continue
        old, new = tables[table].get(key), None
        if (write.operation == "INSERT") != (old is None):
            continue
        if write.operation == "DELETE":
            del tables[table][key]
        else:
            new = tables[table][key] = dict.fromkeys(COLUMNS[table]) | cast_image(
                table, image
            )
            new["version"] = stored_version(old) + 1 if old else stored_version(new)
            new["updated_at"] = (
                write.written_at if old else new["updated_at"] or write.written_at
            )
        if write.application_name != "replicator_consumer":
            captured.append(CapturedWrite(write, key, old, new))
    return captured


def with_images(row: SimpleNamespace) -> SimpleNamespace:
    payload = parse_object(row.record_data)
    old = None
    new = None
    if row.operation == "DELETE":
        old = payload
    elif (
        row.operation == "UPDATE"
        and payload is not None
        and isinstance(payload.get("after"), dict)
    ):
        old = payload["before"] if isinstance(payload.get("before"), dict) else None
        new = payload["after"]
    elif row.operation in ("INSERT", "UPDATE"):
        new = payload
    image = old if new is None else new
    return SimpleNamespace(
        **vars(row),
        old=old,
        new=new,
        key=get_row_key(row.table_name, image),
        version=get_version(image),
    )


def foreign_key_references(
    tables: Tables,
) -> Iterator[tuple[tuple[str, str], str, tuple[str, str]]]:
    """Yield ``(child, column, parent)`` for each non-null foreign key value."""
    for table, column, parent in FOREIGN_KEYS:
        for key, row in tables[table].items():
            if row[column] is not None:
                yield (table, key), column, (parent, str(row[column]))


def orphaned_references(tables: Tables) -> set[tuple]:
    return {
        ref
        for ref in foreign_key_references(tables)
        if ref[2][1] not in tables[ref[2][0]]
    }


class Site:
    """A site's Parquet export, read into memory."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def records(self, name: str) -> list[Row]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def rows(self, name: str) -> list[SimpleNamespace]:
        return [SimpleNamespace(**record) for record in self.records(name)]

    def tables(self, *names: str) -> Tables:
        """Return a fresh copy of the named replicated tables, or of all of them by default."""
        return {
            name: {get_row_key(name, row): row for row in self.records(f"app_{name}")}
            for name in names or COLUMNS
        }

    def backup(self) -> Tables:
        return {
            "users": {str(row["id"]): row for row in self.records("app_users_backup")}
        }

    @cached_property
    def events(self) -> list[Event]:
        return decode_all(self.rows("topic_messages"))

    @cached_property
    def valid(self) -> list[Event]:
        return [event for event in self.events if not event.fault]

    @cached_property
    def foreign(self) -> list[Event]:
        return [event for event in self.valid if event.contour != "contour_a"]

    def fresh(self, table: str | None = None) -> list[Event]:
        return [
            e
            for e in first_deliveries(self.foreign)
            if e.id not in self.ledger and table in (None, e.table)
        ]

    @cached_property
    def ledger(self) -> dict[str, SimpleNamespace]:
        return {entry.event_id: entry for entry in self.rows("processed_events")}

    @cached_property
    def outbox(self) -> list[SimpleNamespace]:
        return sorted(
            map(with_images, self.rows("replication_queue")), key=lambda row: row.id
        )

    @cached_property
    def pending(self) -> list[SimpleNamespace]:
        return [row for row in self.outbox if row.published is False]

    @cached_property
    def offsets(self) -> dict[tuple, int]:
        return {
            (o.consumer_group, o.topic, o.partition_no): o.next_offset
            for o in self.rows("consumer_offsets")
        }

    def is_unread(self, event: Event, consumer_group: str) -> bool:
        *partition, offset = event.position
        return offset >= self.offsets.get((consumer_group, *partition), offset)


@cache
def site_in(folder: str) -> Site:
    return Site(folder)
