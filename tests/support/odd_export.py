"""A small export in which nearly every row is an edge case.

All names, addresses and malformed messages here are synthetic test data.
"""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rowferry.plans.shop import AS_OF, SPECS, USERS, USERS_BACKUP
from rowferry.tables import (
    DEAD_LETTERS,
    LEDGER,
    MESSAGES,
    OFFSETS,
    OUTBOX,
    SYNC_STATE,
    WRITES,
    Table,
    TableSpec,
)

CUSTOMER = Table(
    "customer", {"c_custkey": "bigint", "c_name": "string"}, ("c_custkey",)
)
LINEITEM = Table(
    "lineitem",
    {"l_orderkey": "bigint", "l_linenumber": "int"},
    ("l_orderkey", "l_linenumber"),
)
TABLES = (
    *SPECS,
    USERS_BACKUP,
    MESSAGES,
    OUTBOX,
    WRITES,
    LEDGER,
    DEAD_LETTERS,
    OFFSETS,
    SYNC_STATE,
    CUSTOMER,
    LINEITEM,
)


class RawJson(str):
    """JSON text that is inserted into a document verbatim."""


IDS = (1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 0, -7, 2**53, 2**53 + 1, 2**63 - 1)
SITES = (
    "contour_a",
    "contour_a",
    "contour_b",
    "contour_b",
    "contour_b",
    "contour_c",
    "Contour_A",
    "",
    "é",
    None,
)
TEXTS = (
    "Ann",
    "ann",
    " Ann ",
    "",
    "null",
    "5",
    'a"b,c\\',
    "two\nlines\r\n",
    "é",
    "e\u0301",
    "😀",
    "\uffee",
    "%s",
    None,
)
AMOUNTS = (
    "100",
    "1e2",
    "100.00",
    "1.005",
    "-1.005",
    "2.675",
    "0.1E-1",
    "999999999999.99",
    "-0.0",
    "null",
)
VERSIONS = (
    *map(str, range(1, 9)),
    "5.9",
    "-1.5",
    "3e0",
    '"5"',
    "null",
    "true",
    "[2]",
    "0",
    "40",
    "1e19",
    str(2**62),
)
MISTYPED_VALUES = (
    '"5"',
    "5.0",
    "1e3",
    "true",
    "[1]",
    '{"city":5}',
    str(2**63),
    "999999999999.995",
    '"2024-02-30T00:00:00Z"',
)
INVALID_TIMESTAMPS = (
    "2024-01-30 10:00:00Z",
    "2024-01-30T10:00:00",
    "2024-01-30T24:00:00Z",
    "2024-01-30T10:00:00Z\n",
    "",
    17,
)
MALFORMED_MESSAGES = (
    None,
    "",
    "  ",
    "null",
    "7",
    "[{}]",
    "{'event_id': 'x'}",
    '"{}"',
    '{"a":NaN}',
    '{"a":01}',
    '{"a":1,}',
    "{}",
)
UNKNOWN_TABLES = ("Users", "users ", "", "user_settings", "processed_events")
TRAILING_GARBAGE = (" x", "]", "}", ",1", ",1]", "{}", " // note")
BOUNDARY_OFFSETS_MICROS = (
    0,
    0,
    1,
    -1,
    10**6,
    -(10**6),
    15 * 10**6,
    30 * 10**6,
    30 * 10**6 + 1,
    601 * 10**6,
)
TIME_BOUNDARIES = tuple(
    AS_OF - timedelta(hours=hours)
    for hours in (0, 1, 12, 24, 30, 48, 72, 96, 120, 168, 192, 720)
)


def write_export(output_dir: Path, rows_by_table: dict[Table, Sequence[dict]]) -> str:
    """Write one Parquet file per table. Tables missing from ``rows_by_table`` are written empty."""
    for table in TABLES:
        name = f"app_{table.name}" if table in SPECS else table.name
        data = pa.Table.from_pylist(
            list(rows_by_table.get(table, ())), to_arrow_schema(table.schema)
        )
        pq.write_table(data, output_dir / f"{name}.parquet")
    return str(output_dir)


class EdgeCaseGenerator(random.Random):
    """Generates rows from small pools of keys, ids and timestamps to force collisions, ties and boundary cases."""

    def export(self) -> dict[Table, list[dict]]:
        messages = self.messages(900)
        rows_by_table = {spec: self.table(spec) for spec in SPECS} | {
            USERS_BACKUP: self.table(USERS),
            MESSAGES: messages,
            OUTBOX: [
                self.outbox_row(outbox_id)
                for outbox_id in self.sample(range(900, 2_200), 450)
            ],
            WRITES: [self.write(seq) for seq in self.sample(range(-5, 2_000), 500)],
            LEDGER: [
                dict(
                    zip(
                        LEDGER.columns,
                        (
                            event_id,
                            self.choice(("users", None)),
                            self.maybe(self.instant()),
                        ),
                    )
                )
                for event_id in ("", *(f"e{number}" for number in range(0, 1_200, 9)))
            ],
            DEAD_LETTERS: self.dead_letters(messages),
            OFFSETS: [
                {
                    "consumer_group": group,
                    "topic": topic,
                    "partition_no": partition,
                    "next_offset": self.randrange(700),
                }
                for group in ("contour_a", "contour_b", "audit")
                for topic in ("users_changes", "orders_changes", "gone")
                for partition in self.sample(range(3), 2)
            ],
            SYNC_STATE: [
                {"table_name": name, "last_sync_timestamp": TIME_BOUNDARIES[-2]}
                for name in ("products", "Products")
            ],
            CUSTOMER: [
                {"c_custkey": key, "c_name": self.choice(TEXTS)}
                for key in sorted(set(IDS))
            ],
            LINEITEM: [
                {"l_orderkey": key, "l_linenumber": self.choice((1, 2, None))}
                for key in IDS
            ],
        }
        rows_by_table[USERS] += self.referral_chains()
        rows_by_table[USERS_BACKUP] += rows_by_table[USERS][-30:]
        return {
            table: self.sample(rows, len(rows)) for table, rows in rows_by_table.items()
        }

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def maybe(self, value: object) -> object:
        return None if self.chance(0.1) else value

    def instant(self) -> datetime:
        return self.choice(TIME_BOUNDARIES) + timedelta(
            microseconds=self.choice(BOUNDARY_OFFSETS_MICROS)
        )

    def time_text(self) -> str:
        zone = self.choice(
            (
                UTC,
                timezone(timedelta(hours=5, minutes=30)),
                timezone(-timedelta(hours=8)),
            )
        )
        text = (
            self.instant()
            .astimezone(zone)
            .isoformat(timespec=self.choice(("auto", "microseconds")))
        )
        nanos = "789" if "." in text else ""
        return text[:-6] + nanos + ("Z" if zone is UTC else text[-6:])

    def value(self, sql_type: str) -> object:
        if sql_type.startswith("array"):
            return self.maybe(self.choices(TEXTS, k=self.randrange(3)))
        if sql_type.startswith("struct"):
            return self.maybe(
                {"city": self.choice(TEXTS), "postcode": self.choice(TEXTS)}
            )
        if sql_type.startswith("decimal"):
            return self.maybe(Decimal(self.choice(("100.00", "1.01", "-3.50"))))
        if sql_type == "timestamp":
            return self.instant() if self.chance(0.7) else None
        return (
            self.choice(TEXTS) if sql_type == "string" else self.maybe(self.choice(IDS))
        )

    def key(self, spec: TableSpec) -> dict:
        return {
            name: self.choice((1, 1, 2, 12) if name == "item_id" else IDS)
            for name in spec.keys
        }

    def table(self, spec: TableSpec) -> list[dict]:
        keys = {tuple(self.key(spec).items()) for _ in range(16)}
        return [
            {name: self.value(sql_type) for name, sql_type in spec.columns.items()}
            | {
                "version": self.choice((None, 0, 1, 3, 5)),
                "updated_by": self.choice(SITES),
                **dict(key),
            }
            for key in sorted(keys)
        ]

    def referral_chains(self) -> list[dict]:
        """Generate long referral chains that end in a root, a missing user, a cycle and a self-reference."""
        referrer_by_first_id = {100: None, 200: 9_999, 300: 304, 400: 400}
        return [
            {
                "id": user_id,
                "referrer_id": referrer_id if user_id == first_id else user_id - 1,
                "version": 1,
            }
            for first_id, referrer_id in referrer_by_first_id.items()
            for user_id in range(first_id, first_id + self.randrange(20, 70))
        ]

    def image(self, spec: TableSpec, key: dict) -> dict:
        image, is_partial = {}, self.chance(0.4)
        for name, sql_type in spec.columns.items():
            if name == "version":
                image[name] = RawJson(self.choice(VERSIONS))
            elif sql_type == "timestamp":
                image[name] = self.maybe(self.time_text())
            elif sql_type.startswith("decimal"):
                image[name] = RawJson(self.choice(AMOUNTS))
            elif sql_type.startswith("struct") and self.chance(0.4):
                image[name] = {
                    "city": "Oslo",
                    "floor": [RawJson(self.choice(AMOUNTS[:4]))],
                }
            else:
                image[name] = (
                    key[name]
                    if name in key and self.chance(0.95)
                    else self.value(sql_type)
                )
            if is_partial and self.chance(0.1 if name in (*key, "version") else 0.5):
                del image[name]
        if self.chance(0.08):
            image[self.choice(list(spec.columns))] = RawJson(
                self.choice(MISTYPED_VALUES)
            )
        if self.chance(0.03):
            image[self.choice(("Name", "ID", "", "a.b", "tier", "after"))] = (
                self.choice((None, True, 1, "gold"))
            )
        return image

    def dumps(self, value: object) -> str:
        """Serialise ``value`` to JSON with random member order, whitespace and escaping."""
        if isinstance(value, RawJson):
            return str(value)
        if isinstance(value, list):
            return "[" + ",".join(map(self.dumps, value)) + "]"
        if not isinstance(value, dict):
            text = json.dumps(value, ensure_ascii=self.chance(0.5))
            return text.replace("o", "\\u006f") if self.chance(0.05) else text
        members = (
            f"{self.dumps(name)}:{self.dumps(value[name])}"
            for name in self.sample(list(value), len(value))
        )
        whitespace = self.choice(("", "", " ", "\r\n\t"))
        return (
            f"{whitespace}{{{whitespace}{f',{whitespace}'.join(members)}}}{whitespace}"
        )

    def change(self) -> tuple[TableSpec, str, str, dict]:
        """Return a random ``(spec, table_name, operation, key)``. The name and operation are occasionally invalid."""
        spec = self.choice((USERS, USERS, *SPECS))
        table_name = spec.name if self.chance(0.95) else self.choice(UNKNOWN_TABLES)
        operation = self.choice(
            (
                "INSERT",
                "INSERT",
                "UPDATE",
                "UPDATE",
                "UPDATE",
                "UPDATE",
                "UPDATE",
                "DELETE",
            )
        )
        return (
            spec,
            table_name,
            operation if self.chance(0.97) else self.choice(("update", "MERGE", "")),
            self.key(spec),
        )

    def event_text(self) -> str | None:
        spec, table_name, operation, key = self.change()
        event = {
            "event_id": self.choice(("e", "e", "e", "e", "e", "E"))
            + str(self.randrange(1_200)),
            "timestamp": (
                self.time_text()
                if self.chance(0.97)
                else self.choice(INVALID_TIMESTAMPS)
            ),
            "source": {
                "contour": self.choice(SITES),
                "database": "shop" if self.chance(0.98) else 3,
            },
            "table": table_name,
            "operation": operation,
            "primary_key": (
                key
                if self.chance(0.96)
                else {spec.keys[0]: RawJson(self.choice(MISTYPED_VALUES))}
            ),
            "before": self.maybe(self.image(spec, key)),
            "after": (
                None
                if operation == "DELETE" and self.chance(0.9)
                else self.image(spec, key)
            ),
            "trace": {"table": "orders"},
        }
        if self.chance(0.1):
            event[self.choice(list(event))] = self.choice((None, None, "", 5, [], {}))
        if self.chance(0.08):
            del event[self.choice(list(event))]
        return self.damaged(self.dumps(event))

    def damaged(self, text: str) -> str | None:
        if self.chance(0.93):
            return text
        return self.choice(
            (
                self.choice(MALFORMED_MESSAGES),
                text[: self.randrange(len(text))],
                text + self.choice(TRAILING_GARBAGE),
            )
        )

    def messages(self, count: int) -> list[dict]:
        topics = ("users_changes", "orders_changes", "Émile")
        positions = [
            (topic, partition, offset)
            for topic in topics
            for partition in range(3)
            for offset in range(600)
        ]
        payloads = [self.event_text() for _ in range(count * 3 // 4)]
        payloads += self.choices(payloads[:40], k=count - len(payloads))
        return [
            dict(
                zip(
                    MESSAGES.columns,
                    (*position, self.choice(TEXTS), payload, self.instant()),
                )
            )
            for position, payload in zip(self.sample(positions, count), payloads)
        ]

    def outbox_row(self, outbox_id: int) -> dict:
        spec, table_name, operation, key = self.change()
        payload = self.image(spec, key)
        if self.chance(0.8 if operation == "UPDATE" else 0.03):
            payload = {
                "before": self.maybe(self.image(spec, key)),
                "after": self.maybe(payload),
            }
            payload |= {"event_id": "forged"} if self.chance(0.1) else {}
        text = self.damaged(self.dumps(payload)) or ""
        message_key = self.choice((None, None, None, *TEXTS))
        publish_state = (
            self.choice((True, True, False, False, False, None)),
            self.maybe(self.instant()),
        )
        created_at = self.maybe(self.instant())
        return dict(
            zip(
                OUTBOX.columns,
                (
                    outbox_id,
                    table_name,
                    operation,
                    text,
                    message_key,
                    created_at,
                    *publish_state,
                ),
            )
        )

    def write(self, seq: int) -> dict:
        spec, table_name, operation, key = self.change()
        writer = self.choice(
            (
                "shop",
                "shop",
                "shop",
                "",
                None,
                "replicator_consumer",
                "Replicator_consumer",
            )
        )
        text = self.damaged(self.dumps(self.image(spec, key))) or ""
        return dict(
            zip(
                WRITES.columns,
                (seq, table_name, operation, text, writer, self.instant()),
            )
        )

    def dead_letters(self, messages: Sequence[dict]) -> list[dict]:
        rows = [
            message
            | {
                "attempt": attempt,
                "failed_at": failed_at,
                "reason": self.choice(("rejected", "timeout")),
            }
            | {"event_id": self.maybe(f"e{self.randrange(60)}")}
            for message in self.sample(messages, 200)
            for attempt, failed_at in sorted(
                {(self.choice((0, 1, 1, 2, 4, 5)), self.instant()) for _ in range(2)}
            )
        ]
        return rows + rows[:50]
