"""Test data builders for unit tests. All names and addresses in the test data are fictitious."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rowferry.operators.decode import decode_and_validate, is_valid
from rowferry.settings import fixed_clock
from rowferry.sources.outbox import current_rows
from rowferry.sources.store import Store
from rowferry.tables import MESSAGES, METADATA_COLUMNS, OUTBOX, WRITES, Table, TableSpec
from tests.support.compare import to_tuples

NOW = datetime(2024, 5, 1, 12, tzinfo=UTC)
CLOCK = fixed_clock(NOW)

PEOPLE = TableSpec(
    "people",
    {
        "id": "bigint",
        "name": "string",
        "email": "string",
        "boss_id": "bigint",
        **METADATA_COLUMNS,
    },
    foreign_keys={"boss_id": "people"},
)
PETS = TableSpec(
    "pets",
    {"id": "bigint", "owner_id": "bigint", **METADATA_COLUMNS},
    foreign_keys={"owner_id": "people"},
)

_event_numbers = count(1)


def frame(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), table.schema
    )


def event(
    operation: str,
    key: int | dict,
    version: object = 1,
    *,
    table: str = "people",
    site: str | None = "there",
    event_id: str | None = None,
    **fields: object,
) -> str:
    """Build the JSON payload of a change event whose row image contains the key, the version and ``fields``."""
    key = key if isinstance(key, dict) else {"id": key}
    return json.dumps(
        {
            "event_id": event_id or f"event-{next(_event_numbers)}",
            "timestamp": NOW.isoformat(),
            "source": {"contour": site, "database": "db"},
            "table": table,
            "operation": operation,
            "primary_key": key,
            "before" if operation == "DELETE" else "after": {
                **key,
                "version": version,
                **fields,
            },
        }
    )


def messages(
    spark: SparkSession,
    payloads: Iterable[str | None],
    first_offset: int = 0,
    topic: str = "t",
    at: datetime = NOW,
) -> DataFrame:
    """Build messages with consecutive offsets in a single topic partition."""
    rows = (
        {
            "topic": topic,
            "partition_no": 0,
            "msg_offset": offset,
            "msg_value": payload,
            "msg_time": at,
        }
        for offset, payload in enumerate(payloads, first_offset)
    )
    return frame(spark, MESSAGES, rows)


def make_changes(
    spark: SparkSession, payloads: Iterable[str], *specs: TableSpec
) -> DataFrame:
    """Decode ``payloads`` and return the valid change events."""
    return decode_and_validate(messages(spark, payloads), specs or [PEOPLE]).where(
        is_valid()
    )


def make_writes(
    spark: SparkSession, *statements: tuple, first_seq: int = 1, table: str = "people"
) -> DataFrame:
    """Build a DataFrame of writes from ``(operation, row)`` or ``(operation, row, session)`` tuples."""
    rows = (
        dict(
            zip(
                WRITES.columns,
                (seq, table, operation, json.dumps(row), *(session or [None]), NOW),
            )
        )
        for seq, (operation, row, *session) in enumerate(statements, first_seq)
    )
    return frame(spark, WRITES, rows)


def outbox(spark: SparkSession, ids: Iterable[int], **overrides: object) -> DataFrame:
    """Build outbox rows. By default, each is a pending insert into ``people`` keyed by the outbox id."""
    defaults = {
        "table_name": "people",
        "operation": "INSERT",
        "created_at": NOW,
        "published": False,
    }
    rows = (
        {
            "id": key,
            "record_data": json.dumps({"id": key, "version": 1}),
            **defaults,
            **overrides,
        }
        for key in ids
    )
    return frame(spark, OUTBOX, rows)


def read_sorted(store: Store, table: Table, *columns: str) -> list:
    """Read a stored table in sorted order, returning scalars for one column or tuples for several."""
    rows = to_tuples(
        current_rows(store.snapshot(), table).select(*columns).orderBy(*columns)
    )
    return rows if len(columns) > 1 else [row[0] for row in rows]
