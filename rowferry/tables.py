"""Declarations of replicated tables and of the service tables that replication keeps beside them."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql.types import StructType

INSERT, UPDATE, DELETE = OPERATIONS = ("INSERT", "UPDATE", "DELETE")
TRIGGER, PERIODIC = CAPTURE_MODES = ("trigger", "periodic")

# Suffix appended to the table name to form the default topic name, by capture mode.
TOPIC_SUFFIXES = {TRIGGER: "_changes", PERIODIC: "_changes_periodic"}

# Metadata columns required on every replicated table.
METADATA_COLUMNS = {
    "version": "bigint",
    "updated_at": "timestamp",
    "updated_by": "string",
}

# Conflicting writes can be ordered by table columns and by source site name. Ordering by site also stores that name.
SITE_TERM = "site"
WINNING_SITE = "winning_site"

_KEY_TYPES = ("bigint", "int", "smallint", "string")
_IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


def struct_type(columns: Mapping[str, str]) -> str:
    """Return the Spark SQL struct type string for the given columns."""
    return (
        "struct<"
        + ",".join(f"`{name}`:{sql_type}" for name, sql_type in columns.items())
        + ">"
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, ordered columns (name to Spark SQL type), primary key and retention time column."""

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...]
    aged_by: str | None = field(default=None, kw_only=True)

    def __post_init__(self) -> None:
        for name in (self.name, *self.columns):
            if not _IDENTIFIER.fullmatch(name):
                raise ValueError(f"{name!r} is not a plain identifier")
        if not self.keys or not set(self.keys) <= set(self.columns):
            raise ValueError(
                f"the key of {self.name} must be one or more of its columns"
            )

    @property
    def stored_columns(self) -> Mapping[str, str]:
        """The columns persisted for this table."""
        return self.columns

    @cached_property
    def schema(self) -> StructType:
        """The stored columns as a Spark schema. Requires an active SparkSession."""
        return StructType.fromDDL(struct_type(self.stored_columns))


@dataclass(frozen=True, eq=False)
class TableSpec(Table):
    """A replicated table and its settings.

    Attributes:
        mode: ``trigger`` sends every write through the outbox; ``periodic`` polls ``updated_at``.
        topic: overrides the default topic for the capture mode.
        order_by: sort keys that determine the latest write, most significant first: column names or ``site``.
        enabled: whether local changes are captured and published.
        foreign_keys: maps each foreign key column to the name of the referenced table.
        amount_column: the monetary column shown in reports, if any.
        soft_delete_column: the column that, when set, marks a polled row as deleted.
    """

    keys: tuple[str, ...] = ("id",)
    mode: str = TRIGGER
    topic: str | None = None
    order_by: tuple[str, ...] = ("version",)
    enabled: bool = True
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    amount_column: str | None = None
    soft_delete_column: str | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.name in SERVICE_TABLES:
            raise ValueError(f"{self.name} is a service table and cannot be replicated")
        if self.mode not in CAPTURE_MODES:
            raise ValueError(f"the mode of {self.name} must be one of {CAPTURE_MODES}")
        if self.topic == "":
            raise ValueError(f"the topic of {self.name} must not be empty")
        if not self.order_by or not set(self.order_by) <= {SITE_TERM} ^ set(
            self.columns
        ):
            raise ValueError(
                f"{self.name} must be ordered by its columns or, if none has that name, by {SITE_TERM}"
            )
        if any(self.columns[key] not in _KEY_TYPES for key in self.keys):
            raise ValueError(
                f"the key columns of {self.name} must each be one of {_KEY_TYPES}"
            )
        required = {
            *METADATA_COLUMNS,
            *self.foreign_keys,
            self.amount_column,
            self.soft_delete_column,
        }
        if missing := required - {None, *self.columns}:
            raise ValueError(f"{self.name} lacks the columns {sorted(missing)}")

    @property
    def topic_name(self) -> str:
        """The topic that the table's events are published to."""
        return self.topic or self.name + TOPIC_SUFFIXES[self.mode]

    @property
    def stored_columns(self) -> Mapping[str, str]:
        """The persisted columns, including each row's source site if the table is ordered by site."""
        return (
            {**self.columns, WINNING_SITE: "string"}
            if SITE_TERM in self.order_by
            else self.columns
        )


# POSITION uniquely identifies a message. DELIVERY_ORDER uses the same columns as sort keys for delivery order.
POSITION = ("topic", "partition_no", "msg_offset")
DELIVERY_ORDER = ("msg_offset", "topic", "partition_no")
POSITION_COLUMNS = {"topic": "string", "partition_no": "int", "msg_offset": "bigint"}

WRITES = Table(
    "row_writes",
    {
        "seq": "bigint",
        "table_name": "string",
        "operation": "string",
        "row_data": "string",
        "application_name": "string",
        "written_at": "timestamp",
    },
    ("seq",),
)

REJECTED_WRITES = Table(
    "rejected_writes", {**WRITES.columns, "reject_reason": "string"}, WRITES.keys
)

# Writes already processed by capture, used to distinguish replays from late-arriving writes.
HANDLED_WRITES = Table(
    "handled_writes", {"seq": "bigint", "table_name": "string"}, ("seq", "table_name")
)

# Maps each captured write to its outbox row.
CAPTURE_LOG = Table("capture_log", {"seq": "bigint", "id": "bigint"}, ("seq",))

OUTBOX = Table(
    "replication_queue",
    {
        "id": "bigint",
        "table_name": "string",
        "operation": "string",
        "record_data": "string",
        "primary_key_value": "string",
        "created_at": "timestamp",
        "published": "boolean",
        "published_at": "timestamp",
    },
    ("id",),
    aged_by="created_at",
)

# Outbox rows published after they were stored. Read the outbox with ``sources.outbox.read_outbox``.
PUBLISH_MARKS = Table(
    "publish_marks",
    {"id": "bigint", "created_at": "timestamp", "published_at": "timestamp"},
    OUTBOX.keys,
    aged_by=OUTBOX.aged_by,
)

SYNC_STATE = Table(
    "sync_state",
    {
        "table_name": "string",
        "last_sync_timestamp": "timestamp",
        "last_sync_version": "bigint",
        "updated_at": "timestamp",
    },
    ("table_name",),
)

MESSAGES = Table(
    "topic_messages",
    {
        **POSITION_COLUMNS,
        "msg_key": "string",
        "msg_value": "string",
        "msg_time": "timestamp",
    },
    POSITION,
    aged_by="msg_time",
)

LEDGER = Table(
    "processed_events",
    {"event_id": "string", "table_name": "string", "processed_at": "timestamp"},
    ("event_id",),
    aged_by="processed_at",
)

DEAD_LETTERS = Table(
    "dead_letters",
    {
        **POSITION_COLUMNS,
        "attempt": "int",
        "event_id": "string",
        "msg_value": "string",
        "reason": "string",
        "failed_at": "timestamp",
    },
    POSITION,
)

OFFSETS = Table(
    "consumer_offsets",
    {
        "consumer_group": "string",
        "topic": "string",
        "partition_no": "int",
        "next_offset": "bigint",
        "committed_at": "timestamp",
    },
    ("consumer_group", "topic", "partition_no"),
)

CONSUMER_METRICS = Table(
    "consumer_metrics",
    {
        **OFFSETS.columns,
        "processed": "bigint",
        "skipped": "bigint",
        "failed": "bigint",
        "error_rate": "double",
    },
    (*OFFSETS.keys, "next_offset"),
)

# Orphaned rows removed from the replicas; ``distance`` is 1 if the direct parent is missing.
QUARANTINE = Table(
    "quarantine",
    {
        "table_name": "string",
        "row_key": "string",
        "distance": "int",
        "row_data": "string",
        "quarantined_at": "timestamp",
    },
    ("table_name", "row_key", "quarantined_at"),
)

# One row per bounded batch committed by a service. Positions are outbox ids or message offsets.
BATCH_LOG = Table(
    "batch_log",
    {
        "service": "string",
        "batch_no": "bigint",
        "item_count": "bigint",
        "first_position": "bigint",
        "last_position": "bigint",
        "remaining": "bigint",
        "oldest_waiting": "timestamp",
    },
    ("service", "batch_no"),
)

# Columns added to replicas through schema evolution, ordered by ``place``.
ADDED_COLUMNS = Table(
    "added_columns",
    {
        "table_name": "string",
        "column_name": "string",
        "sql_type": "string",
        "place": "int",
    },
    ("table_name", "column_name"),
)

# Events from other sites that changed a row while this site was catching up for failover.
TAKEOVER_CHANGES = Table(
    "takeover_changes",
    {
        "event_id": "string",
        "table_name": "string",
        "row_key": "string",
        "outcome": "string",
    },
    ("event_id",),
)

SERVICE_TABLES = {
    table.name: table
    for table in (
        WRITES,
        REJECTED_WRITES,
        HANDLED_WRITES,
        CAPTURE_LOG,
        OUTBOX,
        PUBLISH_MARKS,
        SYNC_STATE,
        MESSAGES,
        LEDGER,
        DEAD_LETTERS,
        OFFSETS,
        CONSUMER_METRICS,
        QUARANTINE,
        BATCH_LOG,
        ADDED_COLUMNS,
        TAKEOVER_CHANGES,
    )
}
