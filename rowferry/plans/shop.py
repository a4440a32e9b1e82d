"""Replicated table specs for the shop site, and helpers for reading its Parquet export."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from rowferry.functions.images import row_name
from rowferry.operators.apply import CHANGE_COLUMNS, extract_changes
from rowferry.operators.decode import decode_and_validate, is_valid
from rowferry.operators.dedup import dedup_processed, received_events
from rowferry.operators.frames import ensure_parallelism, union_all
from rowferry.operators.mixed import MixedRows
from rowferry.session import new_scratch_path
from rowferry.settings import ConsumerSettings, PublisherSettings, fixed_clock
from rowferry.sources.store import Store, adopt, append
from rowferry.sources.topics import FolderTopics
from rowferry.tables import (
    LEDGER,
    MESSAGES,
    METADATA_COLUMNS,
    PERIODIC,
    POSITION,
    Table,
    TableSpec,
)

SITE, PEER = "contour_a", "contour_b"
PUBLISHER = PublisherSettings(contour=SITE, database="main_db")
CONSUMER = ConsumerSettings(contour=SITE, group=SITE)

# Timestamps of the export and of the users backup. The topics' history starts at the backup time.
AS_OF = datetime(2024, 1, 31, tzinfo=UTC)
BACKED_UP_AT = datetime(2024, 1, 23, tzinfo=UTC)
CLOCK = fixed_clock(AS_OF)

_MONEY = "decimal(14,2)"

USERS = TableSpec(
    "users",
    {
        "id": "bigint",
        "name": "string",
        "email": "string",
        "balance": _MONEY,
        "referrer_id": "bigint",
        **METADATA_COLUMNS,
    },
    foreign_keys={"referrer_id": "users"},
    amount_column="balance",
)

ORDERS = TableSpec(
    "orders",
    {
        "id": "bigint",
        "user_id": "bigint",
        "status": "string",
        "total": _MONEY,
        "tags": "array<string>",
        "shipping": "struct<city:string,postcode:string>",
        "note": "string",
        **METADATA_COLUMNS,
    },
    foreign_keys={"user_id": "users"},
    amount_column="total",
)

ORDER_ITEMS = TableSpec(
    "order_items",
    {
        "order_id": "bigint",
        "item_id": "bigint",
        "product_id": "bigint",
        "quantity": "bigint",
        "price": _MONEY,
        **METADATA_COLUMNS,
    },
    keys=("order_id", "item_id"),
    foreign_keys={"order_id": "orders", "product_id": "products"},
    amount_column="price",
)

PRODUCTS = TableSpec(
    "products",
    {
        "id": "bigint",
        "title": "string",
        "price": _MONEY,
        "description": "string",
        "deleted_at": "timestamp",
        **METADATA_COLUMNS,
    },
    mode=PERIODIC,
    amount_column="price",
    soft_delete_column="deleted_at",
)

TRIGGER_SPECS = (USERS, ORDERS, ORDER_ITEMS)
SPECS = (*TRIGGER_SPECS, PRODUCTS)
USERS_BACKUP = Table("app_users_backup", USERS.columns, USERS.keys)


@dataclass(frozen=True)
class ParquetExport:
    """A read-only directory with one Parquet dataset per table. Jobs write to their own stores."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return a table's path. Replicated tables are prefixed with ``app_``."""
        prefix = "app_" if any(name == spec.name for spec in SPECS) else ""
        return f"{self.folder}/{prefix}{name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(table.schema).parquet(self.path(table.name))

    def read_to_parse(self, table: Table) -> DataFrame:
        """Read a table containing JSON, repartitioning it if it is small so that parsing runs in parallel."""
        return ensure_parallelism(self.read(table), table.keys[-1])

    def read_undeclared(self, name: str) -> DataFrame:
        """Read a table by name, inferring its schema."""
        return self.spark.read.parquet(self.path(name))

    def replicas(self) -> MixedRows:
        """Return the rows of all replicated tables."""
        return MixedRows.of({spec: self.read(spec) for spec in SPECS})

    def events(self) -> DataFrame:
        """Decode and validate all messages."""
        return decode_and_validate(self.read_to_parse(MESSAGES), SPECS)

    def valid_events(self) -> DataFrame:
        """Return valid events from all sites, including duplicate deliveries."""
        return self.events().filter(is_valid())

    def received_events(self) -> DataFrame:
        """Return valid events from other sites, including duplicate deliveries."""
        return received_events(self.read_to_parse(MESSAGES), SPECS, SITE)

    def fresh_events(self, *columns: str) -> DataFrame:
        """Return this site's unprocessed events with ``columns``, defaulting to those needed to apply them."""
        selected_columns = dict.fromkeys(
            (*POSITION, "event_id", *(columns or CHANGE_COLUMNS))
        )
        return dedup_processed(
            self.received_events().select(*selected_columns), self.read(LEDGER)
        )

    def fresh_changes(self, spec: TableSpec, *extra_columns: str) -> DataFrame:
        """Return the unprocessed changes for one table, with any ``extra_columns``."""
        return extract_changes(
            [spec], self.received_events(), self.read(LEDGER), extra_columns
        )

    def new_store(self, *tables: Table) -> Store:
        """Create a store in the shared directory, seeded with ``tables`` from the export."""
        store = Store(self.spark, new_scratch_path(self.spark, "store"))
        if tables:
            store.commit(*(adopt(table, self.path(table.name)) for table in tables))
        return store

    def copied_store(self, *tables: Table) -> Store:
        """Create a store with copies of ``tables``, partitioned by day as if the site had committed them."""
        store = self.new_store()
        store.commit(*(append(table, self.read(table)) for table in tables))
        return store

    def new_topics(self, retained: bool = False) -> FolderTopics:
        """Create topics in the shared directory, seeded with the export's messages if ``retained`` is true."""
        return FolderTopics(self.new_store(MESSAGES) if retained else self.new_store())


def summarize_replicas(store: Store) -> DataFrame:
    """Union all replicated tables into a common schema: row identifier, replication metadata and amount."""
    snapshot = store.snapshot()
    return union_all(
        snapshot.read(spec).select(
            *row_name(spec), *METADATA_COLUMNS, col(spec.amount_column).alias("amount")
        )
        for spec in SPECS
    )


def flatten_order_details() -> list[Column | str]:
    """Return flattened order columns, with tags joined by ``|`` and shipping split into city and postcode."""
    tags = array_join("tags", "|").alias("tags")
    return [
        "user_id",
        "status",
        "total",
        tags,
        "shipping.city",
        "shipping.postcode",
        "note",
    ]
