"""Load a site's tables, settings and storage locations from its configuration file."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from string import Template
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rowferry.jobs.consumer import Consumer
from rowferry.jobs.migration import get_current_specs
from rowferry.jobs.publisher import Publisher
from rowferry.operators.decode import decode_and_validate
from rowferry.operators.dedup import received_events
from rowferry.operators.mixed import MixedRows
from rowferry.settings import (
    REPLICATION_WRITER,
    ConsumerSettings,
    PublisherSettings,
    RetryPolicy,
)
from rowferry.sources.jdbc import Database
from rowferry.sources.kafka import KafkaTopics
from rowferry.sources.outbox import read_outbox
from rowferry.sources.store import Store
from rowferry.sources.topics import FolderTopics, Topics
from rowferry.tables import METADATA_COLUMNS, TableSpec

_REQUIRED_KEYS = {"contour", "database", "store", "topics", "tables"}
_OPTIONAL_KEYS = {"replication_writer", "publisher", "consumer", "retry", "jdbc"}


@dataclass(frozen=True)
class Site:
    """The resources and settings shared by a site's jobs."""

    store: Store
    topics: Topics
    specs: tuple[TableSpec, ...]
    publisher: Publisher
    consumer: Consumer
    replication_writer: str = REPLICATION_WRITER
    jdbc: Database | None = None

    @property
    def spark(self) -> SparkSession:
        """The Spark session used by the site's jobs."""
        return self.store.spark

    @property
    def contour(self) -> str:
        """The name of the site."""
        return self.consumer.settings.contour

    def spec(self, name: str) -> TableSpec:
        """Look up a table spec by name."""
        for spec in self.specs:
            if spec.name == name:
                return spec
        raise ValueError(f"the table {name} is not declared")

    def database(self) -> Database:
        """Return the site's JDBC database."""
        if self.jdbc is None:
            raise ValueError("the configuration has no [jdbc] section")
        return self.jdbc

    def outbox(self) -> DataFrame:
        """Read the outbox from the latest snapshot."""
        return read_outbox(self.store.snapshot())

    def replicas(self) -> MixedRows:
        """Read all replicated tables from a single snapshot."""
        snapshot = self.store.snapshot()
        return MixedRows.of({spec: snapshot.read(spec) for spec in self.specs})

    def messages(self) -> DataFrame:
        """Read the retained messages from the subscribed topics."""
        return self.topics.read(self.consumer.settings.topics)

    def events(self) -> DataFrame:
        """Decode and validate the retained messages from the subscribed topics."""
        return decode_and_validate(self.messages(), self.specs)

    def received_events(self) -> DataFrame:
        """Return the valid events received from other sites."""
        return received_events(self.messages(), self.specs, self.contour)


def load_site(spark: SparkSession, path: str) -> Site:
    """Load a TOML config like ``examples/site.toml``. Raise ``ValueError`` for missing, unknown or invalid settings."""
    config = _expand_env_vars(tomllib.loads(Path(path).read_text()))
    if missing := _REQUIRED_KEYS - set(config):
        raise ValueError(f"{path} lacks {sorted(missing)}")
    if unknown := set(config) - _REQUIRED_KEYS - _OPTIONAL_KEYS:
        raise ValueError(f"{path} has the unknown settings {sorted(unknown)}")
    try:
        return _build_site(spark, config)
    except TypeError as error:
        raise ValueError(f"{path}: {error}") from error


def _expand_env_vars(value: Any) -> Any:
    """Recursively expand ``${NAME}`` from the environment, so that passwords can stay out of the config file."""
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if isinstance(value, list):
        return tuple(map(_expand_env_vars, value))
    try:
        return (
            Template(value).substitute(os.environ) if isinstance(value, str) else value
        )
    except KeyError as error:
        raise ValueError(f"the environment variable {error} is not set") from error


def _build_site(spark: SparkSession, config: Mapping[str, Any]) -> Site:
    specs = tuple(
        _build_table_spec(name, **settings)
        for name, settings in config["tables"].items()
    )
    if not specs:
        raise ValueError("at least one table must be declared")
    contour = config["contour"]
    store = Store(spark, config["store"])
    topics = _build_topics(spark, **config["topics"])
    specs, writer = get_current_specs(store.snapshot(), specs), config.get(
        "replication_writer", REPLICATION_WRITER
    )
    publisher_settings = PublisherSettings(
        contour, config["database"], **config.get("publisher", {})
    )
    consumer_defaults = {
        "group": contour,
        "topics": tuple(dict.fromkeys(spec.topic_name for spec in specs)),
    }
    retry = RetryPolicy(**config.get("retry", {}))
    consumer_settings = ConsumerSettings(
        contour, **{**consumer_defaults, **config.get("consumer", {})}, retry=retry
    )
    return Site(
        store,
        topics,
        specs,
        Publisher(store, topics, specs, publisher_settings),
        Consumer(store, specs, consumer_settings, announce_to=topics),
        writer,
        _build_database(spark, writer, **config["jdbc"]) if "jdbc" in config else None,
    )


def _build_database(
    spark: SparkSession, writer: str, properties: Mapping | None = None, **settings: Any
) -> Database:
    """Build a ``Database`` with ``writer`` as its application name, so that capture triggers skip replicated writes."""
    return Database(
        spark, properties={"ApplicationName": writer, **(properties or {})}, **settings
    )


def _build_table_spec(
    name: str, columns: Mapping[str, str], **settings: Any
) -> TableSpec:
    return TableSpec(name, {**columns, **METADATA_COLUMNS}, **settings)


def _build_topics(
    spark: SparkSession, folder: str | None = None, **settings: Any
) -> Topics:
    return (
        KafkaTopics(spark, **settings)
        if folder is None
        else FolderTopics(Store(spark, folder), **settings)
    )
