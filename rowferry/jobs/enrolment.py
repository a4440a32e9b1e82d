"""Enrol existing tables in a site's store."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from rowferry.operators.enrolment import find_missing_metadata, prepare_table
from rowferry.sources.store import Store, range_partition_by_key, replace
from rowferry.tables import SERVICE_TABLES, Table

log = logging.getLogger(__name__)

_NOT_FOUND_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


class EnrolledTable(NamedTuple):
    """A stored table's definition, its source DataFrame and the columns added during enrolment."""

    table: Table
    source: DataFrame
    added_columns: list[str]


def enrol_tables(
    store: Store,
    keys_by_table: Mapping[str, Sequence[str]],
    load_table: Callable[[str], DataFrame],
    now: datetime,
) -> list[EnrolledTable]:
    """Prepare tables for replication and store them in a single commit.

    ``keys_by_table`` maps table names to their key columns, and ``load_table`` loads a table by name, like
    ``spark.table``. Service tables and tables that do not exist are skipped.
    """
    enrolled, writes = [], []
    for name, keys in keys_by_table.items():
        source_df = (
            None if name in SERVICE_TABLES else _load_if_present(load_table, name)
        )
        if source_df is None:
            log.warning("skipping %s: it is a service table or does not exist", name)
            continue
        prepared_df = prepare_table(source_df, now)
        table = Table(name, dict(prepared_df.dtypes), tuple(keys))
        enrolled.append(
            EnrolledTable(table, source_df, find_missing_metadata(source_df))
        )
        writes.append(replace(table, range_partition_by_key(table, prepared_df)))
    store.commit(*writes)
    for table, _, added_columns in enrolled:
        log.info(
            "enrolled %s; columns added: %s",
            table.name,
            ", ".join(added_columns) or "none",
        )
    return enrolled


def _load_if_present(
    load_table: Callable[[str], DataFrame], name: str
) -> DataFrame | None:
    try:
        return load_table(name)
    except AnalysisException as error:
        if error.getCondition() in _NOT_FOUND_ERRORS:
            return None
        raise
