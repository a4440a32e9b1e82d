"""Queries for referential integrity across the replicated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowferry.jobs.maintenance import quarantine_orphans
from rowferry.operators import foreign_keys
from rowferry.operators.apply import merge_rows
from rowferry.operators.conflicts import resolve_conflicts
from rowferry.operators.mixed import ROW_ID_COLUMNS, MixedRows
from rowferry.plans.shop import AS_OF, SPECS, ParquetExport
from rowferry.session import checkpoint


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows after applying all pending events. A child arriving before its parent is not a violation."""
    export = ParquetExport(spark, data_dir)
    replicas = MixedRows.of(
        {spec: export.read(spec) for spec in map(foreign_keys.links_only, SPECS)}
    )
    resolved = resolve_conflicts(checkpoint(export.fresh_events()), replicas)
    orphans = foreign_keys.find_orphans(merge_rows(replicas, resolved).new_rows())
    return orphans.select(
        *ROW_ID_COLUMNS,
        "fk_column",
        "parent_table",
        col("parent_key").cast("bigint").alias("parent_id"),
    )


def dependency_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row a load wave that satisfies its foreign keys, or null if it can never be loaded."""
    return foreign_keys.assign_load_waves(ParquetExport(spark, data_dir).replicas())


def orphan_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all orphans and their descendants, and return the cascade round in which each row was removed."""
    quarantined = quarantine_orphans(
        ParquetExport(spark, data_dir).new_store(*SPECS), SPECS, AS_OF
    )
    return quarantined.withColumnRenamed("distance", "round_no")
