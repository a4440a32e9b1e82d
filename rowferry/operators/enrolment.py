"""Prepare existing tables for replication."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from rowferry.tables import METADATA_COLUMNS


def find_missing_metadata(df: DataFrame) -> list[str]:
    """Return the replication metadata columns missing from ``df``."""
    return [name for name in METADATA_COLUMNS if name not in df.columns]


def with_metadata(df: DataFrame) -> DataFrame:
    """Cast the replication metadata columns to their expected types, adding missing ones as null."""
    missing_columns = find_missing_metadata(df)
    return df.withColumns(
        {
            name: (lit(None) if name in missing_columns else col(name)).cast(sql_type)
            for name, sql_type in METADATA_COLUMNS.items()
        }
    )


def prepare_table(df: DataFrame, now: datetime) -> DataFrame:
    """Add the replication metadata columns, filling null ``version`` with 1 and null ``updated_at`` with ``now``."""
    return with_metadata(df).withColumns(
        {
            "version": coalesce("version", lit(1)),
            "updated_at": coalesce("updated_at", lit(now)),
        }
    )


def check_readiness(
    df: DataFrame, table_name: str, keys: Sequence[str], enrolled: bool
) -> DataFrame:
    """Return a one-row readiness report covering metadata columns, null versions, and null or duplicate keys."""
    missing_columns = find_missing_metadata(df)
    counts_per_key = (
        with_metadata(df)
        .groupBy(*keys)
        .agg(
            count("*").alias("_rows"), count_if(isnull("version")).alias("_unversioned")
        )
    )
    keys_not_null = reduce(and_, map(isnotnull, keys))
    null_versions = (
        lit(None).cast("bigint")
        if "version" in missing_columns
        else zeroifnull(F.sum("_unversioned"))
    )
    counts = counts_per_key.agg(
        zeroifnull(F.sum("_rows")).alias("row_count"),
        zeroifnull(F.sum(when(~keys_not_null, col("_rows")))).alias("null_keys"),
        count_if(keys_not_null & (col("_rows") > 1)).alias("repeated_keys"),
        null_versions.alias("null_versions"),
    )
    violation_count = col("null_keys") + col("repeated_keys") + col("null_versions")
    return counts.select(
        lit(table_name).alias("table_name"),
        lit(enrolled).alias("enrolled"),
        *(
            lit(column not in missing_columns).alias(f"has_{column}")
            for column in METADATA_COLUMNS
        ),
        "*",
        (lit(False) if missing_columns else violation_count == 0).alias("ready"),
    )
