"""Compare two replicas of a table by checksum, without transferring their rows.

Sites cannot read each other's tables, but each can compute checksums per key range, which are
small enough to exchange. Only the ranges that differ then need a row-level comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count, struct, xxhash64, zeroifnull

from rowferry.functions.images import struct_to_json
from rowferry.functions.times import floor_div
from rowferry.tables import TableSpec


def compute_range_checksums(
    df: DataFrame, spec: TableSpec, range_width: int
) -> DataFrame:
    """Compute ``row_count`` and ``checksum`` for each range of ``range_width`` values of the first key column."""
    first_key = spec.keys[0]
    if range_width < 1 or spec.columns[first_key] == "string":
        raise ValueError(
            "checksums need a positive width and a key that begins with an integer"
        )
    # Hashing the columns directly would skip nulls, and so miss a value that moved to an adjacent column.
    row_hash = xxhash64(struct_to_json(struct(*spec.columns)))
    ranges = df.groupBy(floor_div(col(first_key), range_width).alias("range_no"))
    return ranges.agg(
        count("*").alias("row_count"), bit_xor(row_hash).alias("checksum")
    )


def compare_checksums(
    local_checksums: DataFrame, remote_checksums: DataFrame
) -> DataFrame:
    """Return ``rows_here``, ``rows_there`` and ``in_sync`` for each range that has rows in either replica."""
    return (
        local_checksums.alias("here")
        .join(remote_checksums.alias("there"), "range_no", "full")
        .select(
            "range_no",
            zeroifnull("here.row_count").alias("rows_here"),
            zeroifnull("there.row_count").alias("rows_there"),
            col("here.checksum").eqNullSafe(col("there.checksum")).alias("in_sync"),
        )
    )
