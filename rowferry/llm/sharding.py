"""Seeded two-pass external shuffle into shards balanced by row count, using only Spark SQL functions.

The first pass uses a seeded hash to partition rows into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniform permutation of all rows
(Rao, 1961; Sandelius, 1962), which is then split into shards. Each row crosses the network once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from rowferry.llm.corpus import broadcast_if_small, group_count, get_shuffle_partitions
from rowferry.operators.numbering import with_running_totals
from rowferry.session import stage_as_parquet

# Only rows with duplicate keys can push a bucket past this multiple of its target size.
_BUCKET_OVERFLOW_FACTOR = 4


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id", "text"),
    bucket_rows: int = 1024,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's 0-based position in its shard. Shard sizes differ by at most one row.

    The result depends on ``seed``, ``bucket_rows`` and ``key_columns``, not on input order or partitioning. Nulls are
    treated as ordinary key values. Rows with duplicate keys each get their own slot, and are salted by input position
    into sub-buckets if their bucket overflows. Empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    n_rows = df.count()
    bucketed, bucket_sizes = _assign_buckets(
        df.drop("shard", "slot"),
        key_columns,
        seed,
        group_count(n_rows, bucket_rows),
        bucket_rows,
    )
    bucket_ends = with_running_totals(
        bucket_sizes, ["bucket", "lane"], {"end": col("size")}
    )
    # Repartition explicitly: these rows are so small that Spark would compute every permutation in a single task.
    permutations = bucket_ends.repartition(
        get_shuffle_partitions(df), "bucket", "lane"
    ).select(
        "bucket",
        "lane",
        (col("end") - col("size")).alias("before"),
        fisher_yates(col("size"), xxhash64(lit(seed), "bucket", "lane")).alias(
            "permutation"
        ),
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("bucket", "lane").orderBy("hash")) - 1
    )
    sharded = (
        bucketed.withColumn("arrival", index_in_bucket)
        .join(permutations.hint("merge"), ["bucket", "lane"])
        .select(
            "row",
            (col("before") + col("permutation")[col("arrival")]).alias("position"),
        )
        .withColumn("shard", expr(f"int(position * {shards} div {max(n_rows, 1)}L)"))
    )
    slot = expr(f"position - (shard * {n_rows}L + {shards - 1}) div {shards}")
    return sharded.select("row.*", "shard", slot.alias("slot"))


def write_shards(df: DataFrame, path: str, shards: int, seed: int = 0) -> DataFrame:
    """Write shuffled documents to a new Parquet dataset, partitioned by shard and sorted by slot, and read it back."""
    shuffled = shuffle_into_shards(df, shards, seed)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(shuffled.schema).parquet(path)


def fisher_yates(size: Column, seed: Column) -> Column:
    """Return a uniform random permutation of 0 to ``size - 1``. ``size`` must be at least 1.

    Uses the inside-out variant: step ``i`` writes ``i`` at a random index and appends the value it replaces.
    """

    def swap_step(acc: Column, i: Column) -> Column:
        swap_index = pmod(xxhash64(seed, i), i + 1).cast("int")
        prefix = F.slice(acc, 1, swap_index)
        suffix = F.slice(acc, swap_index + 2, i)
        return concat(prefix, array(i), suffix, F.slice(acc, swap_index + 1, 1))

    return aggregate(
        sequence(lit(0), size.cast("int") - 1), array().cast("array<int>"), swap_step
    )


def _assign_buckets(
    df: DataFrame,
    key_columns: Sequence[str],
    seed: int,
    n_buckets: int,
    bucket_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with ``bucket`` and ``lane`` assigned, and the ``size`` of each (bucket, lane) group.

    ``lane`` is a salt that splits oversized buckets. It is 0 for all other buckets.
    """
    # xxhash64 skips nulls, so also hash a null flag for each key column.
    key_hash = xxhash64(
        lit(seed), *key_columns, *(col(name).isNull() for name in key_columns)
    )
    bucketed = df.select(
        struct("*").alias("row"), key_hash.alias("hash"), lit(0).alias("lane")
    )
    bucketed = bucketed.withColumn("bucket", pmod("hash", lit(n_buckets)))
    bucket_sizes = _count_bucket_rows(bucketed)
    oversized_buckets = bucket_sizes.filter(
        col("size") > _BUCKET_OVERFLOW_FACTOR * bucket_rows
    )
    if oversized_buckets.isEmpty():
        return bucketed, bucket_sizes
    salt_counts = broadcast_if_small(
        oversized_buckets.select(
            "bucket", ceil(col("size") / bucket_rows).alias("lanes")
        )
    )
    with_salt_hash = bucketed.withColumn(
        "lane", xxhash64(lit(seed), monotonically_increasing_id())
    )
    salted = with_salt_hash.join(salt_counts, "bucket", "left").withColumn(
        "lane", pmod("lane", coalesce("lanes", lit(1)))
    )
    # The salt is non-deterministic, so materialise it to keep task retries consistent with the counted sizes.
    bucketed = stage_as_parquet(salted.drop("lanes"))
    return bucketed, _count_bucket_rows(bucketed)


def _count_bucket_rows(bucketed: DataFrame) -> DataFrame:
    return stage_as_parquet(
        bucketed.groupBy("bucket", "lane").agg(count("*").alias("size"))
    )
