"""Hot key detection and salted joins for skewed data.

Keys are hashed into a fixed number of slots and rows are counted per slot, so the aggregation shuffles and
collects a bounded number of rows regardless of key cardinality. Which slots are classified as hot affects only
how work is distributed, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, lit, pmod, sequence, when

NUM_HASH_SLOTS = 65_536

# Session config: keys at or below this row count are never split.
HOT_KEY_ROWS_CONF = "spark.rowferry.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 10_000
# A slot must also exceed this multiple of the average row count to be split.
_SKEW_FACTOR = 4
# Splits are hash-partitioned across tasks, so several per task are needed to balance the load.
_SPLITS_PER_TASK = 8


def _hash_slot_sql(keys: Sequence[str]) -> str:
    return f"int(pmod(xxhash64({', '.join(keys)}), {NUM_HASH_SLOTS}))"


def hash_slot(keys: Sequence[str]) -> Column:
    """Return the hash slot of each row's key."""
    return expr(_hash_slot_sql(keys))


@dataclass(frozen=True)
class HotKeys:
    """The hot hash slots of a DataFrame, with their total row count and the number of splits per slot."""

    keys: Sequence[str]
    rows: int
    parts: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.parts)

    def is_hot(self) -> Column:
        """Return whether each row's key hashes to a hot slot."""
        return self._lies_in(self.parts)

    def part_count(self) -> Column:
        """Return the number of splits for each row's key."""
        cases = (
            when(
                self._lies_in(
                    slot
                    for slot, slot_splits in self.parts.items()
                    if slot_splits == num_splits
                ),
                num_splits,
            )
            for num_splits in set(self.parts.values())
        )
        return coalesce(*cases, lit(1))

    def _lies_in(self, slots: Iterable[int]) -> Column:
        return expr(f"{_hash_slot_sql(self.keys)} in ({', '.join(map(str, slots))})")


def max_hot_key_splits(spark: SparkSession) -> int:
    """Return the maximum number of splits for a hot key: several per core, clamped between 256 and 8,192."""
    return min(
        max(256, _SPLITS_PER_TASK * spark.sparkContext.defaultParallelism), 8_192
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], at_most: float = math.inf
) -> HotKeys:
    """Find slots too large for one task. Skip the scan if the row count bound ``at_most`` is within the threshold."""
    min_rows = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))
    )
    counts = (
        dict(
            df.groupBy(hash_slot(keys)).count().filter(f"count > {min_rows}").collect()
        )
        if at_most > min_rows
        else {}
    )
    threshold = max(min_rows, _SKEW_FACTOR * sum(counts.values()) / NUM_HASH_SLOTS)
    hot_counts = {slot: count for slot, count in counts.items() if count > threshold}
    tasks_by_slot = {
        slot: 2 ** math.ceil(math.log2(count / threshold))
        for slot, count in hot_counts.items()
    }
    max_splits = max_hot_key_splits(df.sparkSession)
    splits_by_slot = {
        slot: min(max_splits, _SPLITS_PER_TASK * num_tasks)
        for slot, num_tasks in tasks_by_slot.items()
    }
    return HotKeys(keys, sum(hot_counts.values()), splits_by_slot)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: Sequence[str],
    at_most: float = math.inf,
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` with one or a few rows per key, salting the hot keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``salt_by`` names columns that distinguish
    rows with the same join key. ``df`` is evaluated twice, so it should be a scan or a checkpoint, unless
    ``at_most``, an upper bound on its row count, is small enough to skip hot key detection.
    """
    hot_keys = find_hot_keys(df, keys, at_most)
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)
    salted = df.withColumn("_salt", pmod(F.hash(*salt_by), hot_keys.part_count()))
    exploded_lookup = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), hot_keys.part_count() - 1))
    )
    return salted.join(exploded_lookup, [*keys, "_salt"], how).drop("_salt")
