"""Adaptive joins for large tables: estimate the other side's size and broadcast it only if it fits in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, struct

from rowferry.operators.skew import salted_join

# Session config key for the maximum in-memory size of a broadcast, in bytes.
BROADCAST_KEY_BYTES_CONF = "spark.rowferry.broadcastKeyBytes"
_DEFAULT_BROADCAST_KEY_BYTES = 64 * 2**20
# Per-entry overhead of a broadcast hash table, excluding string data.
_ENTRY_BYTES = 64

# Memory per 64-bit word of a broadcast Bloom filter, and the maximum keys per word at which it is still selective.
_BLOOM_WORD_BYTES = 32
_BLOOM_KEYS_PER_WORD = 32

# Maximum number of values to inline in an IN filter.
_MAX_IN_LIST_VALUES = 500
# Maximum number of values to inline as individual equality predicates.
_MAX_COMPARISONS = 200


def collect_if_small(df: DataFrame) -> list | None:
    """Collect a single-column DataFrame if it fits in an IN filter, else return None. Reads ``df`` up to twice."""
    return (
        [value for (value,) in df.collect()]
        if df.count() <= _MAX_IN_LIST_VALUES
        else None
    )


def build_pushdown_filters(keys_df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Build a filter for each column in ``names`` that accepts all values of the corresponding ``keys_df`` column.

    Intended for data skipping with Parquet statistics before an exact join. Small sets use equality predicates, as
    only these skip the pages between values; large sets use a min/max range. Values must be integers or strings.
    """
    # Collect strings as binary, which has the same sort order and needs no escaping.
    key_exprs = [
        f"binary(`{name}`)" if sql_type == "string" else f"`{name}`"
        for name, sql_type in keys_df.dtypes
    ]
    column_stats = keys_df.selectExpr(
        *(f"struct(count({expr}), min({expr}), max({expr}))" for expr in key_exprs)
    ).first()
    small_set_exprs = [
        expr
        for expr, (count, _, _) in zip(key_exprs, column_stats)
        if 0 < count <= _MAX_COMPARISONS
    ]
    value_sets = (
        dict(
            zip(
                small_set_exprs,
                keys_df.selectExpr(
                    *(f"collect_set({expr})" for expr in small_set_exprs)
                ).first(),
            )
        )
        if small_set_exprs
        else {}
    )

    def to_sql_literal(value: int | bytes) -> str:
        return str(value) if isinstance(value, int) else f"string(X'{value.hex()}')"

    def build_predicate(
        name: str, expr: str, count: int, min_value: int | bytes, max_value: int | bytes
    ) -> str:
        if expr not in value_sets:
            return (
                f"`{name}` >= {to_sql_literal(min_value)} and `{name}` <= {to_sql_literal(max_value)}"
                if count
                else "false"
            )
        literals = list(map(to_sql_literal, value_sets[expr]))
        return f"`{name}` in ({', '.join(literals)}) and ({' or '.join(f'`{name}` = {literal}' for literal in literals)})"

    return [
        F.expr(build_predicate(name, expr, *stats))
        for name, expr, stats in zip(names, key_exprs, column_stats)
    ]


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with and without a match in ``keys_df``, avoiding a shuffle if the keys fit in memory."""
    keys_df = keys_df.select(*keys)
    keys_df = (
        broadcast(keys_df)
        if _estimate_broadcast_size(keys_df)[1] <= _broadcast_limit(df)
        else keys_df.distinct()
    )
    return df.join(keys_df, list(keys), "left_semi"), df.join(
        keys_df, list(keys), "left_anti"
    )


def matching(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], salt_by: Sequence[str] = ()
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` on ``keys``. ``keys_df`` is read more than once.

    The join keys must have the same types on both sides and must not be null in ``df``.

    If the keys in ``keys_df`` fit in memory, ``df`` is scanned but not shuffled. Otherwise, if a Bloom filter of
    them fits, only the rows that pass it are shuffled. If ``df`` may have skewed keys, pass the columns that
    distinguish rows with the same key as ``salt_by``.
    """
    keys_df = keys_df.select(*keys)
    max_bytes = _broadcast_limit(df)
    key_count, size_bytes = _estimate_broadcast_size(keys_df)
    if size_bytes <= max_bytes:
        # Join on a single struct so that the keys are broadcast once for a union of tables, not once per table.
        key_struct = struct(*keys)
        return df.join(
            broadcast(keys_df.select(key_struct.alias("_wanted"))),
            key_struct == col("_wanted"),
            "left_semi",
        )
    words = min(key_count, max_bytes // _BLOOM_WORD_BYTES)
    if key_count <= words * _BLOOM_KEYS_PER_WORD:
        df = _apply_bloom_filter(df, keys_df, words)
    distinct_keys = never_broadcast(keys_df.distinct())
    if salt_by:
        return salted_join(df, distinct_keys, keys, "left_semi", salt_by)
    return df.join(distinct_keys, list(keys), "left_semi")


def adaptive_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Left join to a usually small ``lookup_df``, broadcasting it if it fits and using ``salted_join`` otherwise."""
    _, size_bytes = _estimate_broadcast_size(lookup_df)
    if size_bytes <= _broadcast_limit(df):
        return df.join(broadcast(lookup_df), list(keys), "left")
    return salted_join(df, lookup_df, keys, "left", salt_by)


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast. Spark underestimates columns stored alongside a variant."""
    return df.hint("merge")


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            BROADCAST_KEY_BYTES_CONF, str(_DEFAULT_BROADCAST_KEY_BYTES)
        )
    )


def _estimate_broadcast_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated broadcast size in bytes of a narrow DataFrame of strings and numbers."""
    concat_expr = f"concat_ws('', {', '.join(df.columns)})"
    row_count, size_bytes = df.selectExpr(
        "count(*)", f"sum(2L * octet_length({concat_expr}) + {_ENTRY_BYTES})"
    ).first()
    return row_count, size_bytes or 0


def _apply_bloom_filter(df: DataFrame, keys_df: DataFrame, words: int) -> DataFrame:
    """Return rows matching ``keys_df``, plus some false positives. Each key hashes to three bits of one word."""
    hash_expr = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = F.expr(f"pmod(shiftright({hash_expr}, 18), {words})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
