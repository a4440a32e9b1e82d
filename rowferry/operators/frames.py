"""DataFrame utilities shared by the other operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    get,
    inline,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from rowferry.functions.json_limits import (
    truncate_to_max_depth,
    may_exceed_max_depth,
    truncate_field_names,
)
from rowferry.functions.reuse import built_once
from rowferry.tables import struct_type

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    # By default the parser rejects very long strings and numbers, and deep nesting.
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .filter("false")
    )


def create_literal_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from driver-side strings and numbers without running Python on the executors."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps([dict(zip(row_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )


def ensure_parallelism(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition a scan across all cores before parsing, if it has at most half as many partitions as cores.

    A larger scan is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_column)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column behind a predicate pushdown barrier, so that it is evaluated once per row.

    Catalyst inlines a column's expression into every filter that it pushes below the projection. It
    cannot inline the output of a generator, so the value is wrapped in a single-element ``explode``.
    """
    return df.withColumn(name, value).withColumn(name, expr(f"explode(array({name}))"))


def with_parsed_json(
    df: DataFrame, name: str, text: str, fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse the JSON column ``text`` into column ``name``, as a struct of ``fields`` if given, else as a variant.

    The result is null unless the input is exactly one strict JSON value of that type. Spark stops reading after
    the first value and would accept trailing content. To detect this, the input is parsed as the first element of
    an array, and is accepted only if the second element is a sentinel containing the input's hash.

    Arrays and objects at ``json_limits.MAX_DEPTH`` are emptied. In that case the full input is also included as a
    field that the parser skips, which validates its syntax without recursion.
    """
    parsed, value = _strict_json_columns(
        name, text, struct_type({**fields, "_seal": "string"}) if fields else "variant"
    )
    return with_pushdown_barrier(df, name, parsed).withColumn(name, value)


@built_once
def _strict_json_columns(
    name: str, text: str, element_type: str
) -> tuple[Column, Column]:
    checksum = xxhash64(text).cast("string")
    sanitized = truncate_field_names(col(text))
    deep_prefix = concat(
        lit('{"whole":['),
        sanitized,
        lit('],"list":['),
        truncate_to_max_depth(sanitized),
    )
    prefix = when(may_exceed_max_depth(col(text)), deep_prefix).otherwise(
        concat(lit('{"list":['), sanitized)
    )
    wrapped_json = concat(prefix, lit(',{"_seal":"'), checksum, lit('"}]}'))
    value, sentinel = (get(f"{name}.list", index) for index in range(2))
    parsed_checksum = (
        try_variant_get(sentinel, "$._seal", "string")
        if element_type == "variant"
        else sentinel["_seal"]
    )
    return (
        from_json(
            wrapped_json,
            f"list array<{element_type}>, corrupt string",
            _STRICT_JSON_OPTIONS,
        ),
        when(isnull(f"{name}.corrupt") & (parsed_checksum == checksum), value),
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the smallest ``order_by`` value for each key, plus any ``extra_aggs``.

    Each task partially aggregates its rows before the shuffle, so hot keys do not cause skew.
    """
    non_key_struct = struct(*(name for name in df.columns if name not in keys))
    first_rows = df.groupBy(*keys).agg(
        min_by(non_key_struct, order_by).alias("_first"), *extra_aggs
    )
    return first_rows.select(*keys, "_first.*", *first_rows.columns[len(keys) + 1 :])


def with_rank(report: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``rank_no`` to a small report, e.g. one row per table. Use ``numbering.assign_row_numbers`` at scale."""
    return report.withColumn("rank_no", row_number().over(Window.orderBy(*order_by)))


def top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with their ``rank_no``. Each task keeps only ``n`` rows."""
    return with_rank(df.orderBy(*order_by).limit(n), *order_by)
