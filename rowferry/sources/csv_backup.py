"""Lossless CSV backups of a table, in PostgreSQL's ``COPY ... CSV HEADER`` dialect.

Nulls are written as empty fields and empty strings as a pair of quotes; embedded quotes are escaped by doubling.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit, raise_error, when

from rowferry.functions.times import TIMESTAMP_FORMAT_OPTIONS
from rowferry.session import checkpoint
from rowferry.tables import Table

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    # With line separator auto-detection, the reader would normalize line endings inside quoted strings.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, table: Table, path: str) -> None:
    """Write the declared columns of ``df`` to a new directory of CSV files."""
    df.select(*table.stored_columns).write.options(
        **_CSV_OPTIONS, **TIMESTAMP_FORMAT_OPTIONS
    ).csv(path)


def read_csv(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read CSV files with the declared schema, failing eagerly on an invalid header or malformed field."""
    bool_columns = [
        name for name, sql_type in table.stored_columns.items() if sql_type == "boolean"
    ]
    csv_table = Table(
        table.name,
        {**table.stored_columns, **dict.fromkeys(bool_columns, "string")},
        table.keys,
    )
    reader = spark.read.schema(csv_table.schema).options(
        **_CSV_OPTIONS,
        multiLine="true",
        mode="FAILFAST",
        enforceSchema="false",
        unescapedQuoteHandling="RAISE_ERROR",
        timeZone="UTC",
        # Use a random sentinel, because the default would turn empty strings into nulls.
        nullValue=uuid.uuid4().hex,
    )
    return checkpoint(
        reader.csv(path).withColumns(
            {name: _parse_boolean(name) for name in bool_columns}
        )
    )


def _parse_boolean(column_name: str) -> Column:
    """Parse a boolean column, also accepting ``t`` and ``f``, which Spark's CSV reader rejects."""
    value = col(column_name).try_cast("boolean")
    parse_error = raise_error(
        concat(lit(f"{column_name} holds no boolean: "), column_name)
    )
    return when(isnull(column_name) | isnotnull(value), value).otherwise(parse_error)
