"""Compare results against DuckDB queries over a Parquet export."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa

from tests.support.compare import assert_same_rows


def assert_equals_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns and rows as the output of ``sql``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        cursor = connection.execute(sql)
        assert result.column_names == [column[0] for column in cursor.description]
        assert_same_rows(result, cursor.fetchall())
