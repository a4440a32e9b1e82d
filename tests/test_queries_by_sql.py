"""Compare each query that has a SQL equivalent with the result of running that SQL in DuckDB."""

from __future__ import annotations

import pytest

from rowferry.plans.catalog import equivalent_sql
from tests.support.sql import assert_equals_sql


@pytest.mark.parametrize("query", equivalent_sql())
def test_query_matches_equivalent_sql(query, result, data_dir):
    assert_equals_sql(result, equivalent_sql()[query], data_dir)
