"""Compare corpus queries with their DuckDB reference SQL on realistic tables."""

from __future__ import annotations

import duckdb
import pyarrow
import pytest

from tests.compare import assert_same_rows, collect_rows
from tickloom.llm import queries, sql
from tickloom.sources.raw import table_path


@pytest.mark.parametrize("query", [queries.benchmark_overlap, queries.near_duplicates])
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = pyarrow.table(conn.sql(getattr(sql, query.__name__.upper())))
    result = query(spark, data_dir).toArrow()
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_same_rows(collect_rows(result), collect_rows(expected))
