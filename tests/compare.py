"""Helpers for comparing a DataFrame with expected results from DuckDB or plain Python."""

from __future__ import annotations

import importlib
import importlib.util
import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame

from tickloom.catalog import QUERIES
from tickloom.sources import raw


def collect_rows(result: DataFrame | pyarrow.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps in naive UTC regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [
            v.replace(tzinfo=None) - v.utcoffset() if _is_tz_aware(v) else v
            for v in column.to_pylist()
        ]
        for column in table.columns
    ]
    return list(zip(*columns))


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries."""
    return [dict(zip(df.columns, row)) for row in collect_rows(df)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, allowing a small floating-point tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            matches
        ), f"{actual_row} != {expected_row}, in {len(actual_rows)} and {len(expected_rows)} rows"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_quantile(
    estimate: float, values: list[float], quantile: float, error: float
) -> None:
    """Assert that ``estimate`` is in ``values`` and ranks within ``error`` of ``quantile``."""
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - error) * len(values) - 1
    )


def load_reference_sql(query_name: str) -> str | None:
    """Return the DuckDB reference SQL for ``query_name``, or ``None`` if it has none."""
    module_name = QUERIES[query_name].__module__.replace(".queries", ".sql")
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


def run_sql(data_dir: str, sql: str) -> pyarrow.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in raw.TABLES:
            path = Path(raw.table_path(data_dir, name))
            files = path / "**" / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files), hive_partitioning=False).create_view(name)
        return pyarrow.table(conn.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of ``sql``."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual = actual.cast(expected.schema)
    assert_same_rows(
        collect_rows(_find_unmatched_rows(actual, expected)),
        collect_rows(_find_unmatched_rows(expected, actual)),
    )


def _find_unmatched_rows(
    table: pyarrow.Table, other_table: pyarrow.Table
) -> pyarrow.Table:
    """Return rows with no match to 11 significant digits, leaving few to compare in Python."""
    columns = ", ".join(
        (
            f"printf('%.10e', #{position})::DOUBLE"
            if field.type == "double"
            else f"#{position}"
        )
        for position, field in enumerate(table.schema, start=1)
    )
    with duckdb.connect() as conn:
        conn.register("ours", table).register("theirs", other_table)
        unmatched_sql = (
            f"SELECT {columns} FROM ours EXCEPT ALL SELECT {columns} FROM theirs"
        )
        return pyarrow.table(conn.sql(unmatched_sql))


def _get_column_types(table: pyarrow.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _is_tz_aware(value: object) -> bool:
    return isinstance(value, datetime) and value.tzinfo is not None


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point noise can't pair the wrong rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right
