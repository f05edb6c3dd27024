"""Tests for the sort order, parameters and JSON responses of serving lookups."""

from __future__ import annotations

import json

import pytest

from tests.compare import collect_records, collect_rows, run_sql, load_reference_sql
from tickloom.plans.models import sql as models_sql
from tickloom.plans.models.queries import build_models
from tickloom.plans.serving import queries
from tickloom.plans.serving.lookups import SymbolNotFound


@pytest.fixture(scope="module")
def marts_dir(spark, awkward_dir, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("marts"))
    build_models(spark, awkward_dir, folder)
    return folder


@pytest.mark.parametrize("query", [queries.symbols, queries.latest_trades])
def test_raw_trade_lookups_return_sorted_rows(spark, awkward_dir, query):
    expected = run_sql(awkward_dir, load_reference_sql(query.__name__))
    assert collect_rows(query(spark, awkward_dir)) == collect_rows(expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.recent_performance,
        queries.performance_by_symbol,
        queries.recent_anomalies,
    ],
)
def test_mart_lookups_return_sorted_rows_without_raw_tables(
    spark, awkward_dir, marts_dir, query
):
    expected = run_sql(awkward_dir, load_reference_sql(query.__name__))
    assert collect_rows(
        query(spark, "no such folder", marts_dir=marts_dir)
    ) == collect_rows(expected)


def test_symbol_parameter_is_safe_from_sql_injection(spark, awkward_dir, marts_dir):
    def lookup_symbol(symbol: str, required: bool = False) -> set[str]:
        df = queries.performance_by_symbol(
            spark, awkward_dir, symbol, required, marts_dir
        )
        return {row.symbol for row in df.collect()}

    assert lookup_symbol("o'q\"\\", required=True) == {"O'Q\"\\"}
    assert lookup_symbol("a' OR '1' = '1") == set()
    with pytest.raises(SymbolNotFound, match="No data found for ZZZ"):
        lookup_symbol("zzz", required=True)


def test_performance_responses_contain_latest_mart_rows(spark, any_dir):
    sorted_mart = run_sql(
        any_dir, f"{models_sql.MART_SYMBOL_PERFORMANCE} ORDER BY hour DESC"
    )
    mart_rows = [row | {"hour": str(row["hour"])} for row in sorted_mart.to_pylist()]
    responses = collect_rows(queries.performance_responses(spark, any_dir))
    assert len(responses) == run_sql(any_dir, "FROM tracked_symbols").num_rows
    for symbol, status, row_count, body in responses:
        expected_rows = [row for row in mart_rows if row["symbol"] == symbol.upper()][
            :24
        ]
        not_found_body = {"detail": f"No data found for {symbol.upper()}"}
        assert (status, row_count) == (
            200 if expected_rows else 404,
            len(expected_rows),
        )
        assert json.loads(body) == (expected_rows or not_found_body)


def test_latest_trade_responses_match_reference_sql(spark, any_dir):
    latest_by_symbol = {
        row["symbol"]: row
        for row in run_sql(any_dir, load_reference_sql("latest_trades")).to_pylist()
    }
    for response in collect_records(queries.latest_trade_responses(spark, any_dir)):
        expected = latest_by_symbol.get(response["symbol"].upper())
        assert response["status"] == (200 if expected else 404)
        if expected:
            expected_json = json.dumps(
                expected, default=lambda ts: ts.isoformat(" ", "microseconds")
            )
            assert json.loads(response["body"]) == json.loads(expected_json)
