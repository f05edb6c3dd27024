"""Check physical plans for scalability: column pruning, predicate pushdown and shuffle counts."""

from __future__ import annotations

import re

import pytest

from tests.compare import get_physical_plan
from tickloom.catalog import QUERIES
from tickloom.functions import ticks
from tickloom.sources import messages, raw


def listed(plan: str, field_name: str) -> str:
    return " ".join(re.findall(rf"^{field_name}: (.*)$", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("symbols", "symbol"),
        ("symbol_stats", "symbol vwap"),
        ("vwap_by_symbol", "symbol price trade_size"),
        ("trade_metrics", "symbol price trade_size event_time"),
        ("rolling_averages", "symbol window_start processed_at vwap"),
        (
            "metrics_reconciliation",
            "symbol window_start processed_at trade_count event_time",
        ),
        ("offset_gaps", "partition_id msg_offset broker_time"),
    ],
)
def test_unused_columns_are_pruned(spark, data_dir, name, columns):
    read_schema = listed(
        get_physical_plan(QUERIES[name](spark, data_dir)), "ReadSchema"
    )
    assert set(re.findall(r"(\w+):", read_schema)) == set(columns.split())


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("stg_trades", "GreaterThan(price,0.0)"),
        ("performance_by_symbol", "EqualTo(symbol,QZVX)"),
        ("recent_performance", "GreaterThanOrEqual(window_start,"),
        ("freshness_check", "GreaterThanOrEqual(loaded_at,"),
    ],
)
def test_filters_are_pushed_down(spark, data_dir, name, condition):
    assert condition in listed(
        get_physical_plan(QUERIES[name](spark, data_dir)), "PushedFilters"
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stg_trade_metrics", 0),
        ("anomaly_flags", 0),
        ("trade_metrics", 1),
        ("ohlcv_bars", 2),
    ],
)
def test_plan_has_expected_shuffle_count(spark, data_dir, name, shuffles):
    plan = get_physical_plan(QUERIES[name](spark, data_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles


def test_filtering_decoded_ticks_parses_each_message_once(spark, data_dir):
    trades = messages.decode_trades(raw.trade_messages(spark, data_dir))
    assert (
        get_physical_plan(trades.filter(ticks.is_timed_trade())).count("from_json") == 1
    )
