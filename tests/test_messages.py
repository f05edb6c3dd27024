"""Tests for serialization and topics. Payloads are synthetic; most are deliberately malformed."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.compare import assert_same_rows, collect_records, collect_rows
from tests.rows import at, make_messages_df, to_json_payload, trade, make_trades_df
from tickloom.plans.upkeep.queries import publish_ticks
from tickloom.sources import messages, raw, schemas, topics

VALID_TRADE = trade("14:30:00.123456", 10.5, 3)


def decode_payloads(spark, payloads) -> list[dict]:
    ticks = messages.decode(
        make_messages_df(spark, payloads), schemas.TRADE, ["msg_offset"]
    )
    return collect_records(ticks.orderBy("msg_offset").drop("msg_offset"))


def test_invalid_field_does_not_affect_other_fields(spark):
    cases = [
        ("price", 7, 7.0),
        ("price", "10.5", None),
        ("price", "Infinity", None),
        ("price", True, None),
        ("price", {"nested": [1]}, None),
        ("trade_size", -(2**31), -(2**31)),
        ("trade_size", 2**31, None),
        ("trade_size", 1.5, None),
        ("trade_size", "3", None),
        ("trade_size", [3], None),
        ("symbol", ' ａ"\\\n', ' ａ"\\\n'),
        ("symbol", None, None),
        ("event_time", "2026-01-12T14:30:00", at("14:30:00")),
        ("event_time", "2026-01-12T14:30:00.5Z", at("14:30:00.5")),
        ("event_time", "2026-01-12T15:30:00+01:00", at("14:30:00")),
        ("event_time", "2026-02-30T14:30:00", None),
        ("event_time", "14:30:00", None),
        ("event_time", "now", None),
        ("event_time", "", None),
        ("event_time", 2026, None),
    ]
    valid_record = {name: VALID_TRADE[name] for name in schemas.TRADE} | {
        "is_broken": False
    }
    result = decode_payloads(
        spark, [VALID_TRADE | {name: value} for name, value, _ in cases]
    )
    assert result == [valid_record | {name: expected} for name, _, expected in cases]


def test_decode_ignores_formatting_and_unknown_fields(spark):
    fields = {"extra": {"price": 1, "tick": [], "end": 2}} | json.loads(
        to_json_payload(VALID_TRADE)
    )
    reformatted = json.dumps(dict(reversed(fields.items())), indent=2).encode()
    expected, actual = decode_payloads(
        spark, [VALID_TRADE, b"\n " + reformatted + b"\r\n"]
    )
    assert expected == actual


def test_payload_must_be_a_single_json_object(spark):
    valid = to_json_payload(VALID_TRADE)
    malformed = [
        None,
        b"",
        b"null",
        b"12",
        b"down",
        valid[:-1],
        valid + b"}",
        valid + valid,
    ]
    malformed += [
        b"[%b]" % valid,
        valid.replace(b'"', b"'"),
        valid.replace(b'"A"', b'"\xff"'),
    ]
    # Synthetic JSON injection attempts against any wrapper the decoder puts around a payload.
    injections = [
        b'%b,"x":1',
        b'1,"tick":%b',
        b'%b,"end":1} junk',
        b'%b],"x":[1',
        b"%b,{}",
        b"%b]}",
    ]
    malformed += [template % valid for template in injections]
    *result, empty_object = decode_payloads(spark, [*malformed, b"{}"])
    null_record = dict.fromkeys(schemas.TRADE)
    assert result == [null_record | {"is_broken": True}] * len(malformed)
    assert empty_object == null_record | {"is_broken": False}


def test_mutated_payloads_are_flagged_iff_not_a_json_object(spark):
    def is_json_object(payload: bytes) -> bool:
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    # Simulate corruption by deleting or inserting one character at every position.
    valid = to_json_payload(VALID_TRADE)
    mutated = [valid[:i] + valid[i + 1 :] for i in range(len(valid))]
    extra_chars = [bytes([char]) for char in b'"\\,:{}[]x\n']
    mutated += [
        valid[:i] + char + valid[i:]
        for i in range(len(valid) + 1)
        for char in extra_chars
    ]
    results = zip(mutated, decode_payloads(spark, mutated))
    assert [
        payload
        for payload, tick in results
        if tick["is_broken"] == is_json_object(payload)
    ] == []


def test_published_ticks_deserialize_to_source_rows(spark, awkward_dir):
    published = collect_rows(publish_ticks(spark, awkward_dir))
    time_fields = ["timestamp", "ingested_at"]
    topic_specs = {
        "market.trades": (raw.trades, ["symbol", "price", "size", "exchange"]),
        "market.quotes": (
            raw.quotes,
            ["symbol", "bid_price", "ask_price", "bid_size", "ask_size"],
        ),
    }
    assert {topic for topic, _, _ in published} == set(topic_specs)
    for topic, (read_source, fields) in topic_specs.items():
        sent = [
            (key, json.loads(value)) for name, key, value in published if name == topic
        ]
        assert all(
            list(tick) == fields + time_fields and tick["symbol"] == key
            for key, tick in sent
        )
        parsed = (
            tuple(at(v) if k in time_fields else v for k, v in tick.items())
            for _, tick in sent
        )
        source_df = (
            read_source(spark, awkward_dir)
            .filter("symbol IS NOT NULL")
            .drop("loaded_at")
        )
        assert Counter(parsed) == Counter(collect_rows(source_df))


def test_folder_topic_round_trips_with_unique_offsets(spark, tmp_path):
    ticks = [
        VALID_TRADE,
        trade("0001-01-01 00:00:00", 5e-324),
        trade(None, 0.1 + 0.2, None, "😀"),
    ]
    trades = make_trades_df(spark, ticks)
    topic = topics.FolderTopic("ticks", str(tmp_path / "topic"))
    for _ in range(2):
        topic.publish(messages.encode(trades, schemas.TRADE))
    decoded = collect_rows(messages.decode_trades(topic.read(spark)))
    assert Counter(decoded) == Counter(2 * collect_rows(trades.drop("loaded_at")))
    assert topic.read(spark).select(*schemas.MESSAGE_ID).distinct().count() == 6


def test_streaming_from_missing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        topics.folder_feeds(str(tmp_path)).trades.stream(spark)


def test_kafka_options_and_columns_match_connector(spark, monkeypatch):
    records = spark.sql(
        "SELECT binary('A') key, binary('{}') value, 'market.trades' topic, 3 partition,"
        " 7L offset, TIMESTAMP '2026-01-12 14:30:00Z' timestamp, 0 timestampType"
    )
    calls = []

    def mock_connector(_, **options):
        calls.append(options)
        return records

    monkeypatch.setattr(DataStreamReader, "load", mock_connector)
    monkeypatch.setattr(DataFrameReader, "load", mock_connector)
    monkeypatch.setattr(DataFrameWriter, "save", mock_connector)
    topic = topics.kafka_feeds("broker.invalid:9092").trades
    for received in (topic.stream(spark), topic.read(spark)):
        assert_same_rows(
            received, [(b"A", b"{}", "market.trades", 3, 7, at("14:30:00"))]
        )
    topic.publish(received)

    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
    }
    read_options = common_options | {"subscribe": "market.trades", "minPartitions": "8"}
    write_options = common_options | {"topic": "market.trades"}
    assert calls == [
        read_options | {"startingOffsets": "latest"},
        read_options,
        write_options,
    ]
