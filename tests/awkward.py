"""Generate a small synthetic dataset with a high rate of edge cases.

The ticks are heavily skewed toward one symbol, one timestamp and one group of duplicates.
Timestamps tie, fall on window boundaries and cross midnight; prices hit rounding ties; any field
may be null.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.rows import (
    at,
    write_data_dir,
    message,
    to_json_payload,
    quote,
    make_snapshot,
    trade,
)

HOT_SYMBOL = "QZVX"
CLEAN_SYMBOLS = [HOT_SYMBOL, "A", "B", "C", "D", "FLAT"]
DIRTY_SYMBOLS = [None, "", "qzvx", " A", "Ａ", "😀", "O'Q\"\\", "L" * 300]
HOT_TIMESTAMP = at("2026-01-15 03:00:00")

_FIRST_TICK_TIME = at("2026-01-14 20:00:00")
_INT32_MAX = 2**31 - 1


def write(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_data_dir(
        folder,
        raw_trades=_generate_raw_ticks(rng, _random_trade, 2400),
        raw_quotes=_generate_raw_ticks(rng, _quote, 1800),
        raw_trade_metrics=_generate_snapshots(rng, 1200),
        trade_messages=_messages(rng, _random_trade, 1200),
        quote_messages=_messages(rng, _quote, 900),
        tracked_symbols=[
            {"symbol": s, "base_price": 10.0}
            for s in (*CLEAN_SYMBOLS[:4], "b", "NEVER")
        ],
    )


def _random_symbol(dice: random.Random) -> str | None:
    return dice.choices(
        [HOT_SYMBOL, dice.choice(CLEAN_SYMBOLS), dice.choice(DIRTY_SYMBOLS)], [3, 6, 1]
    )[0]


def _random_time(dice: random.Random, start: datetime, hours: float) -> datetime:
    """Return a random timestamp; about half fall within two minutes of an hour boundary."""
    seconds = dice.randrange(int(hours * 480)) * 7.5
    if dice.random() < 0.5:
        seconds = round(seconds / 3600) * 3600 + dice.randint(-16, 16) * 7.5
    return start + timedelta(
        seconds=seconds, microseconds=dice.choice([0, 0, 0, 1, -1])
    )


def _random_price(dice: random.Random, symbol: str | None, time: datetime) -> float:
    if symbol == "FLAT":
        return 0.1
    base_price = 100 + (time.hour * 7 % 5) * (-0.05 if symbol == "D" else 0.05)
    noise = dice.choices(
        [dice.randint(-3, 3) / 100, 0.00005, dice.randint(-9, 9)], [90, 7, 3]
    )[0]
    return round(base_price + noise, 5)


def _random_trade(dice: random.Random, time: datetime) -> dict:
    symbol = _random_symbol(dice)
    price = dice.choices([_random_price(dice, symbol, time), 0.0, -1.5], [96, 2, 2])[0]
    size = dice.choices([dice.randint(1, 4), 0, -2, _INT32_MAX], [92, 3, 4, 1])[0]
    ingested_at = time + timedelta(seconds=dice.randint(0, 2))
    exchange = dice.choice(["X", "Y", "x", "", "Ø"])
    return trade(
        time, price, size, symbol, exchange_code=exchange, ingested_at=ingested_at
    )


def _quote(dice: random.Random, time: datetime) -> dict:
    symbol = _random_symbol(dice)
    bid = dice.choices([_random_price(dice, symbol, time), 0.0], [97, 3])[0]
    ask = round(bid + dice.randint(-1, 6) / 100, 5)
    sizes = {
        side: dice.choice([0, 1, 5, 9, _INT32_MAX]) for side in ("bid_size", "ask_size")
    }
    return quote(time, bid, ask, symbol, **sizes)


def _inject_nulls(dice: random.Random, record: dict, *required_fields: str) -> dict:
    return {
        k: v if k in required_fields or dice.random() > 0.02 else None
        for k, v in record.items()
    }


def _generate_raw_ticks(dice: random.Random, make_tick, count: int) -> list[dict]:
    ticks = []
    for _ in range(count):
        loaded_at = _random_time(dice, _FIRST_TICK_TIME, 25)
        near_epoch_time = _random_time(dice, at("1969-12-31 23:00:00"), 2)
        tick = make_tick(
            dice,
            dice.choices([loaded_at, HOT_TIMESTAMP, near_epoch_time], [70, 28, 2])[0],
        )
        ticks.append({**_inject_nulls(dice, tick), "loaded_at": loaded_at})
    replays = [{**tick, "loaded_at": at("2026-01-17 23:55:00")} for tick in ticks[:50]]
    hot_tick = {
        **make_tick(random.Random(0), at("2026-01-15 09:59:30")),
        "symbol": HOT_SYMBOL,
    }
    return ticks + ticks[:50] + replays + [hot_tick] * (count // 2)


def _generate_snapshots(dice: random.Random, count: int) -> list[dict]:
    snapshots = {}
    for _ in range(count):
        symbol, time = _random_symbol(dice), _random_time(
            dice, at("2026-01-11 22:00:00"), 18
        )
        window_start = time.replace(second=time.second // 30 * 30, microsecond=0)
        for version in range(dice.randint(1, 3)):
            low, middle, high = sorted(
                _random_price(dice, symbol, window_start) for _ in range(3)
            )
            row = make_snapshot(
                window_start,
                dice.choices([middle, 0.0], [998, 2])[0],
                symbol,
                avg_price=dice.choices([middle, 80.0, 0.0, -1.0], [70, 26, 2, 2])[0],
                min_price=low,
                max_price=high,
                total_volume=dice.randint(-2, 50),
                trade_count=dice.randint(0, 5),
                processed_at=window_start + timedelta(seconds=30 * 20**version),
            )
            required_fields = (
                "window_start",
                "window_end",
                "symbol",
                "trade_count",
                "processed_at",
            )
            snapshots[symbol, window_start, version] = _inject_nulls(
                dice, row, *required_fields
            )
    rows = list(snapshots.values())
    return rows + rows[:60]


def _messages(dice: random.Random, make_tick, count: int) -> list[dict]:
    offsets = [2**20 - 100, 0, 2**40 - 7]
    arrival_times = [
        _random_time(dice, at("2026-01-16 17:00:00"), 2) for _ in range(count)
    ]
    messages: list[dict] = []
    for arrival_time in sorted(
        arrival_times + [at("2026-01-16 18:20:00")] * (count // 2)
    ):
        delay = dice.choices([0, -15, 45, 75, 700, 4000], [80, 2, 6, 6, 4, 2])[0]
        tick = _inject_nulls(
            dice, make_tick(dice, arrival_time - timedelta(seconds=delay))
        )
        malformed_payload = dice.choice(
            [None, b"", b"\xff\xfe", b"[1]", b"{}", to_json_payload(tick)[:-9]]
        )
        wrong_type_tick = {
            **tick,
            dice.choice(list(tick)): dice.choice(["12", 1.5, 2**40]),
        }
        duplicate_payload = dice.choice(messages)["msg_value"] if messages else None
        payload = dice.choices(
            [tick, malformed_payload, wrong_type_tick, duplicate_payload], [88, 3, 4, 5]
        )[0]
        partition = dice.randrange(len(offsets))
        offsets[partition] += dice.choices([1, 2, 2**21], [96, 3, 1])[0]
        position = {"partition_id": partition, "msg_offset": offsets[partition]}
        messages.append(message(payload, broker_time=arrival_time, **position))
    dice.shuffle(messages)
    return messages
