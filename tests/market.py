"""A small synthetic market dataset that covers edge cases, including malformed JSON.

`HOT` is a skewed key with over a third of the bars. `LOOP` is exactly periodic. `HALT` has a
constant price in the middle and `DEAD` at the end. `EDGE` has exactly one historical window, `NEW`
has just enough bars for a snapshot and `TINY` has too few. `ECHO` and `TWIN` are correlated with
`HOT`. A `LOOP` episode starts exactly when a `HALT` episode ends. One symbol is the empty string.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MINUTE = timedelta(minutes=1)
SESSION_OPEN_TIMES = [
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 3, 15, 9),
    datetime(2024, 3, 18, 9),
]
SESSION_MINUTES = 240
BAD_PRICES = [None, math.nan, math.inf, 0.0, -5.0]


def random_walk(rng: random.Random, count: int) -> list[float]:
    return list(
        accumulate((rng.randint(-9, 9) for _ in range(count - 1)), initial=1000.0)
    )


def _make_minute_bars(rng: random.Random) -> list[dict]:
    timestamps = [
        open_ts + i * MINUTE
        for open_ts in SESSION_OPEN_TIMES
        for i in range(SESSION_MINUTES)
    ]
    hot_prices = random_walk(rng, len(timestamps))
    series = {
        "HOT": zip(timestamps, hot_prices),
        "ECHO": zip(
            timestamps[250:510],
            (2 * price + rng.randint(0, 9) for price in hot_prices[240:]),
        ),
        "TWIN": zip(timestamps[::4], hot_prices[::4]),
        "LOOP": zip(timestamps[269:], random_walk(rng, 31) * 8),
        "HALT": zip(
            timestamps[::3], random_walk(rng, 70) + [900.0] * 75 + random_walk(rng, 70)
        ),
        "DEAD": zip(timestamps, random_walk(rng, 70) + [800.0] * 60),
        "EDGE": zip(timestamps[::5], random_walk(rng, 118)),
        "NEW": zip(timestamps[-59:], random_walk(rng, 59)),
        "TINY": zip(timestamps[100::200], random_walk(rng, 3)),
        "": zip(timestamps, hot_prices[400:465]),
    }
    bars = [
        (symb, ts, price) for symb, points in series.items() for ts, price in points
    ]
    bars += [
        ("HOT", timestamps[7], 1234.5),
        ("HOT", timestamps[9] + timedelta(seconds=20.5), 999.0),
    ]
    bars += [
        ("HOT", SESSION_OPEN_TIMES[1] + SESSION_MINUTES * MINUTE, 1001.0),
        ("hot", timestamps[0], 5.0),
    ]
    bars += [("HOT", timestamps[20], price) for price in BAD_PRICES]
    bars += [(None, timestamps[1], 7.0), ("HOT", None, 7.0)]
    rows = [
        dict(
            bar_id=i,
            symb=symb,
            ts=ts,
            price=price,
            volume=rng.choice([None, 0, 10, 35, 2**33]),
        )
        for i, (symb, ts, price) in enumerate(bars)
    ]
    return rows + rows[:40] + [rows[3]] * 200


def _make_corrections(bars: list[dict]) -> list[dict]:
    def get_bar_ts(symb: str, idx: int) -> datetime:
        return [bar["ts"] for bar in bars if bar["symb"] == symb][idx]

    changes = [
        ("HOT", get_bar_ts("HOT", 100), "upsert", 1500.0, 1),
        ("HOT", get_bar_ts("HOT", 100), "delete", None, None),
        ("HOT", get_bar_ts("HOT", 300), "delete", None, None),
        ("HOT", get_bar_ts("HOT", 300), "upsert", 700.0, None),
        ("HOT", get_bar_ts("HOT", 300), "upsert", math.nan, 3),
        ("HOT", get_bar_ts("HOT", 500), "upsert", bars[500]["price"], 77),
        ("HOT", get_bar_ts("HOT", 600) + timedelta(seconds=1), "upsert", 1000.0, 2),
        ("NEW", get_bar_ts("NEW", 5), "delete", None, None),
        ("hot", get_bar_ts("hot", 0), "delete", None, None),
        ("FRESH", SESSION_OPEN_TIMES[0], "upsert", 3.0, 4),
        ("GONE", SESSION_OPEN_TIMES[0], "delete", None, None),
        ("LOOP", get_bar_ts("LOOP", 1), "DELETE", None, None),
        ("LOOP", get_bar_ts("LOOP", 2), None, 5.0, 1),
        (None, SESSION_OPEN_TIMES[0], "delete", None, None),
        ("LOOP", None, "upsert", 5.0, 1),
    ]
    columns = ("correction_id", "symb", "ts", "change_kind", "price", "volume")
    return [dict(zip(columns, (i, *change))) for i, change in enumerate(changes)] * 2


def _make_ticks(rng: random.Random) -> list[dict]:
    trades = []
    for symb, count in (
        ("HOT", 900),
        ("ECHO", 250),
        ("LOOP", 118),
        ("TINY", 6),
        (None, 5),
    ):
        for price in random_walk(rng, count):
            offset_seconds = rng.choice(
                [rng.uniform(0, 6000), rng.randrange(0, 6000, 300)]
            )
            trades.append(
                (
                    symb,
                    rng.choice(SESSION_OPEN_TIMES[::2])
                    + timedelta(seconds=offset_seconds),
                    price,
                )
            )
    trades += [("DEAD", SESSION_OPEN_TIMES[2] + i * MINUTE, 800.0) for i in range(125)]
    trades += [
        ("", SESSION_OPEN_TIMES[2] + i * MINUTE, 800.0 + i % 7) for i in range(70)
    ]
    trades += [("HOT", SESSION_OPEN_TIMES[2], price) for price in BAD_PRICES]
    delays = [0.004] * 20 + [-0.5, -1500, 45, 600, 600.000001, 90_000]
    rows = [
        dict(
            tick_id=i,
            symb=symb,
            ts=ts if i % 211 else None,
            received_at=ts + timedelta(seconds=rng.choice(delays)),
            price=price,
            volume=rng.choice([None, -3, 1, 20, 2**33]),
        )
        for i, (symb, ts, price) in enumerate(trades)
    ]
    return rows + rows[::9] + [rows[5]] * 300


def _make_wide_json(
    symb: object, prices: list, first_day: int = 0, extra: str = ""
) -> str:
    days = (
        date(2023, 1, 1) + timedelta(days=first_day + i) for i in range(len(prices))
    )
    bars = "".join(
        f'"{day:%Y%m%d}": {json.dumps(price)},' for day, price in zip(days, prices)
    )
    return f'{{{bars}{extra}"symb":{json.dumps(symb)}}}'


def _make_file_rows(bodies: list[str | None]) -> list[dict]:
    return [
        dict(file_id=i, file_name=f"{i}.json", body=body)
        for i, body in enumerate(bodies, 8)
    ]


def _make_history_files(daily_prices: dict[str, list[float]]) -> list[dict]:
    hot_prices = daily_prices["HOT"]
    dirty_prices = daily_prices["ECHO"][:130]
    dirty_prices[10:16] = [None, "n/a", True, str(dirty_prices[13]), 0, "NaN"]
    return _make_file_rows(
        [
            _make_wide_json("HOT", hot_prices[:200])
            + ","
            + _make_wide_json("LOOP", daily_prices["LOOP"][:160]),
            _make_wide_json("HOT", hot_prices[150:330], 150)
            + "\r\n"
            + _make_wide_json("ECHO", dirty_prices)
            + "\r\n",
            f'[\n  {_make_wide_json("HOT", [1.5], 170)},\n  {_make_wide_json(None, [1, 2])}\n]',
            _make_wide_json("HALT", [900] * 70)
            + "\n"
            + _make_wide_json("TINY", [4, 5, 6], extra='"20230101": 9,'),
            _make_wide_json("EDGE", daily_prices["EDGE"][:59])
            + ","
            + _make_wide_json("VOID", ["x"]),
            _make_wide_json("LOST", hot_prices[:80])[:-3],
            None,
            " \n",
        ]
    )


def _make_name_files() -> list[dict]:
    records_per_file = [
        [
            {"symb": "HOT", "name": "Old"},
            {"symb": "ECHO", "name": "Echo"},
            {"name": "Nobody"},
        ],
        [
            {"symb": "LOOP", "name": "first"},
            {"symb": "LOOP", "name": "가나다\né 𠮷", "board": 2},
        ],
        [
            {"symb": "HOT", "name": ' "Hot", Inc\\ '},
            {"symb": "ECHO", "name": 7},
            {"symb": "ONLY"},
        ],
    ]
    return _make_file_rows(
        [*map(json.dumps, records_per_file), '[{"symb": "HOT", "name": "Cut', None]
    )


def _make_messages(
    rng: random.Random, daily_prices: dict[str, list[float]]
) -> list[dict]:
    def make_snapshot(symb: str, first_day: int) -> str:
        prices = daily_prices[symb][first_day : first_day + 59]
        return _make_wide_json(
            symb, [*prices[:-1], prices[-1] + rng.randint(-2, 2)], first_day
        )

    messages = []
    for step, first_day in enumerate([100, 270, 271, 20, 272, 330, 331, 335]):
        start = SESSION_OPEN_TIMES[step // 3] + (40 + 5 * step) * MINUTE
        symbols = ["HOT"] * 4 + rng.sample(
            ["ECHO", "LOOP", "EDGE", "HALT", "NEW", "TINY"], 4
        )
        for pair in zip(symbols[:4], symbols[4:]):
            snapshots = [
                make_snapshot(symb, first_day - rng.choice([0, 0, 1])) for symb in pair
            ]
            payload = rng.choice(
                [",".join(snapshots), "\n".join(snapshots), f"[{','.join(snapshots)}]"]
            )
            messages.append(
                (start + timedelta(seconds=rng.choice([0, 77.5, 299.999999])), payload)
            )
    valid_prices = daily_prices["ECHO"][:59]
    invalid_payloads = [
        None,
        "",
        "[]",
        "[1,2]",
        "session expired",
        _make_wide_json("ECHO", valid_prices)[:-9],
    ]
    invalid_payloads += [
        _make_wide_json("", valid_prices),
        _make_wide_json("ECHO", valid_prices[1:], 900),
        _make_wide_json("ECHO", ["x", *valid_prices[1:]], 900),
    ]
    invalid_payloads += [
        _make_wide_json("ECHO", valid_prices[1:], extra='"20230101": 1,')
    ]
    messages += [(SESSION_OPEN_TIMES[1], payload) for payload in invalid_payloads]
    messages += [
        (
            messages[31][0],
            _make_wide_json("EDGE", [5] * 59, 336) + "," + invalid_payloads[-1],
        )
    ]
    rows = [
        dict(
            msg_offset=i // 2 + i // 15,
            msg_partition=i % 2,
            topic="live_bars",
            arrived_at=arrived_at,
            msg_key="HOT",
            payload=payload,
        )
        for i, (arrived_at, payload) in enumerate(messages)
    ]
    trial_row = rows[0] | {
        "topic": "live_bars_trial",
        "payload": _make_wide_json("HOT", valid_prices, 900),
    }
    tied_row = rows[4] | {"topic": "live_bars_trial", "msg_offset": -1}
    return [
        *rows,
        *rows[::5],
        trial_row,
        tied_row,
        trial_row | {"topic": "other", "arrived_at": SESSION_OPEN_TIMES[2]},
    ]


def _make_older_records() -> list[dict]:
    offsets = {
        ("live_bars", 0): [-(2**33), *range(-200, -130), *range(-128, -3), -4],
        ("live_bars", 1): range(-70, 0),
        ("LIVE_BARS", 0): [5, 7],
    }
    return [
        dict(
            msg_offset=offset,
            msg_partition=partition,
            topic=topic,
            arrived_at=arrived_at,
        )
        for (topic, partition), partition_offsets in offsets.items()
        for offset in partition_offsets
        for arrived_at in [SESSION_OPEN_TIMES[0] if offset % 9 else None]
    ]


def _make_corporate_actions() -> list[dict]:
    day = date(2023, 3, 1)
    actions = [("HOT", day, 0.5), ("HOT", day, 0.97), ("HOT", date(2024, 1, 9), 0.9)]
    actions += [("ECHO", date(2023, 2, 9), 3.0), ("ECHO", date(2024, 3, 20), 0.99)]
    actions += [("HALT", date(2023, 1, 20), 0.5), ("LOOP", date(2024, 3, 21), 0.5)]
    actions += [("LOOP", None, 0.5), ("LOOP", date(2020, 1, 1), 0.5), (None, day, 0.5)]
    actions += [("hot", day, 0.5), *(("EDGE", day, factor) for factor in BAD_PRICES)]
    rows = [
        dict(
            action_id=i,
            symb=symb,
            effective_date=day,
            action_kind="split",
            price_factor=factor,
        )
        for i, (symb, day, factor) in enumerate(actions)
    ]
    return rows + rows[::2]


def _make_watchlists() -> list[dict]:
    watchlists = [
        ["HOT", "ECHO", "LOOP", "HOT", None],
        [
            "HOT",
            "TWIN",
            "HALT",
            "DEAD",
            "EDGE",
            "NEW",
            "TINY",
            "hot",
            "HOT ",
            "UNKNOWN",
        ],
        ["LOOP"],
        [None],
        ["LOOP", "HALT"],
    ]
    return [
        dict(list_id=i, symb=symb)
        for i, symbols in enumerate(watchlists)
        for symb in symbols
    ]


def _make_requests(rng: random.Random) -> list[dict]:
    as_of_times = [
        None,
        datetime(2020, 1, 1),
        datetime(2024, 3, 12),
        datetime(9999, 12, 31),
    ]
    as_of_times += [
        open_ts + rng.randrange(SESSION_MINUTES) * MINUTE
        for open_ts in SESSION_OPEN_TIMES * 3
    ]
    return [
        dict(
            request_id=i,
            symb=rng.choice(
                ["HOT"] * 6 + ["LOOP", "HALT", "DEAD", "EDGE", "UNKNOWN", None]
            ),
            as_of=rng.choice(as_of_times),
            rt_size=rng.choice([None, None, -1, 1, 2, 5, 20, 130, 2**31 - 1]),
            hist_size=rng.choice([None, None, 0, 20, 100, 2**31 - 1]),
        )
        for i in range(120)
    ]


def _make_patterns() -> list[dict]:
    uptrend = [float(i) for i in range(59)]
    sine_wave = [math.sin(i / 5) for i in range(59)]
    shapes = [uptrend, sine_wave, uptrend, [1.0] * 59, uptrend[:30], [], None]
    shapes += [[None, *uptrend[1:]], [math.nan, *uptrend[1:]]]
    return [
        dict(pattern_id=i, pattern_name=f"shape {i}" if i != 1 else None, points=points)
        for i, points in enumerate(shapes)
    ]


def _make_sessions() -> list[dict]:
    open_times = [
        datetime(2024, 3, 8, 9),
        datetime(2024, 3, 12, 10),
        *SESSION_OPEN_TIMES,
    ]
    return [
        dict(
            session_date=start.date(),
            open_ts=start,
            close_ts=start + SESSION_MINUTES * MINUTE,
        )
        for start in open_times
    ]


def _make_line_items(rng: random.Random) -> list[dict]:
    line_items = [
        (
            supplier_key,
            datetime(1995, 1, 1) + timedelta(hours=rng.randrange(24 * days)),
            price / 8,
        )
        for supplier_key, days in ((1, 200), (2, 150), (3, 70), (None, 200))
        for price in random_walk(rng, 400)
    ]
    line_items += [(1, None, 5.0), (1, datetime(1999, 1, 1), math.nan)]
    line_items += [(3, datetime(1998, 1, 1), -0.125)]
    return [
        dict(zip(("l_suppkey", "l_shipdate", "l_extendedprice"), item))
        for item in line_items
    ]


def write_market(data_dir: Path, seed: int = 1) -> str:
    """Write all input tables as Parquet in random row order and return the directory path."""
    rng = random.Random(seed)
    bars = _make_minute_bars(rng)
    daily_prices = {
        symb: random_walk(rng, 400)
        for symb in ("HOT", "ECHO", "EDGE", "HALT", "NEW", "TINY")
    }
    daily_prices["LOOP"] = random_walk(rng, 40) * 10
    tables = {
        "minute_bars": bars,
        "bar_corrections": _make_corrections(bars),
        "ticks": _make_ticks(rng),
        "history_files": _make_history_files(daily_prices),
        "name_files": _make_name_files(),
        "snapshot_messages": _make_messages(rng, daily_prices),
        "watchlists": _make_watchlists(),
        "search_requests": _make_requests(rng),
        "chart_patterns": _make_patterns(),
        "trading_sessions": _make_sessions(),
        "lineitem": _make_line_items(rng),
        "supplier": [
            dict(s_suppkey=1, s_name="Supplier 1"),
            dict(s_suppkey=9, s_name=None),
        ],
        "corporate_actions": _make_corporate_actions(),
        "archived_records": _make_older_records(),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rng.sample(rows, len(rows)))
        int32_columns = ("msg_partition", "rt_size", "hist_size")
        fields = [
            f.with_type(pa.int32()) if f.name in int32_columns else f
            for f in table.schema
        ]
        pq.write_table(table.cast(pa.schema(fields)), data_dir / f"{name}.parquet")
    return str(data_dir)
