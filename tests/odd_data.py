"""Generate a small dataset of edge cases and malformed records.

All data, including the corrupted text, is synthetic.
"""

import datetime
import random
from collections.abc import Iterator

from barframe.schemas import MEASURES
from tests.builders import day, write_data_folder

UTC = datetime.timezone.utc
HISTORY_END = day("2024-12-18")

EDGE_CASE_SYMBOLS = [
    "",
    " A",
    "a",
    'com,ma "q"',
    "two\nlines\r",
    "#hash",
    "\\N",
    "\u00e9",
    "e\u0301",
]
SYMBOLS = ["ZOVUQ.NH", "A", "\uff21", "\U0001f600", *EDGE_CASE_SYMBOLS]
BAD_DATES = [
    None,
    "",
    "2024-02-30",
    "0000-01-01",
    " 2024-05-06",
    "2024-5-6",
    "2024-06",
    "n/a",
]
BAD_NUMBERS = [None, float("nan"), float("inf"), float("-inf"), 0.0, -1.0]
BAD_FIELDS = [
    "",
    "abc",
    "NaN",
    "inf",
    "1e999",
    "1d",
    "0x1p3",
    '"1,2"',
    " 7 ",
    "+.5",
    "5.",
    "1e2",
]
DATE_FORMATS = ["{}", "{} 00:00:00-05:00", "{}T23:30:00+13:00"]
TIME_ZONES = {"NY": "America/New_York", "NZ": "Pacific/Auckland", "XX": "Mars/X"}
LISTINGS = [*TIME_ZONES, "??", None]
SECTORS = ["all", "tech", None]


def write_edge_case_data(folder: str, seed: int = 1) -> None:
    """Write all input tables."""
    rng = random.Random(seed)
    write_data_folder(
        folder,
        raw_bars=_shuffle_and_assign_seq(rng, _generate_history(rng)),
        bar_updates=_generate_feed(rng),
        bar_files=_files(rng),
        intraday_bars=_shuffle_and_assign_seq(rng, _generate_intraday(rng)),
        earnings_releases=_generate_releases(rng),
        instruments=[
            (symbol, f"Name, {n}", LISTINGS[n % 5], SECTORS[n % 3], n % 2)
            for n, symbol in enumerate([*SYMBOLS[:-1], "FLAT", "STUCK", "UNTRADED"])
        ],
        exchanges=[(code, "", zone) for code, zone in TIME_ZONES.items()],
        exchange_holidays=[
            (rng.choice(["NY", "NZ"]), _days_before_end(rng.randrange(200)), None)
            for _ in range(150)
        ],
        macro_events=[
            (n, _days_before_end(rng.randrange(200)) if n else None, None)
            for n in range(80)
        ],
    )


def _days_before_end(days: int) -> datetime.date:
    return HISTORY_END - datetime.timedelta(days)


def _shuffle_and_assign_seq(rng: random.Random, rows: Iterator[dict]) -> list[dict]:
    shuffled = list(rows)
    rng.shuffle(shuffled)
    return [{**row, "seq": seq} for seq, row in enumerate(shuffled, start=-50)]


def _random_measures(rng: random.Random, close: float) -> dict:
    return {
        "open": round(close + rng.uniform(-0.3, 0.3), 2),
        "high": round(close + rng.expovariate(2), 2),
        "low": round(close - rng.expovariate(2), 2),
        "close": close,
        "adj_close": close * rng.choice([0.5] * 20 + [0.4]),
        "volume": float(rng.randrange(1, 5) * 100),
    }


def _inject_errors(
    rng: random.Random, row: dict, time_column: str, bad_times: list
) -> Iterator[dict]:
    """Yield zero to three copies of a row, each of which may be corrupted or revised."""
    for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
        overrides = rng.choice(
            [{}] * 40
            + [{rng.choice(MEASURES): rng.choice(BAD_NUMBERS)}] * 3
            + [
                {"close": row["close"] + 0.25},
                {"symbol": None},
                {time_column: rng.choice(bad_times)},
            ]
        )
        yield {**row, **overrides}


def _generate_random_walk_bars(
    rng: random.Random, symbol: str, day_offsets: range
) -> Iterator[dict]:
    """Yield daily bars that share a market factor, with injected errors and some weekend dates."""
    close = 50.0
    for days_ago in day_offsets:
        date = _days_before_end(days_ago)
        close = round(
            close + random.Random(days_ago).gauss(0, 0.8) + rng.gauss(0, 0.6), 2
        )
        if date.weekday() < 5 or rng.random() < 0.2:
            row = {"symbol": symbol, "date": rng.choice(DATE_FORMATS).format(date)}
            yield from _inject_errors(
                rng, {**row, **_random_measures(rng, close)}, "date", BAD_DATES
            )


def _generate_history(rng: random.Random) -> Iterator[dict]:
    for symbol in SYMBOLS:
        yield from _generate_random_walk_bars(
            rng, symbol, range(rng.randrange(180, 260), rng.choice([-1, -1, 9]), -1)
        )

    def make_bar(
        symbol: str, days_ago: int, close: float, volume: float = 100.0
    ) -> dict:
        prices = {
            "open": close,
            "high": close + 0.1,
            "low": close - 0.1,
            "close": close,
        }
        date = str(_days_before_end(days_ago))
        return {
            "symbol": symbol,
            "date": date,
            **prices,
            "adj_close": close,
            "volume": volume,
        }

    yield from (make_bar("FLAT", days_ago, 10.1) for days_ago in range(150))
    yield from (
        make_bar("STUCK", days_ago, 20.3 + days_ago % 11 * (not 40 < days_ago < 110))
        for days_ago in range(200)
    )
    yield from (
        make_bar("RISING", days_ago, 300.0 - days_ago) for days_ago in range(70)
    )
    yield from (
        make_bar("UNTRADED", days_ago, 5.0, volume=0.0) for days_ago in range(5)
    )
    yield from (make_bar("WEEKENDS", days_ago, 5.0) for days_ago in (3, 4, 18))
    yield from (make_bar("ONE_SUNDAY", days_ago, 5.0) for days_ago in (3,))
    yield from (
        make_bar("WEEKEND_ENDS", days_ago, 5.0 + days_ago)
        for days_ago in (4, 70, 72, 81)
    )
    yield from (
        make_bar("FAR_APART", days_ago, 5.0 + days_ago) for days_ago in (1, 4000)
    )
    yield make_bar("ONE_BAR", 1, 5.0)


def _generate_feed(rng: random.Random) -> list[dict]:
    """Return feed messages, some replayed, whose ``seq`` is independent of ``received_at``."""
    symbols = [*SYMBOLS[:8], "NEW", "FLAT", "WEEKENDS", "WEEKEND_ENDS", "ONE_BAR"]
    rows = (
        row
        for symbol in symbols
        for row in _generate_random_walk_bars(rng, symbol, range(25, -60, -1))
    )
    start = datetime.datetime(2024, 12, 19, tzinfo=UTC)
    messages = [
        {**row, "received_at": start + datetime.timedelta(hours=rng.randrange(24 * 8))}
        for row in _shuffle_and_assign_seq(rng, rows)
    ]
    return messages + rng.choices(messages, k=60)


def _files(rng: random.Random) -> list[tuple]:
    header = "date,open,high,low,close,adj_close,volume"
    contents = [
        ("A_1.csv", None),
        ("A_2.csv", ""),
        ("B.csv", "\ufeff"),
        ("B_1.csv", f"{header}\r\n\r\n\n"),
        ("B_2.csv", f"\n{header}\n2024-01-02,1,1,1,1,1,1"),
        ("C_1.csv", "Date,open, high,low,close\n2024-01-02,1,1,1,1"),
        ("no-underscore.csv", f'{header}\n \n,\n"2024-01-02",1,1,1,1,1,1'),
        ("_1.csv", f"{header}\n2024-01-02,1,1,1,1,1,1\n"),
    ]
    for symbol in "AABBCCDD":
        column_names = rng.sample(header.split(","), 7) + rng.choice(
            [[], ["note"], ["close", ""]]
        )
        column_names = [
            name for name in column_names if name != "adj_close" or symbol != "C"
        ]
        lines = [
            ",".join(rng.choice(["{}", '"{}"']).format(name) for name in column_names)
        ]
        for row in _generate_random_walk_bars(
            rng, symbol, range(rng.randrange(70, 110), rng.randrange(20), -1)
        ):
            row["note"] = '"halted, then ""resumed"""'
            values = [str(row.get(name)) for name in column_names]
            fields = [
                text if rng.random() > 0.01 else rng.choice(BAD_FIELDS)
                for text in values
            ]
            line_variants = [fields] * 40 + [
                fields[:3],
                [*fields, "surplus"],
                [],
                column_names,
            ]
            lines.append(",".join(rng.choice(line_variants)))
        text = rng.choice(["", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(lines)
        contents.append((f"{symbol}_x_y.csv", text))
    contents.append(("C_late.csv", "Download refused"))
    contents.append(("D_late.csv", f"{header}\n2024-01-02,1,1,1,1,1,0"))
    received_at = datetime.datetime(2025, 1, 1, tzinfo=UTC)
    return [
        (n, name, received_at, content) for n, (name, content) in enumerate(contents)
    ]


def _generate_intraday(rng: random.Random) -> Iterator[dict]:
    start = datetime.datetime(2024, 11, 1, tzinfo=UTC)
    for symbol in SYMBOLS[:6]:
        for step in range(120):
            bar_time = start + datetime.timedelta(minutes=47 * step, microseconds=step)
            close = float(rng.randrange(40, 44))
            row = {
                "symbol": symbol,
                "bar_time": bar_time,
                **_random_measures(rng, close),
            }
            yield from _inject_errors(rng, row, "bar_time", [None])


def _generate_releases(rng: random.Random) -> list[tuple]:
    end = datetime.datetime(2024, 12, 25, tzinfo=UTC)
    symbols = [*SYMBOLS, None, "ONE_BAR"]
    releases = [
        (rng.choice(symbols), end - datetime.timedelta(hours=rng.randrange(6500)))
        for _ in range(500)
    ]
    all_releases = [*releases, *releases[:100], ("A", None)]
    return [
        (n, symbol, released_at, None)
        for n, (symbol, released_at) in enumerate(all_releases)
    ]
