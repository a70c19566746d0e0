"""Small input tables covering edge cases. All data is synthetic."""

import random
from datetime import timedelta
from itertools import count
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import START, hour, to_epoch_millis, make_random_bars

TIME = pa.timestamp("us", "UTC")
OHLCV_FIELDS = dict.fromkeys(["open", "high", "low", "close", "volume"], pa.float64())
TABLE_FIELDS = {
    "raw_bars": {"seq": pa.int64(), "symbol": pa.string(), "ts": TIME, **OHLCV_FIELDS},
    "candle_pages": {
        "symbol": pa.string(),
        "page_no": pa.int32(),
        "since_ms": pa.int64(),
        "fetched_at": TIME,
        "error_text": pa.string(),
        "candles": pa.list_(pa.list_(pa.float64())),
    },
    "csv_files": {"file_name": pa.string(), "modified_at": TIME, "body": pa.string()},
    "watchlist": {
        "symbol": pa.string(),
        "timeframe": pa.string(),
        "limit_bars": pa.int32(),
        "requested_at": TIME,
    },
    "member_scores": {
        "symbol": pa.string(),
        "fold": pa.int32(),
        "ts": TIME,
        "label": pa.int32(),
        **dict.fromkeys(["p_rf", "p_et", "p_gb"], pa.float64()),
    },
    "timeframes": {"timeframe": pa.string(), "step_ms": pa.int64()},
}

FUTURES_SYMBOL = "FUT/USD:USD-240329"


def write_tables(output_dir, **rows_by_table):
    """Write all input tables to `output_dir` as Parquet. Omitted tables are written empty."""
    for name, columns in TABLE_FIELDS.items():
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")


def write_edge_case_tables(output_dir):
    write_tables(
        output_dir,
        raw_bars=raw_bars(),
        candle_pages=candle_pages(),
        csv_files=[(name, START, body) for name, body in make_csv_bodies().items()],
        watchlist=watchlist(),
        member_scores=member_scores(),
        timeframes=[("1s", 1_000), ("15m", 900_000), ("1h", 3_600_000)],
    )


def raw_bars():
    rng, seq_counter, rows = random.Random(1), count(-300, 7), []

    def add_bars(symbol, timestamps, bars):
        rows.extend(
            (next(seq_counter), symbol, ts, *bar) for ts, bar in zip(timestamps, bars)
        )

    hours = [hour(i) for i in range(4_000)]
    flat_bar = (5.0, 5.0, 5.0, 5.0, 1.0)
    add_bars(
        "LONG/USD",
        hours[:900] + hours[1_400:2_000] + hours[2_003:3_200],
        make_random_bars(2_697, 1),
    )
    add_bars("long/usd", hours, make_random_bars(120, 2, price=0.00002))
    add_bars("PASS/USD", hours, make_random_bars(550, 3))
    add_bars("PAS/SUSD", hours, make_random_bars(549, 4))
    add_bars(
        "HALT/USD",
        hours,
        make_random_bars(80, 5, 5.0) + [flat_bar] * 900 + make_random_bars(60, 6, 5.0),
    )
    add_bars("FLAT/USD", hours, [flat_bar] * 70)
    add_bars(
        FUTURES_SYMBOL,
        hours,
        [(1e4 + i, 1e4 + i + 2, 1e4 + i - 1, 1e4 + i + 1, 3.0) for i in range(570)],
    )
    tick_timestamps = [START + timedelta(microseconds=700 * i) for i in range(450)]
    add_bars("TICK/USD", tick_timestamps, make_random_bars(450, 7))
    add_bars(" ", [hour(-500_000)], [(2.0, 1.0, 3.0, 2.0, 1.0)])
    add_bars("WIDE/USD", hours, [(4.0, 3.0, 1.0, 5.0, 1.0), (3.0, 3.0, 1.0, 0.5, 1.0)])
    add_bars("", hours, make_random_bars(3, 8))
    add_bars("DEAD/USD", hours, [(1.0, 1.0, 1.0, 1.0, 0.0)] * 5)
    add_bars("NOTIME/USD", [None, None], make_random_bars(2, 9))

    revised_hours = rng.sample(hours[2_900:3_200], 40)
    add_bars("LONG/USD", revised_hours[:30], make_random_bars(30, 10, price=95.0))
    invalid_bars = [
        (1.0, 2.0, low, 1.5, 1.0) for low in (None, nan, inf, -inf, 0.0, -1.0)
    ]
    add_bars("LONG/USD", revised_hours[25:] + [None, hours[3_199]], invalid_bars * 3)
    add_bars("long/usd", [hours[60]] * 500, make_random_bars(500, 11, price=0.00002))
    add_bars("DEAD/USD", hours[2:3], [(nan, None, 1.0, -1.0, 0.0)])
    rows += rng.sample(rows, 100) + [rows[5]] * 500
    rng.shuffle(rows)
    return rows


def watchlist():
    requested_at = hour(3_200) + timedelta(minutes=7, microseconds=1)
    return [
        (*row, requested_at)
        for row in [
            ("LONG/USD", None, 5_500),
            ("LONG/USD", None, 5_500),
            ("long/usd", "1h", 7),
            ("PASS/USD", "1h", None),
            ("PAS/SUSD", None, 2_000),
            ("HALT/USD", "1H", 3_000),
            ("FLAT/USD", "15m", 0),
            (FUTURES_SYMBOL, "1h", 2_001),
            ("TICK/USD", "1s", 2_500),
            ("DEAD/USD", "1h", -1_500),
            ("ABSENT/USD", "1h", 10),
            ("_BAD/USD", "1h", 3_000),
            ("EMPTY/USD", "1h", 1),
        ]
    ]


def candle_pages():
    def make_candles(start_hour, n, seed):
        return [
            [to_epoch_millis(hour(start_hour + i)), *bar]
            for i, bar in enumerate(make_random_bars(n, seed))
        ]

    malformed_candles = [
        [to_epoch_millis(hour(1)), 1, 2, 0.5, 1.5, 9],
        [to_epoch_millis(hour(1)), 1, 2, 0.5, 1.6, 9, 77],
        [to_epoch_millis(hour(2)), 1, 2, 0.5, 1.5, 9],
        [to_epoch_millis(hour(2)), 1, 2, 0.5, 1.5],
        [nan, 1, 2, 0.5, 1.5, 9],
        None,
        [],
        [to_epoch_millis(hour(3)), 1, inf, None, -1.5, 0],
    ]
    pages = [
        ("LONG/USD", 0, None, make_candles(900, 1_000, 1)),
        ("LONG/USD", 0, None, make_candles(900, 1_000, 1)),
        ("LONG/USD", 1, None, make_candles(0, 1_000, 2)),
        ("LONG/USD", 2, "timeout", make_candles(-5, 5, 3)),
        ("LONG/USD", 3, None, make_candles(-50, 20, 4)),
        ("long/usd", 0, None, malformed_candles),
        ("long/usd", 1, None, make_candles(-9, 9, 5)),
        ("PASS/USD", 0, None, make_candles(0, 550, 3)),
        ("PASS/USD", 1, None, []),
        ("PAS/SUSD", 0, None, make_candles(0, 549, 4)),
        ("PAS/SUSD", 1, None, None),
        ("HALT/USD", 0, None, make_candles(10, 10, 6)),
        ("HALT/USD", 2, None, make_candles(0, 10, 7)),
        ("FLAT/USD", 0, None, make_candles(0, 3, 8)),
        (FUTURES_SYMBOL, 1, None, make_candles(0, 3, 9)),
        (FUTURES_SYMBOL, -1, None, make_candles(1, 3, 10)),
        ("TICK/USD", 0, None, malformed_candles[4:]),
        ("_BAD/USD", 0, "", None),
        ("UNASKED/USD", 0, None, make_candles(0, 4, 11)),
    ]
    return [
        (symbol, page_no, None, START, error, candles)
        for symbol, page_no, error, candles in pages
    ]


def make_csv_bodies():
    def make_csv_lines(n, seed):
        bars = enumerate(make_random_bars(n, seed))
        return "".join(
            f"{to_epoch_millis(hour(i))},{','.join(map(repr, bar))}\n"
            for i, bar in bars
        )

    header = "timestamp,open,high,low,close,volume\n"
    # These lines are intentionally malformed.
    malformed_lines = [
        *(
            f"{text},1,1,1,1,1"
            for text in ("2024-02-30", "2024-01-01T24:00", "2024-01-01Z")
        ),
        *(
            f"{text},1,1,1,1,1"
            for text in ("01/02/2024", "17040672000000", "-5", "2024-1-1")
        ),
        *(
            f"{text},1,1,1,1,1"
            for text in ("2024-01-01T10:60", "2024-01-01 10", "1.7e12")
        ),
        *(
            f"1,{text},1,1,1,1"
            for text in ("inf", "0x1f", "1d", '"1,5"', "1e", "--1", "None", ".")
        ),
        "1,1,1,1,1,1,",
    ]
    return {
        "PASSUSD_1h_data.csv": header + make_csv_lines(550, 3),
        "LONGUSD_1h_data.csv": header
        + make_csv_lines(120, 1)
        + make_csv_lines(3, 2).rstrip(),
        "longusd_1h_data.csv": (
            '\ufeff\r\n\n,"v","note, long",c,l,h,o,Date\r\n'
            '0,5,"a ""b"", c",10.5,9,11,10,2024-01-01T02:00:00+02:00\r\n'
            "\r\n"
            '1, 6 ,é," 1.1e1 ",+9.,12,.5e2,2024-01-01 01:00\r\n'
            "2,7,,11,9,12,10,2024-01-02\r\n"
            "3,7,,11,9,12,10,2024-01-01T03:30-05:30\r\n"
            "4,7,,11,9,12,10,2024-01-01T04:00:00.123456Z\r\n"
            "5,7,,11,9,12,10,1704067200\r\n"
            "6,0,,11,9,12,10,2024-01-02T00:00Z\r\n"
            "7,NaN,,N/A,null,NA,nan,2024-03-10 02:30:00\r\n"
            "8,7,,11,9,12,10,NULL\r\n"
            "9,7\r\n"
            " \r\n"
        ),
        "FUTUSD:USD-240329_1h_data.csv": header + make_csv_lines(4, 4),
        "_BADUSD_1h_data.csv": header
        + make_csv_lines(2, 5)
        + "\n".join(malformed_lines)
        + "\n"
        + header,
        "HALTUSD_1H_data.csv": "Timestamp,open,Open, high,low,close\n"
        + make_csv_lines(2, 6),
        "FLATUSD_15m_data.csv": header,
        "EMPTYUSD_1h_data.csv": "",
        "DEADUSD_1h_data.csv": "\ufeff\n\r\n",
        ".hidden [1] 100%+é{a,b}*?.csv": header + make_csv_lines(2, 7),
        "a%20b=c#.csv": header + make_csv_lines(1, 8),
        "plain text.csv.gz": header + make_csv_lines(1, 9),
    }


def member_scores():
    rng, rows = random.Random(2), []

    def add_scores(symbol, fold, scores):
        rows.extend(
            (symbol, fold, hour(i * 5 - 20), *row) for i, row in enumerate(scores)
        )

    def generate_noisy_scores(n):
        for _ in range(n):
            label = rng.choice([0, 0, 0, 1, 1, None])
            mean = 0.55 if label else 0.45
            probs = [round(min(max(rng.gauss(mean, 0.2), 0), 1), 2) for _ in range(3)]
            yield label, *(None if rng.random() < 0.03 else p for p in probs)

    for fold in (1, 2, 4, 5):
        add_scores("LONG/USD", fold, generate_noisy_scores(200))
    add_scores("PASS/USD", 1, [(0, 0.1, 0.1, 0.1), (1, 0.9, 0.9, 0.9)] * 5)
    add_scores("PASS/USD", 2, [(1, 0.1, 0.1, 0.1), (0, 0.9, 0.9, 0.9)] * 5)
    add_scores("PASS/USD", 3, [(None, 0.6, 0.6, 0.6)] * 3)
    add_scores("PASS/USD", 4, [(0, 0.2, None, 0.2)] * 9)
    add_scores("PASS/USD", 5, [(pct % 3 % 2, *[pct / 100] * 3) for pct in range(101)])
    add_scores("PAS/SUSD", 3, [(1, None, None, None), (1, 1.0, 1.0, 1.0)])
    add_scores(
        "long/usd", 1, [(i % 2, 0.5 + i * 1e-9, 0.5, 0.5 - i * 1e-7) for i in range(40)]
    )
    rows += rng.sample(rows, 80)
    rng.shuffle(rows)
    return rows
