"""Tests for the CSV directory source and the exchange fetcher, using synthetic files and responses."""

import sys
import time
from itertools import count
from types import SimpleNamespace

import numpy as np
import pytest

from candlewick import cli
from candlewick.session import configured
from candlewick.sources import watchlist
from candlewick.sources.exchange import (
    Exchange,
    ccxt_connector,
    fetch_pages,
    pull_history,
)
from tests.helpers import hour, to_epoch_millis, records

HOUR_MS = 3_600_000

DIRTY_CSV = """open_time,o,h,l,c,v,note
1704070800000,10,12,9,11,5,out of order
1704067200000,10,11,9,10,5,replaced by the next row
2024-01-01T02:00:00+02:00,10,11,9,10.5,6,kept
1704074400000,11,12,10,11,4,replaced by the next row
1704074400000,11,12,10,11,0,wins and is then dropped
1704078000000,11,12,10,NaN,3,dropped
1704081600000,11,12,-1,11,3,dropped
1704085200000,11,12,10,,3,dropped
"""


def make_hourly_requests(spark, symbols, limit_bars):
    requests = watchlist.request_symbols(spark, symbols, "1h", limit_bars, hour(0.5))
    return watchlist.with_step(requests, watchlist.timeframe_table(spark, "1h"))


def make_logging_exchange(
    log_path, unavailable=(), halted=range(0), **exchange_options
):
    """Build a fake exchange that logs call times and fails the first request for each page."""

    def connect():
        attempted_pages = set()

        def fetch_ohlcv(symbol, timeframe, since, limit):
            with open(log_path, "a") as log_file:
                log_file.write(f"{time.monotonic()}\n")
            if symbol in unavailable or (symbol, since) not in attempted_pages:
                attempted_pages.add((symbol, since))
                raise ConnectionError("busy")
            timestamps = (since + i * HOUR_MS for i in range(limit + 5))
            return [
                [ms, 1, 2 + ms % 7, 1, 2 + ms % 7, 3]
                for ms in timestamps
                if ms not in halted
            ]

        return SimpleNamespace(fetch_ohlcv=fetch_ohlcv)

    return Exchange(connect, backoff_seconds=0, **exchange_options)


def test_interrupted_pull_refetches_only_uncommitted_pages(
    spark, tmp_path, monkeypatch
):
    def fetch_twice_then_fail(plan, exchange):
        if next(call_counter) > 2:
            raise OSError("stopped for the test")
        return fetch_pages(plan, exchange)

    def pull(log_name):
        exchange = make_logging_exchange(
            tmp_path / log_name, requests_per_second=1_000, pages_per_commit=4
        )
        return pull_history(
            make_hourly_requests(spark, "AB", 5_000), exchange, str(tmp_path / "pages")
        )

    call_counter = count(1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("candlewick.sources.exchange.fetch_pages", fetch_twice_then_fail)
        pull("first")
    assert pull("second").where("size(candles) = 1000").count() == 10
    assert [
        len(np.loadtxt(tmp_path / log_name)) for log_name in ("first", "second")
    ] == [2 * 8, 2 * 2]


def test_no_pages_are_lost_when_last_commit_starts_new_plan_scan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("candlewick.sources.exchange.ROUNDS_PER_SCAN", 2)
    exchange = make_logging_exchange(
        tmp_path / "calls", requests_per_second=1_000, pages_per_commit=2
    )
    pages = pull_history(
        make_hourly_requests(spark, "A", 5_000), exchange, str(tmp_path / "pages")
    )
    assert sorted(row.page_no for row in pages.collect()) == list(range(5))


def test_rate_limit_applies_across_all_connections(spark, tmp_path):
    exchange = make_logging_exchange(
        tmp_path / "calls", requests_per_second=20, connections=3
    )
    pull_history(
        make_hourly_requests(spark, list("ABCDEFGH"), 3_000),
        exchange,
        str(tmp_path / "pages"),
    )
    call_times = np.sort(np.loadtxt(tmp_path / "calls"))
    calls_per_second = np.searchsorted(call_times, call_times + 1) - np.arange(
        len(call_times)
    )
    assert len(call_times) == 48
    assert calls_per_second.max() <= exchange.requests_per_second + exchange.connections


def test_cli_fetch_and_prepare_handle_long_trading_halt(
    spark, tmp_path, monkeypatch, capsys
):
    halt_range = range(to_epoch_millis(hour(-2_100)), to_epoch_millis(hour(-900)))
    connect = make_logging_exchange(tmp_path / "calls", halted=halt_range).connect
    monkeypatch.setattr(
        "candlewick.sources.exchange.ccxt_connector", lambda *_: connect
    )
    config_path = tmp_path / "fast.toml"
    config_path.write_text("[exchange]\nrequests_per_second = 500\nbackoff_seconds = 0")
    common_args = ["--symbols", "A", "--limit-bars", "2700", "--until", "2024-01-01"]
    pages_path = str(tmp_path / "pages")
    training_path = str(tmp_path / "training")
    for _ in range(2):
        cli.main(
            [
                "fetch",
                *common_args,
                f"--config={config_path}",
                "--exchange",
                "any",
                "--output",
                pages_path,
            ]
        )
        assert "|A|3|1500|0|" in capsys.readouterr().out.replace(" ", "")
    assert len(np.loadtxt(tmp_path / "calls")) == 2 * 3
    cli.main(
        ["prepare", *common_args, "--fetched", pages_path, "--output", training_path]
    )
    assert spark.read.parquet(training_path).count() == 1_450


def test_credentials_are_read_at_connect_time(monkeypatch):
    connect = ccxt_connector("venue", {"timeout": 5})
    monkeypatch.setitem(sys.modules, "ccxt", SimpleNamespace(venue=dict))
    # Dummy API key, not a real credential.
    monkeypatch.setenv("CANDLEWICK_API_KEY", "made-up-key")
    monkeypatch.delenv("CANDLEWICK_API_SECRET", raising=False)
    assert connect() == {"apiKey": "made-up-key", "timeout": 5}


@pytest.mark.parametrize("timeframe", ["1H", "h", "0m", "", "1.5h"])
def test_rejects_unknown_timeframes(spark, timeframe):
    with pytest.raises(ValueError, match="Unknown timeframe"):
        watchlist.timeframe_table(spark, timeframe)
