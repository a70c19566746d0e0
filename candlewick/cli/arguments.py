"""The commands' options. They are checked before a Spark session is started."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from candlewick import __version__
from candlewick.cli import commands
from candlewick.config import Config, load_config
from candlewick.queries.catalog import get_all_queries
from candlewick.sources import watchlist
from candlewick.streaming.feeds import FILES_PER_BATCH

Parser = argparse.ArgumentParser


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = Parser(
        prog="candlewick", description="Market bars to validated trading signals."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(function: Callable, *option_groups: Callable[[Parser], None]) -> Parser:
        summary = function.__doc__.splitlines()[0]
        own = subparsers.add_parser(
            function.__name__, help=summary, description=summary
        )
        own.set_defaults(command=function, column_width=40)
        for add_options in (*option_groups, _general_options):
            add_options(own)
        return own

    fetch = command(commands.fetch, _request_options)
    fetch.add_argument(
        "--exchange", required=True, metavar="NAME", help="a ccxt exchange"
    )
    fetch.add_argument(
        "--output", required=True, metavar="FOLDER", help="where pages are kept"
    )

    prepare = command(commands.prepare, _request_options, _source_options)
    prepare.add_argument(
        "--output", required=True, metavar="PATH", help="a new Parquet table"
    )

    train = command(commands.train, _request_options, _source_options, _model_folder)
    train.add_argument(
        "--waves", type=_count, default=1, help="save in this many instalments"
    )
    train.add_argument(
        "--resume", action="store_true", help="skip what this run has saved"
    )
    train.add_argument(
        "--reports", metavar="FOLDER", help="also store the detailed reports"
    )

    score = command(commands.score, _request_options, _source_options, _model_folder)
    score.add_argument(
        "--signals", required=True, metavar="PATH", help="a new Parquet table"
    )

    command(commands.models, _model_folder)
    command(commands.outcomes, _model_folder)

    predictions = command(commands.predictions, _model_folder)
    predictions.add_argument(
        "--output", required=True, metavar="PATH", help="a new Parquet table"
    )

    evaluate = command(commands.evaluate)
    evaluate.add_argument(
        "--scores", required=True, metavar="PATH", help="the members' scores"
    )
    evaluate.add_argument(
        "--reports", required=True, metavar="FOLDER", help="a new folder"
    )

    follow = command(commands.follow, _kept_table_options)
    follow.add_argument(
        "--input", required=True, metavar="FOLDER", help="where files land"
    )
    follow.add_argument(
        "--interval", help="keep running and poll this often, e.g. '1 minute'"
    )
    follow.add_argument(
        "--files-per-batch", type=_count, default=FILES_PER_BATCH, metavar="N"
    )

    snapshot = command(commands.snapshot, _kept_table_options)
    snapshot.add_argument(
        "--output", required=True, metavar="PATH", help="a new Parquet table"
    )

    command(commands.compact, _kept_table_options).set_defaults(column_width=0)

    repair = command(commands.repair, _request_options)
    repair.add_argument(
        "--exchange", required=True, metavar="NAME", help="a ccxt exchange"
    )
    repair.add_argument(
        "--folder", required=True, help="where `follow bars` keeps its table"
    )

    land = command(commands.land)
    land.add_argument(
        "--input", required=True, metavar="FOLDER", help="where CSV files land"
    )
    land.add_argument("--folder", required=True, help="where bars and ledger are kept")
    land.add_argument(
        "--interval", help="keep running and poll this often, e.g. '1 minute'"
    )
    land.add_argument(
        "--files-per-batch", type=_count, default=FILES_PER_BATCH, metavar="N"
    )

    query = command(commands.query)
    query.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds <table>.parquet"
    )
    query.add_argument(
        "--output", metavar="PATH", help="store the result as a new Parquet table"
    )
    query.add_argument(
        "--side-outputs", metavar="FOLDER", help="keep what else the query stores"
    )

    options = parser.parse_args(argv)
    given = vars(options).get
    if given("table") == "signals" and not given("models"):
        parser.error("the signals table needs --models")
    if given("exchange") and given("watchlist") and not given("timeframes"):
        parser.error("fetching a --watchlist needs --timeframes")
    return options


def _general_options(parser: Parser) -> None:
    parser.add_argument(
        "--config",
        type=_config,
        default=Config(),
        metavar="FILE",
        help="settings, in TOML",
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING"]
    )


def _request_options(parser: Parser) -> None:
    wanted = parser.add_mutually_exclusive_group(required=True)
    wanted.add_argument("--symbols", nargs="+", metavar="BASE/QUOTE")
    wanted.add_argument(
        "--watchlist", metavar="PATH", help="a Parquet table of requests"
    )
    parser.add_argument(
        "--timeframe",
        default=watchlist.DEFAULT_TIMEFRAME,
        help="the bar length of --symbols",
    )
    parser.add_argument(
        "--limit-bars",
        type=_count,
        default=watchlist.DEFAULT_LIMIT_BARS,
        metavar="N",
        help="how many of the newest bars of --symbols to take from pages or an exchange",
    )
    parser.add_argument(
        "--until",
        type=_instant,
        metavar="TIME",
        help="fetch --symbols up to this ISO time instead of now, so that a rerun can resume",
    )
    parser.add_argument(
        "--timeframes", metavar="PATH", help="a Parquet table of bar lengths"
    )


def _source_options(parser: Parser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--csv", metavar="FOLDER", help="read one CSV export per symbol"
    )
    source.add_argument(
        "--feed", metavar="PATH", help="read a Parquet table of raw bars"
    )
    source.add_argument(
        "--bars", metavar="PATH", help="read a Parquet table of clean bars"
    )
    source.add_argument(
        "--pages", metavar="PATH", help="read a Parquet table of candle pages"
    )
    source.add_argument(
        "--fetched", metavar="FOLDER", help="read what `fetch` has stored"
    )
    source.add_argument(
        "--exchange", metavar="NAME", help="fetch pages from a ccxt exchange"
    )


def _model_folder(parser: Parser) -> None:
    parser.add_argument(
        "--models", required=True, metavar="FOLDER", help="the model folder"
    )


def _kept_table_options(parser: Parser) -> None:
    parser.add_argument("table", choices=[*commands.INCREMENTAL_TABLES, "signals"])
    parser.add_argument(
        "--folder", required=True, help="where the table and its state are kept"
    )
    parser.add_argument(
        "--models", metavar="FOLDER", help="the model folder, for signals"
    )


def _count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _config(path: str) -> Config:
    try:
        return load_config(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
