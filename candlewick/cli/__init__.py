"""Command-line interface. Run `python -m candlewick --help` to list the commands."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from candlewick.cli.arguments import parse_arguments
from candlewick.session import build_session

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("candlewick").setLevel(options.log_level)
    spark = SparkSession.getActiveSession() or build_session(
        settings=options.config.spark
    )
    options.command(spark, options).show(
        MAX_DISPLAY_ROWS, truncate=options.column_width
    )
