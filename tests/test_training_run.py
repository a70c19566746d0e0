"""End-to-end tests for the training job: saving, rerunning, resuming and scoring."""

from dataclasses import replace

import numpy as np
import pytest

from candlewick import cli
from candlewick.models.specs import ExtraTrees, GradientBoosting, RandomForest
from candlewick.operators.samples import WalkForward
from candlewick.plans.experiment import TrainingSettings
from candlewick.queries import inputs
from candlewick.session import configured, pin
from candlewick.sources.watchlist import request_symbols
from tests.helpers import make_bars_df, make_random_bars, records

SMALL_SETTINGS = TrainingSettings(
    min_samples=200,
    n_features=6,
    walk=WalkForward(2),
    models=(RandomForest(8), ExtraTrees(8), GradientBoosting(8)),
)
BARS_BY_SYMBOL = {
    "A": make_random_bars(400, 1),
    "B": make_random_bars(300, 2),
    "short": make_random_bars(249, 3),
}


def train(spark, run, **bars_by_symbol):
    report = run.from_bars(
        request_symbols(spark, bars_by_symbol), make_bars_df(spark, **bars_by_symbol)
    )
    return records(report, "symbol")


def load_saved_trees(store):
    return {
        (row.symbol, row.model): bytes(row.trees)
        for row in store.load().models.collect()
    }


def fail_on_call(monkeypatch, table, call_number):
    original_save, calls = table.save, []

    def save_or_fail(*args):
        calls.append(args)
        if len(calls) == call_number:
            raise OSError("stopped for the test")
        original_save(*args)

    monkeypatch.setattr(table, "save", save_or_fail)


def test_cli_trains_and_scores(spark, odd_dir, tmp_path, capsys):
    common_args = [
        "--symbols",
        "PASS/USD",
        "_BAD/USD",
        "NONE/USD",
        "--models",
        str(tmp_path / "models"),
    ]
    cli.main(
        ["train", *common_args, "--csv", inputs.materialize_csv_files(spark, odd_dir)]
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    for line in (
        "PASS/USD|trained|550|500|20|",
        "_BAD/USD|refused|0|",
        "NONE/USD|no_file|0|",
    ):
        assert line in stdout
    assert "|malformed|[]|[]|" in stdout

    signals_path = str(tmp_path / "signals")
    source_args = ["--pages", f"{odd_dir}/candle_pages.parquet", "--limit-bars", "100"]
    cli.main(["score", *common_args, *source_args, "--signals", signals_path])
    assert spark.read.parquet(signals_path).groupBy("symbol").count().collect() == [
        ("PASS/USD", 51)
    ]


@pytest.mark.parametrize(
    "wrong", [{"n_features": 24}, {"n_features": 0}, {"min_samples": 5}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        TrainingSettings(**wrong)
