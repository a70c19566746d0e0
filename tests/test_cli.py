"""End-to-end tests for the CLI commands."""

import logging
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candlewick import cli
from candlewick.queries import inputs
from candlewick.queries.catalog import get_all_queries

SMALL_MODELS_TOML = """
[training]
n_features = 4
n_folds = 2
[models]
random_forest.n_trees = 3
extra_trees.n_trees = 3
gradient_boost.n_trees = 3
"""


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout with spaces removed."""

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_trains_watchlist_using_config_file(run, odd_dir, tmp_path, caplog):
    (tmp_path / "small.toml").write_text(SMALL_MODELS_TOML)
    train_output = run(
        *("train", "--watchlist", f"{odd_dir}/watchlist.parquet"),
        *("--feed", f"{odd_dir}/raw_bars.parquet"),
        *("--models", tmp_path / "models", "--config", tmp_path / "small.toml"),
    )
    assert "|PASS/USD|trained|550|500|4|" in train_output
    assert "|PAS/SUSD|skipped|549|499|NULL|" in train_output
    assert "Fitting models took" in caplog.text
    models_output = run("models", "--models", tmp_path / "models")
    assert "|PASS/USD|500|2|1|" in models_output and "PAS/SUSD" not in models_output
    outcomes_output = run("outcomes", "--models", tmp_path / "models")
    assert "|PAS/SUSD|skipped|NULL|NULL|NULL|549|" in outcomes_output
    run("predictions", "--models", tmp_path / "models", "--output", tmp_path / "copy")
    assert (
        pq.read_table(tmp_path / "copy")["symbol"].to_pylist().count("PASS/USD")
        == 2 * 166
    )


def test_logs_warnings_for_missing_and_malformed_files(
    run, spark, odd_dir, tmp_path, caplog
):
    source_args = ("--csv", inputs.materialize_csv_files(spark, odd_dir))
    run(
        "prepare",
        "--symbols",
        "_BAD/USD",
        "NONE/USD",
        *source_args,
        "--output",
        tmp_path / "training",
    )
    assert {
        record.message for record in caplog.records if record.levelno == logging.WARNING
    } == {
        "1 symbols have no bars (malformed), such as _BADUSD_1h_data.csv",
        "1 symbols have no bars (no_file), such as NONEUSD_1h_data.csv",
    }


def test_land_prints_ingestion_ledger(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("time,o,h,l,c,v\n1,1,1,1,1,1\n2,1,1,1,1,0\n")
    output = run("land", "--input", tmp_path / "in", "--folder", tmp_path / "out")
    assert "|a.csv|loaded|2|1|" in output


def test_resampled_bars_are_saved_and_usable_by_prepare(
    run, spark, odd_dir, tmp_path, caplog
):
    data_dir = shutil.copytree(odd_dir, tmp_path / "data")
    timeframes = {
        "timeframe": ["1h", "2h", "3h"],
        "step_ms": [3_600_000, 7_200_000, 10_800_000],
    }
    pq.write_table(pa.table(timeframes), data_dir / "timeframes.parquet")
    run(
        "query",
        "resample_bars",
        "--data",
        data_dir,
        "--side-outputs",
        tmp_path / "side",
    )
    (resampled_dir,) = (tmp_path / "side" / "resampled-bars").iterdir()
    assert str(resampled_dir) in caplog.text

    source_args = ("--symbols", "PASS/USD", "--bars", resampled_dir / "timeframe=2h")
    run("prepare", *source_args, "--output", tmp_path / "training")
    assert spark.read.parquet(str(tmp_path / "training")).count() == 550 // 2 - 50


def test_every_query_has_docstring():
    assert [
        name for name, query in get_all_queries().items() if not query.__doc__
    ] == []


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("query nonsense --data d", "invalid choice"),
        ("follow signals --input i --folder f", "needs --models"),
        ("fetch --watchlist w --exchange x --output o", "needs --timeframes"),
        (
            "train --symbols A --csv c --models m --waves 0",
            "not a positive whole number",
        ),
        ("train --symbols A --csv c --pages p --models m", "not allowed with"),
        ("models --models m --config absent.toml", "No such file"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
    assert complaint in capsys.readouterr().err
