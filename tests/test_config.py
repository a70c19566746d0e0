"""Tests for loading and validating config files."""

from pathlib import Path

import pytest

from candlewick.config import load_config
from candlewick.models.specs import ExtraTrees, GradientBoosting, RandomForest
from candlewick.plans.experiment import DEFAULT_SETTINGS
from candlewick.sources.exchange import Exchange

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "config" / "example.toml"


@pytest.fixture
def load(tmp_path):
    def load_from_text(text):
        (tmp_path / "settings.toml").write_text(text)
        return load_config(tmp_path / "settings.toml")

    return load_from_text


def test_example_config_matches_defaults(load):
    example_config = load_config(EXAMPLE_CONFIG_PATH)
    assert example_config.training == load("").training == DEFAULT_SETTINGS
    assert Exchange(None, **example_config.pacing) == Exchange(None)


def test_overrides_only_specified_settings(load):
    training = load(
        "[training]\nn_folds = 3\nfee = 0\n[models.extra_trees]\nn_trees = 7"
    ).training
    assert (training.walk.n_folds, training.fee, training.n_features) == (3, 0, 20)
    assert training.models == (
        RandomForest(),
        ExtraTrees(n_trees=7),
        GradientBoosting(),
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[trainig]", "Unknown in the settings file: trainig"),
        ("[training]\nfees = 0.1", r"Unknown in \[training\]: fees"),
        ("[training]\nmodels = 3", r"Unknown in \[training\]: models"),
        ("[training]\nn_folds = 2.5", "must be of type int"),
        ("[training]\nn_features = true", "must be of type int"),
        ("[training]\nn_features = 24", "between 1 and 23"),
        ("[models.svm]", r"Unknown in \[models\]: svm"),
        ("[models.random_forest]\nmax_depth = 40", "between 1 and 12"),
        ("[models.extra_trees]\nn_trees = 0", "at least one tree"),
        ("[models.gradient_boost]\nsubsample = 1.5", "at most 1"),
        ("[exchange]\nconnections = 'many'", "must be of type int"),
    ],
)
def test_invalid_config_raises_descriptive_error(load, text, complaint):
    with pytest.raises(ValueError, match=complaint):
        load(text)
