"""Tests for compressed serialization of validation-fold models."""

import pytest
from candlewick.models.specs import RandomForest
from candlewick.models.tables import decode_trees, encode_trees
from candlewick.models.trees import allocate_trees
from candlewick.operators.samples import WalkForward
from candlewick.operators.series import Series
from candlewick.plans.experiment import Experiment, TrainingSettings
from candlewick.session import pin
from tests.helpers import make_bars_df, make_random_bars


def test_compresses_only_validation_fold_models(spark):
    settings = TrainingSettings(
        min_samples=200, walk=WalkForward(1), models=[RandomForest(20)]
    )
    experiment = Experiment(
        Series.of(make_bars_df(spark, A=make_random_bars(400, 1))), settings
    )
    fold_model, refit_model = sorted(experiment.fit([1, 2]).collect())
    assert 10 * len(fold_model.trees) < decode_trees(fold_model).nbytes
    assert refit_model.trees == decode_trees(refit_model).tobytes()


def test_decode_rejects_truncated_compressed_trees():
    row = encode_trees(RandomForest.name, allocate_trees(5, 4, 3), compressed=True)
    with pytest.raises(ValueError):
        # Truncate the payload to simulate corruption.
        decode_trees(row | {"trees": row["trees"][:-3]})
