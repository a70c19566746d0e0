"""Test fitting and scoring on Spark with a synthetic signal, degenerate labels and sharded fits."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.models import diagnostics, draws, fitting, scoring, sharded
from candlewick.models.fitting import fit_models
from candlewick.models.specs import ExtraTrees, GradientBoosting, RandomForest
from candlewick.models.tables import decode_trees
from candlewick.operators.reports import member_scorecard
from candlewick.schema import MEMBER_COLUMNS
from candlewick.session import pin
from tests.helpers import override_size_limits

N_ROWS, N_FEATURES, DRIVING_FEATURE = 1_500, 8, 5
FOREST = RandomForest(n_trees=40)
BOOSTER = GradientBoosting(n_trees=40)
MODEL_SPECS = (FOREST, ExtraTrees(n_trees=40), BOOSTER)


def make_frame(seed):
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(N_ROWS, N_FEATURES))
    signal_labels = rng.random(N_ROWS) < 1 / (
        1 + np.exp(3 - 2 * values[:, DRIVING_FEATURE])
    )
    labels = {
        "planted": signal_labels,
        "shuffled": rng.permutation(signal_labels),
        "never": 0,
        "always": 1,
    }
    columns = {"fold": 1, "n_train": N_ROWS, "sample_no": range(N_ROWS)}
    symbol_pdfs = [
        pd.DataFrame(
            {
                "symbol": name,
                **columns,
                "label": label,
                "feature_values": values.tolist(),
            }
        )
        for name, label in labels.items()
    ]
    return pd.concat(symbol_pdfs).astype({"fold": "int32", "label": "int32"})


@pytest.fixture(scope="module")
def training(spark):
    return pin(spark.createDataFrame(make_frame(0)))


@pytest.fixture(scope="module")
def held_out(spark):
    return pin(spark.createDataFrame(make_frame(1)))


@pytest.fixture(scope="module")
def models(training):
    return pin(fit_models(training, MODEL_SPECS))


def collect_serialized_trees(models):
    return {(row.symbol, row.model): bytes(row.trees) for row in models.collect()}


def predict_per_tree(models, model_name):
    """Return per-tree predictions (trees on axis 0) and labels for the "planted" training rows."""
    (model,) = models.where(f"symbol = 'planted' AND model = '{model_name}'").collect()
    training_pdf = make_frame(0).query("symbol == 'planted'")

    def traverse_tree(tree, values):
        node = 1
        while node < len(tree["cut"]):
            node = 2 * node + int(
                np.float32(values[tree["feature"][node]]) > tree["cut"][node]
            )
        return float(tree["leaf"][node - len(tree["cut"])])

    tree_preds = [
        [traverse_tree(tree, row) for row in training_pdf["feature_values"]]
        for tree in decode_trees(model)
    ]
    return np.array(tree_preds), training_pdf["label"].to_numpy()


def test_auc_is_high_for_signal_and_near_chance_for_noise(models, held_out):
    scorecard = member_scorecard(scoring.predict(held_out, models)).collect()
    assert len(scorecard) == 12
    for row in scorecard:
        min_auc, max_auc = {"planted": (0.83, 1), "shuffled": (0.43, 0.57)}.get(
            row.symbol, (0.5, 0.5)
        )
        assert min_auc <= row.auc <= max_auc, row


def test_single_class_labels_are_predicted_exactly(models, held_out):
    scored_df = scoring.predict(held_out.where("symbol IN ('never', 'always')"), models)
    predictions = (
        scored_df.select("label", *MEMBER_COLUMNS.values()).distinct().collect()
    )
    assert sorted(predictions) == [(0, 0.0, 0.0, 0.0), (1, 1.0, 1.0, 1.0)]


def test_probabilities_match_reference_tree_traversal(models, training):
    scored = scoring.predict(training.where("symbol = 'planted'"), models)
    scored = scored.toPandas().sort_values("sample_no")
    for model_name, column in MEMBER_COLUMNS.items():
        tree_preds, _ = predict_per_tree(models, model_name)
        is_boosted = model_name == BOOSTER.name
        expected = (
            1 / (1 + np.exp(-tree_preds.sum(axis=0)))
            if is_boosted
            else tree_preds.mean(axis=0)
        )
        np.testing.assert_allclose(scored[column], expected, rtol=1e-12)


def test_predict_returns_null_for_missing_members_and_drops_symbols_without_models(
    models, held_out
):
    scored_df = scoring.predict(
        held_out, models.where("symbol = 'planted' AND model = 'extra_trees'")
    )
    counts = scored_df.agg(*map(F.count, ["*", *MEMBER_COLUMNS.values()])).first()
    assert counts == (N_ROWS, 0, N_ROWS, 0)


def test_large_job_replicates_models_once_per_task_sized_block(
    spark, models, held_out, monkeypatch
):
    replica_counts = []
    original_replicate = scoring.replicate

    def spy_replicate(*args):
        replica_counts.append(original_replicate(*args).count())
        return original_replicate(*args)

    monkeypatch.setattr(scoring, "replicate", spy_replicate)
    with override_size_limits(spark, task_rows=75):
        scoring.predict(held_out, models)
    assert replica_counts == [models.count() * N_ROWS // 75]


def test_models_are_independent_of_row_order_partitioning_and_other_symbols(
    models, training, monkeypatch
):
    monkeypatch.setattr(fitting, "ROWS_PER_PART", 500)
    shuffled_df = training.where("symbol = 'planted'").orderBy(F.rand(1)).repartition(5)
    assert collect_serialized_trees(
        fit_models(shuffled_df, MODEL_SPECS)
    ) == collect_serialized_trees(models.where("symbol = 'planted'"))


@pytest.mark.parametrize(("rows_per_part", "fit_rows"), [(10**6, None), (900, 5_000)])
def test_nested_folds_sharing_rows_match_independent_fits(
    spark, training, monkeypatch, rows_per_part, fit_rows
):
    df = training.where("symbol = 'planted'")
    specs = (RandomForest(7, 3), GradientBoosting(3))
    folds_expr = F.expr(
        "transform(array(1, 2, 3), fold -> struct(fold, 500L * fold AS n_train))"
    )
    exploded_df = (
        df.drop("fold", "n_train")
        .select("*", F.inline(folds_expr))
        .where("sample_no < n_train")
    )
    expected = sorted(fit_models(exploded_df, specs).collect())
    monkeypatch.setattr(fitting, "ROWS_PER_PART", rows_per_part)
    with override_size_limits(spark, fit_rows=fit_rows):
        assert (
            sorted(
                fit_models(df, specs, fitting.FitPlan(["symbol"], folds_expr)).collect()
            )
            == expected
        )


def test_shared_rows_with_per_fold_features_match_independent_fits(spark, training):
    df = training.where("symbol = 'planted'")
    specs = (RandomForest(4, 2), GradientBoosting(3))
    folds_expr = F.expr(
        "transform(array(1, 2, 3), fold -> struct(fold, 500L * fold AS n_train))"
    )
    positions_df = spark.createDataFrame(
        [
            ("planted", 1, [5, 0, 2]),
            ("planted", 2, [7, 5, 1]),
            ("planted", 3, [3, 6, 5]),
        ],
        "symbol string, fold int, positions array<int>",
    )
    exploded_df = (
        df.drop("fold", "n_train")
        .select("*", F.inline(folds_expr))
        .where("sample_no < n_train")
    )
    selected_values = F.expr("transform(positions, i -> feature_values[i])")
    per_fold_df = exploded_df.join(positions_df, ["symbol", "fold"]).withColumn(
        "feature_values", selected_values
    )
    expected = sorted(fit_models(per_fold_df, specs).collect())
    with override_size_limits(spark, fit_rows=5_000):
        actual_df = fit_models(
            df, specs, fitting.FitPlan(["symbol"], folds_expr, positions_df)
        )
    assert sorted(actual_df.collect()) == expected


def test_sharded_fits_match_single_task_fits(spark, training, monkeypatch):
    monkeypatch.setattr(sharded, "MERGE_FAN_IN", 3)
    monkeypatch.setattr(sharded, "PASSES_PER_REFRESH", 5)
    specs = (RandomForest(6, 4), ExtraTrees(5, 3), GradientBoosting(3))
    single_task_trees = collect_serialized_trees(fit_models(training, specs))
    with override_size_limits(spark, fit_rows=1_200):
        assert (
            collect_serialized_trees(fit_models(training, specs)) == single_task_trees
        )


def test_out_of_bag_accuracy_excludes_trees_trained_on_the_row(models, training):
    tree_preds, labels = predict_per_tree(models, FOREST.name)
    oob_mask = (
        draws.bootstrap_counts(
            FOREST.seed, np.arange(len(tree_preds)), np.arange(N_ROWS)
        )
        == 0
    )
    p_oob = (tree_preds * oob_mask).sum(axis=0) / oob_mask.sum(axis=0)
    accuracy_df = diagnostics.out_of_bag_accuracy(training, models, FOREST)
    result = {row.symbol: row for row in accuracy_df.collect()}
    planted = result["planted"]
    assert (planted.n_samples, planted.n_scored) == (N_ROWS, N_ROWS)
    assert planted.oob_accuracy == pytest.approx(((p_oob > 0.5) == labels).mean())
    assert planted.in_sample_accuracy == pytest.approx(
        ((tree_preds.mean(0) > 0.5) == labels).mean()
    )
    assert result["never"].oob_accuracy == result["always"].in_sample_accuracy == 1


def test_holdout_loss_matches_weighted_deviance_of_held_out_rows(models, training):
    tree_preds, labels = predict_per_tree(models, BOOSTER.name)
    p = 1 / (1 + np.exp(-tree_preds.cumsum(axis=0)))
    holdout_mask = ~draws.in_subsample(
        BOOSTER.seed, np.arange(len(tree_preds)), np.arange(N_ROWS), 0.8
    )
    deviance = -2 * np.log(np.where(labels == 1, p, 1 - p))
    expected = np.average(
        deviance, axis=1, weights=holdout_mask / np.bincount(labels)[labels]
    )

    losses_pdf = (
        diagnostics.holdout_losses(training, models, BOOSTER)
        .toPandas()
        .sort_values("stage")
    )
    assert set(losses_pdf["symbol"]) == {"planted", "shuffled"}
    planted_pdf = losses_pdf.query("symbol == 'planted'")
    np.testing.assert_allclose(planted_pdf["holdout_loss"], expected, rtol=1e-8)
    np.testing.assert_array_equal(planted_pdf["n_left_out"], holdout_mask.sum(axis=1))
    assert list(planted_pdf.query("is_final")["stage"]) == [BOOSTER.n_trees]


def test_informative_feature_has_highest_importance(spark, models):
    feature_names = [f"f{i}" for i in range(N_FEATURES)]
    feature_lists_df = spark.createDataFrame(
        [("planted", feature_names), ("never", feature_names)],
        "symbol string, feature_names array<string>",
    )
    importances_pdf = diagnostics.importances(models, feature_lists_df).toPandas()
    assert (importances_pdf.query("symbol == 'never'")["importance"] == 0).all()
    for _, model_pdf in importances_pdf.query("symbol == 'planted'").groupby("model"):
        assert model_pdf["importance"].sum() == pytest.approx(1)
        assert (
            model_pdf.loc[model_pdf["importance"].idxmax(), "feature"]
            == feature_names[DRIVING_FEATURE]
        )
