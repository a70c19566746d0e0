"""Test thresholds and reports on hand-computed cases, and approximations against exact values."""

import numpy as np
import pandas as pd
import pytest

from candlewick.operators import reports, roc, thresholds
from candlewick.queries import bars, evaluation, indicators_sql
from candlewick.schema import FOLD_KEY
from candlewick.session import configured
from tests.brute_force import pairwise_score_differences, pairwise_auc
from tests.helpers import NO_COALESCE_CONF, records, run_sql

SCORED_ROWS = [(0.205, 0), (0.405, 0), (0.455, 1), (0.555, 0), (0.555, 1), (0.805, 1)]


def scored(spark, *folds):
    rows = [
        ("A", fold, *row)
        for fold, fold_rows in enumerate(folds, 1)
        for row in fold_rows
    ]
    df = spark.createDataFrame(rows, "symbol string, fold int, p double, label int")
    return df.selectExpr("*", "abs(p - 0.5D) AS confidence")


def test_sweep_scores_all_31_thresholds(spark):
    sweep = records(
        thresholds.sweep_thresholds(scored(spark, SCORED_ROWS)), "threshold_pct"
    )
    expected = [0.5964] * 6 + [0.7928] * 5 + [0.663067] * 10 + [0.5964] * 10
    assert [row["score"] for row in sweep] == pytest.approx(expected, abs=1e-6)


def test_tuning_selects_lowest_best_threshold_or_falls_back_to_default(spark):
    perfect = [(0.1, 0), (0.9, 1)]
    one_sided = [(0.7, 0), (0.9, 1)]
    inverted = [(0.9, 0), (0.1, 1)]
    tuned = records(
        thresholds.tune_thresholds(
            scored(spark, SCORED_ROWS, perfect, one_sided, inverted)
        ),
        "fold",
    )
    assert [(row["threshold"], row["n_eligible"]) for row in tuned] == [(0.41, 31)] + [
        (0.5, 0)
    ] * 3
    assert [row["score"] for row in tuned[1:]] == [None] * 3


def test_probability_equal_to_threshold_is_not_positive(spark):
    grid_values = [pct / 100 for pct in thresholds.THRESHOLD_PCTS]
    rows = [
        (float(np.nextafter(p, direction)), 1)
        for p in grid_values
        for direction in (0, p, 1)
    ]
    for row in thresholds.sweep_thresholds(scored(spark, rows)).collect():
        assert row.n_positive == sum(p > row.threshold for p, _ in rows)


@pytest.mark.parametrize(
    "settings", [{}, NO_COALESCE_CONF], ids=["one range", "many ranges"]
)
def test_exact_auc_matches_pairwise_auc(spark, settings):
    rng = np.random.default_rng(0)
    score_sets = [
        rng.random(300),
        rng.random(300).round(1),
        0.5 + rng.random(300) * 1e-9,
    ]
    folds = [
        list(zip(p.tolist(), rng.integers(0, 2, 300).tolist())) for p in score_sets
    ]
    folds += [SCORED_ROWS, [(0.0, 1), (1.0, 1)], [(0.0, 1), (1.0, 0)]]
    with configured(spark, settings):
        auc_rows = records(roc.measure(scored(spark, *folds), FOLD_KEY), "fold")
    expected = [pairwise_auc(*np.array(rows).T) for rows in folds]
    assert [row["auc"] for row in auc_rows] == pytest.approx(expected, abs=1e-14)
    assert expected[3:] == pytest.approx([5 / 6, 0.5, 0])


def test_class_report_matches_known_confusion_matrix(spark):
    confusion_df = spark.createDataFrame(
        [("A", 1, 3240, 1793, 322, 470)],
        "symbol string, fold int, tn int, fp int, fn int, tp int",
    )
    report = {
        row.entry: row[3:] for row in reports.class_report(confusion_df).collect()
    }
    expected = {
        "0": (0.91, 0.64, 0.75, 5033),
        "1": (0.21, 0.59, 0.31, 792),
        "accuracy": (None, None, 0.64, 5825),
        "macro avg": (0.56, 0.62, 0.53, 5825),
        "weighted avg": (0.81, 0.64, 0.69, 5825),
    }
    assert report == {
        entry: pytest.approx(metrics, abs=0.005) for entry, metrics in expected.items()
    }


def test_confidence_band_requires_ten_rows(spark):
    scored_df = scored(
        spark, [(0.58, 1)] * 9 + [(0.5, 1)], [(0.58, 1)] * 9 + [(0.99, 0)]
    )
    predictions_df = scored_df.selectExpr("*", "1 AS prediction")
    assert reports.accuracy_by_confidence(predictions_df).collect() == [
        ("A", 2, 5, 10, 100, 0.9)
    ]
    assert reports.high_confidence_report(predictions_df).collect() == [
        ("A", 2, 1, 10, 0, *[None] * 4)
    ]


def test_approx_auc_error_is_bounded_by_near_tie_fraction(spark, odd_dir):
    scores_pdf = run_sql(
        "SELECT DISTINCT * FROM member_scores WHERE label IN (0, 1)", odd_dir
    ).to_pandas()
    scores_pdf["p"] = scores_pdf[["p_rf", "p_et", "p_gb"]].fillna(0) @ [0.4, 0.35, 0.25]
    estimates = evaluation.approx_roc_auc(spark, odd_dir).collect()
    assert len(estimates) == 4 * scores_pdf["symbol"].nunique()
    for row in estimates:
        symbol_pdf = scores_pdf.loc[
            scores_pdf["symbol"] == row.symbol,
            [reports.ALL_MODEL_COLUMNS[row.model], "label"],
        ]
        p, label = symbol_pdf.dropna().to_numpy().T
        score_diffs = np.abs(pairwise_score_differences(p, label))
        near_tie_fraction = ((score_diffs > 0) & (score_diffs < 0.001)).sum() / max(
            len(score_diffs), 1
        )
        assert (row.n_positives, row.n_negatives) == (label.sum(), (1 - label).sum())
        assert row.auc == pytest.approx(
            pairwise_auc(p, label), abs=near_tie_fraction / 2 + 1e-12
        )


@pytest.fixture(params=["odd_dir", "sample_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_feed_profile_is_close_to_exact_counts(spark, any_dir):
    exact = run_sql(
        "SELECT symbol, count(ts) AS n_raw, count(DISTINCT ts) AS n_times FROM raw_bars "
        "WHERE ts IS NOT NULL GROUP BY symbol ORDER BY symbol",
        any_dir,
    )
    approx_pdf = pd.DataFrame(
        records(bars.approx_feed_profile(spark, any_dir), "symbol")
    )
    np.testing.assert_array_equal(approx_pdf["n_raw"], exact["n_raw"])
    np.testing.assert_allclose(approx_pdf["n_times"], exact["n_times"], rtol=0.03)


def test_approx_quantiles_are_observed_returns_within_rank_tolerance(spark, any_dir):
    returns_pdf = run_sql(indicators_sql.RESOLVED_LABELS, any_dir).to_pandas()
    sorted_returns = {
        symbol: np.sort(values)
        for symbol, values in returns_pdf.groupby("symbol")["next_return"]
    }
    quantiles = bars.approx_return_quantiles(spark, any_dir).collect()
    assert len(quantiles) == 7 * len(sorted_returns)
    for row in quantiles:
        ranks = 1 + np.flatnonzero(sorted_returns[row.symbol] == row.next_return)
        assert row.n_returns == len(sorted_returns[row.symbol])
        assert (
            np.abs(ranks - row.n_returns * row.pct / 100).min()
            <= 0.001 * row.n_returns + 1
        )
