"""Test indicators against hand-computed values and pandas, and check their query plans."""

import math

import numpy as np
import pandas as pd
import pytest

from candlewick.operators import indicators
from candlewick.operators.cleaning import clean_series
from candlewick.operators.features import (
    compute_features,
    build_training_rows,
)
from candlewick.operators.formulas import Formula
from candlewick.operators.series import Series
from candlewick.schema import FEATURES
from candlewick.sources.tables import read_table
from tests.helpers import (
    make_bars_df,
    get_executed_plan,
    make_random_bars,
    override_size_limits,
)

_ = math.nan


def to_sorted_pandas(series):
    return series.rows().toPandas().sort_values(["symbol", "ts"], ignore_index=True)


@pytest.mark.parametrize("task_rows", [100_000, 1_500])
def test_ema_matches_pandas_across_price_crash(spark, task_rows):
    bars = make_random_bars(6_000, 1, price=20_000.0) + make_random_bars(
        6_000, 2, price=0.00001
    )
    close = pd.Series([bar[3] for bar in bars])
    formula = indicators.macd().then(
        indicators.exponential_moving_average("close", 2, "fastest")
    )
    with override_size_limits(spark, task_rows=task_rows):
        result = to_sorted_pandas(
            Series.of(make_bars_df(spark, A=bars)).compute(formula)
        )
    for name, span in {"fastest": 2, "ema_12": 12, "ema_26": 26}.items():
        np.testing.assert_allclose(
            result[name], close.ewm(span=span).mean(), rtol=1e-12
        )
    signal = (close.ewm(span=12).mean() - close.ewm(span=26).mean()).ewm(span=9).mean()
    normalized_signal = result["macd_signal"] / close
    np.testing.assert_allclose(
        normalized_signal, signal / close, rtol=1e-11, atol=1e-12
    )
    first_row = result.loc[0, ["ema_12", "ema_26", "macd", "macd_signal"]]
    assert list(first_row) == [close[0], close[0], 0, 0]


def test_features_are_null_rather_than_infinite(spark):
    extreme_bars = [(value,) * 5 for value in (1e-300, 1e308, 1.7e308, 1.0)] * 20
    rows = (
        compute_features(Series.of(make_bars_df(spark, A=extreme_bars)))
        .rows()
        .select(*FEATURES)
        .collect()
    )
    assert all(value is None or math.isfinite(value) for row in rows for value in row)


def test_features_are_independent_of_future_bars_and_other_symbols(spark):
    bars = make_random_bars(2_000, 3)
    prefix_pdf = to_sorted_pandas(
        compute_features(Series.of(make_bars_df(spark, A=bars[:800])))
    )
    full_pdf = to_sorted_pandas(
        compute_features(
            Series.of(make_bars_df(spark, A=bars, B=make_random_bars(90, 4)))
        )
    )
    pd.testing.assert_frame_equal(full_pdf.head(800), prefix_pdf, check_exact=True)


def test_label_threshold_is_exclusive(spark):
    bars_df = make_bars_df(spark, A=[(close,) * 5 for close in (4.0, 5.0, 6.5, 6.5)])
    result = to_sorted_pandas(
        Series.of(bars_df).compute(indicators.next_bar_label(0.25))
    )
    assert list(result["label"]) == [0, 1, 0, 0]


def test_invalid_formulas_raise_value_error():
    with pytest.raises(ValueError, match="disagree"):
        Formula.together(
            indicators.exponential_moving_average("close", 3, "a"),
            indicators.exponential_moving_average("close", 30, "b"),
        )
    with pytest.raises(ValueError, match="factor"):
        indicators.macd(fast=2, slow=200)
    with pytest.raises(ValueError, match="at least 2"):
        indicators.exponential_moving_average("close", 1, "a")


def test_training_rows_for_short_series_require_one_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        build_training_rows(
            clean_series(read_table(spark, sample_dir, "raw_bars"))
        ).rows()
    )
    assert plan.count("Exchange") == 1
    assert plan.count("Window [") == 5
    assert plan.count("row_number()") == plan.count("sum(_range") == 1
    assert "Python" not in plan and "Arrow" not in plan
