"""Build the feature table and the labelled training rows derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.bars import all_finite, finite_or_null
from candlewick.operators import indicators
from candlewick.operators.formulas import Formula
from candlewick.operators.series import Series
from candlewick.schema import BAR_COLUMNS, BAR_KEY, FEATURES

# Number of leading bars in a series for which the longest moving average is undefined.
WARMUP_BARS = max(indicators.SMA_PERIODS) - 1


def feature_formula(*extra: Formula) -> Formula:
    """Combine all feature table indicators, at their default periods, with any `extra` formulas."""
    return Formula.together(
        indicators.price_returns(),
        indicators.moving_averages(),
        indicators.rsi(),
        indicators.macd(),
        indicators.bollinger_position(),
        indicators.volume_ratio(),
        indicators.atr(),
        indicators.adx(),
        indicators.rate_of_change(),
        *extra,
    )


# Number of preceding bars that can affect a bar's features.
FEATURE_LOOKBACK_BARS = feature_formula().before


def compute_features(bars: Series) -> Series:
    """Add features to every bar. An undefined feature is null, never NaN or infinite."""
    return _select_feature_columns(bars.compute(feature_formula()))


def _select_feature_columns(computed: Series) -> Series:
    return computed.select(
        *BAR_COLUMNS, *(finite_or_null(name).alias(name) for name in FEATURES)
    )


def build_labelled_rows(
    bars: Series, threshold: float = indicators.RISE_THRESHOLD
) -> Series:
    """Return every bar with its raw feature values, `next_return` and `label`."""
    computed = bars.compute(feature_formula(indicators.next_bar_label(threshold)))
    return computed.select(*BAR_COLUMNS, *FEATURES, "next_return", "label")


def has_all_features() -> Column:
    """Check that a row can be scored: all features are finite (no warm-up or flat period)."""
    return all_finite(FEATURES)


def is_training_sample() -> Column:
    """Check that a labelled row is usable for training: it has all features and a next bar."""
    return has_all_features() & F.col("next_return").isNotNull()


def build_training_rows(
    bars: Series, threshold: float = indicators.RISE_THRESHOLD
) -> Series:
    """Return the complete, labelled rows used for feature selection and training."""
    return build_labelled_rows(bars, threshold).where(is_training_sample())


def fill_features(features: Series) -> DataFrame:
    """Forward-fill null features, then fill any leading nulls with 0.

    `n_carried` and `n_zeroed` count each row's forward-filled and zero-filled features.
    """
    null_count = F.expr(" + ".join(f"int({name} IS NULL)" for name in FEATURES))
    return (
        features.select(*BAR_KEY, *FEATURES, null_count.alias("_n_null"))
        .carry_forward(FEATURES)
        .rows()
        .withColumns(
            {"n_carried": F.col("_n_null") - null_count, "n_zeroed": null_count}
        )
        .fillna(0.0, list(FEATURES))
        .drop("_n_null")
    )


def get_latest_bars(bars: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` rows for each symbol.

    Spark applies a rank limit of up to 1,000 both before and after the shuffle, so even a large
    symbol shuffles at most `limit` rows from each input partition.
    """
    recency = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("ts")))
    return (
        bars.withColumn("_recency", recency)
        .where(F.col("_recency") <= limit)
        .drop("_recency")
    )


def compute_latest_features(bars: DataFrame) -> DataFrame:
    """Compute features for each symbol's latest bar, using only its lookback window."""
    recent_bars = Series.of_short(get_latest_bars(bars, FEATURE_LOOKBACK_BARS + 1))
    computed = recent_bars.compute(feature_formula(indicators.next_bar_label()))
    return _select_feature_columns(computed.where("next_ts IS NULL")).rows()
