"""Technical indicators and the label, as window formulas for `Series.compute`.

Periods are measured in bars and ignore time gaps. A value is null until its window is full, and
on division by zero.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from candlewick.operators.formulas import (
    BLOCK_COLUMN,
    BLOCK_WINDOW,
    SERIES_WINDOW,
    POSITION_COLUMN,
    Formula,
    Layer,
)

# A bar is labelled 1 when the next close is more than this fraction higher.
RISE_THRESHOLD = 0.005

SMA_PERIODS = (5, 20, 50)

# Exponential weights below this are eight orders of magnitude under double precision.
NEGLIGIBLE_WEIGHT = 2.0**-80

# EMAs can share blocks as long as the shortest span's scale factor stays far from overflow.
MAX_SPAN_RATIO = 10

_TRUE_RANGE = (
    "greatest(high - low, abs(high - _previous_close), abs(low - _previous_close))"
)


def price_returns() -> Formula:
    """Compute the price change, simple and log returns, and the high-to-low ratio."""
    changes = {
        "prev_close": "_previous_close",
        "close_change": "close - _previous_close",
        "returns": "close / _previous_close - 1",
        "log_returns": "ln(close / _previous_close)",
        "hl_ratio": "high / low",
    }
    return Formula([Layer(in_series=_lag_exprs("close"), in_row=changes)], before=1)


def moving_averages(periods: Sequence[int] = SMA_PERIODS) -> Formula:
    """Compute simple moving averages (SMAs) of the close, and the ratio of the close to each."""

    def sma_formula(period: int) -> Formula:
        mean = _rolling_mean_expr("close", period)
        columns = {
            f"sma_{period}": mean,
            f"close_to_sma_{period}": f"try_divide(close, {mean})",
        }
        return Formula(
            [Layer(in_series=_rolling_sum_exprs(period, "close"), in_row=columns)],
            period - 1,
        )

    return Formula.together(*map(sma_formula, periods))


def rate_of_change(periods: Sequence[int] = (5, 20)) -> Formula:
    """Compute the percentage change of the close over each period."""
    rates = {
        f"roc_{n}": f"100 * (close / lag(close, {n}) OVER ({SERIES_WINDOW}) - 1)"
        for n in periods
    }
    return Formula([Layer(in_series=rates)], before=max(periods))


def rsi(period: int = 14) -> Formula:
    """Compute the relative strength index using SMAs. The first bar counts as unchanged."""
    changes = {
        "_gain": "greatest(close - _previous_close, 0)",
        "_loss": "greatest(_previous_close - close, 0)",
    }
    gain = _rolling_mean_expr("_gain", period)
    loss = _rolling_mean_expr("_loss", period)
    columns = {
        "avg_gain": gain,
        "avg_loss": loss,
        f"rsi_{period}": f"100 * try_divide({gain}, {gain} + {loss})",
    }
    layers = [
        Layer(in_series=_lag_exprs("close"), in_row=changes),
        Layer(in_series=_rolling_sum_exprs(period, *changes), in_row=columns),
    ]
    return Formula(layers, before=period)


def bollinger_position(period: int = 20, n_std: float = 2.0) -> Formula:
    """Compute Bollinger %B of the close: 0 at the lower band, 1 at the upper, not clipped."""
    window_exprs = _rolling_sum_exprs(period, "close") | {
        "_deviation": _rolling_expr("stddev_samp", "close", period)
    }
    mean = _rolling_mean_expr("close", period)
    std = _null_before_bar(period - 1, "_deviation")
    columns = {
        f"sma_{period}": mean,
        f"std_{period}": std,
        "bb_position": f"0.5D + try_divide(close - {mean}, {2 * n_std}D * {std})",
    }
    return Formula([Layer(in_series=window_exprs, in_row=columns)], before=period - 1)


def volume_ratio(period: int = 20) -> Formula:
    """Compute the ratio of volume to its moving average, which includes the current bar."""
    mean = _rolling_mean_expr("volume", period)
    columns = {
        f"mean_volume_{period}": mean,
        "volume_ratio": f"try_divide(volume, {mean})",
    }
    return Formula(
        [Layer(in_series=_rolling_sum_exprs(period, "volume"), in_row=columns)],
        before=period - 1,
    )


def atr(period: int = 14) -> Formula:
    """Compute the true range and its SMA. The first bar's true range is high minus low."""
    columns = {"true_range": "_range", "atr": _rolling_mean_expr("_range", period)}
    layers = [
        Layer(in_series=_lag_exprs("close"), in_row={"_range": _TRUE_RANGE}),
        Layer(in_series=_rolling_sum_exprs(period, "_range"), in_row=columns),
    ]
    return Formula(layers, before=period)


def adx(period: int = 14) -> Formula:
    """Compute directional movements, directional indicators and the average directional index.

    All smoothing uses SMAs, and both +DM and -DM count on an outside bar.
    """
    dm_exprs = {
        "plus_dm": _null_before_bar(1, "greatest(high - _previous_high, 0)"),
        "minus_dm": _null_before_bar(1, "greatest(_previous_low - low, 0)"),
        "_range": _TRUE_RANGE,
    }
    plus_di, minus_di = (
        f"(100 * try_divide({_rolling_mean_expr(dm_col, period, starts_at=1)}, {_rolling_mean_expr('_range', period)}))"
        for dm_col in ("plus_dm", "minus_dm")
    )
    di_exprs = {
        "plus_di": plus_di,
        "minus_di": minus_di,
        "dx": f"100 * try_divide(abs({plus_di} - {minus_di}), {plus_di} + {minus_di})",
    }
    adx_exprs = {
        "adx": f"if(_n_dx = {period}, {_rolling_mean_expr('dx', period)}, null)"
    }
    layers = [
        Layer(in_series=_lag_exprs("high", "low", "close"), in_row=dm_exprs),
        Layer(in_series=_rolling_sum_exprs(period, *dm_exprs), in_row=di_exprs),
        Layer(
            in_series=_rolling_sum_exprs(period, "dx")
            | {"_n_dx": _rolling_expr("count", "dx", period)},
            in_row=adx_exprs,
        ),
    ]
    return Formula(layers, before=2 * period - 1)


def exponential_moving_average(column: str, span: int, output_col: str) -> Formula:
    """Compute the EMA of a non-null column, normalised by the sum of its weights.

    The value at lag k has weight decay^k. Scaling each value by decay^-position turns the weighted
    sum into an ordinary running sum. The scale factor would overflow on a long series, so it resets
    in each block, and the previous block's total is carried over. Blocks are long enough that any
    older value has a weight below `NEGLIGIBLE_WEIGHT`.
    """
    block_size = _ema_lookback(span)
    return _assign_blocks(block_size).then(
        _blockwise_ema(column, span, output_col, block_size)
    )


def macd(fast: int = 12, slow: int = 26, signal: int = 9) -> Formula:
    """Compute the fast and slow EMAs of the close, the MACD line and the signal line."""
    shortest, _, longest = sorted((fast, slow, signal))
    if longest > MAX_SPAN_RATIO * shortest:
        raise ValueError(
            f"The spans may differ by a factor of at most {MAX_SPAN_RATIO}"
        )
    block_size = _ema_lookback(longest)
    macd_line = f"(ema_{fast} - ema_{slow})"
    emas = (
        _blockwise_ema("close", span, f"ema_{span}", block_size)
        for span in (fast, slow)
    )
    signal_line = _blockwise_ema(macd_line, signal, "macd_signal", block_size)
    return (
        _assign_blocks(block_size)
        .then(Formula.together(*emas))
        .then(
            Formula.together(Formula([Layer(in_row={"macd": macd_line})]), signal_line)
        )
    )


def next_bar_label(threshold: float = RISE_THRESHOLD) -> Formula:
    """Compute the next bar's timestamp and return, and whether that return exceeds `threshold`."""
    lead_exprs = {
        "next_ts": f"lead(ts) OVER ({SERIES_WINDOW})",
        "next_return": f"lead(close) OVER ({SERIES_WINDOW}) / close - 1",
    }
    label = {"label": f"if(next_return > {threshold}D, 1, 0)"}
    return Formula([Layer(in_series=lead_exprs, in_row=label)], after=1)


def _lag_exprs(*columns: str) -> dict[str, str]:
    return {
        f"_previous_{column}": f"lag({column}) OVER ({SERIES_WINDOW})"
        for column in columns
    }


def _rolling_expr(function: str, column: str, period: int) -> str:
    return f"{function}({column}) OVER ({SERIES_WINDOW} ROWS {period - 1} PRECEDING)"


def _rolling_sum_exprs(period: int, *columns: str) -> dict[str, str]:
    return {
        f"_{column}_sum_{period}": _rolling_expr("sum", column, period)
        for column in columns
    }


def _rolling_mean_expr(column: str, period: int, starts_at: int = 0) -> str:
    """Derive a mean from `_rolling_sum_exprs`. `starts_at` is the column's first non-null bar."""
    return _null_before_bar(
        starts_at + period - 1, f"_{column}_sum_{period} / {period}"
    )


def _null_before_bar(first_position: int, expr: str) -> str:
    return f"if({POSITION_COLUMN} >= {first_position}, {expr}, null)"


def _decay_rate(span: int) -> float:
    if span < 2:
        raise ValueError("An exponential mean needs a span of at least 2 bars")
    return math.log((span + 1) / (span - 1))


def _ema_lookback(span: int) -> int:
    return math.ceil(-math.log(NEGLIGIBLE_WEIGHT) / _decay_rate(span))


def _assign_blocks(block_size: int) -> Formula:
    return Formula(
        [Layer(in_row={BLOCK_COLUMN: f"{POSITION_COLUMN} div {block_size}"})]
    )


def _blockwise_ema(expr: str, span: int, output_col: str, block_size: int) -> Formula:
    rate = f"{_decay_rate(span)}D"
    sum_col = f"_{output_col}_sum"
    carry_col = f"_{output_col}_carried"
    scale = f"exp({POSITION_COLUMN} % {block_size} * {rate})"
    block_total = (
        f"if({POSITION_COLUMN} % {block_size} = {block_size - 1}, {sum_col}, null)"
    )
    preceding_window = (
        f"{SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    total = f"{sum_col} + coalesce({carry_col}, 0) * exp(-{block_size} * {rate})"
    weight_sum = f"expm1(-({POSITION_COLUMN} + 1) * {rate}) / expm1(-{rate})"
    layer = Layer(
        in_block={
            sum_col: f"sum({expr} * {scale}) OVER ({BLOCK_WINDOW} ROWS UNBOUNDED PRECEDING)"
        },
        in_series={carry_col: f"last({block_total}, true) OVER ({preceding_window})"},
        in_row={output_col: f"({total}) / {scale} / ({weight_sum})"},
    )
    return Formula([layer], before=_ema_lookback(span))
