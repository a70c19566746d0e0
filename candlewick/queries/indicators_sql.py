"""DuckDB SQL equivalents of the `indicators` queries, using one window partition per symbol."""

from candlewick.queries.bars_sql import BARS, MEDIAN_SEQ, VALUE_COLUMNS
from candlewick.schema import FEATURES

_SERIES_WINDOW = "PARTITION BY symbol ORDER BY ts"
_FEATURES = ", ".join(FEATURES)


def _rolling_expr(agg_func: str, column: str, period: int) -> str:
    frame = f"OVER ({_SERIES_WINDOW} ROWS {period - 1} PRECEDING)"
    return f"CASE WHEN count({column}) {frame} = {period} THEN {agg_func}({column}) {frame} END"


def _ema_expr(column: str, span: int) -> str:
    """Build the EMA as an explicit weighted mean over the bars whose weight is above 1e-17."""
    history = f"list_reverse(list({column}) OVER ({_SERIES_WINDOW} ROWS {20 * span} PRECEDING))"
    decay = f"(1 - 2 / ({span} + 1))::DOUBLE"
    weights = (
        f"list_transform(range({20 * span + 1}), lambda k: pow({decay}, k))[1:position]"
    )
    return f"list_dot_product({history}, {weights}) / list_sum({weights})"


def build_indicators_sql(bars_query: str) -> str:
    """Build SQL for all indicators and intermediate values over the clean bars from `bars_query`."""
    return f"""
WITH steps AS (
    SELECT *, row_number() OVER w AS position,
        lag(close) OVER w AS prev_close,
        close - prev_close AS close_change,
        close / prev_close - 1 AS returns,
        ln(close / prev_close) AS log_returns,
        high / low AS hl_ratio,
        greatest(close_change, 0) AS gain,
        greatest(prev_close - close, 0) AS loss,
        greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS true_range,
        CASE WHEN position > 1 THEN greatest(high - lag(high) OVER w, 0) END AS plus_dm,
        CASE WHEN position > 1 THEN greatest(lag(low) OVER w - low, 0) END AS minus_dm,
        100 * (close / lag(close, 5) OVER w - 1) AS roc_5,
        100 * (close / lag(close, 20) OVER w - 1) AS roc_20,
        lead(ts) OVER w AS next_ts,
        lead(close) OVER w / close - 1 AS next_return,
        CASE WHEN next_return > 0.005::DOUBLE THEN 1 ELSE 0 END AS label
    FROM ({bars_query}) WINDOW w AS ({_SERIES_WINDOW})
), means AS (
    SELECT *,
        {_rolling_expr("avg", "close", 5)} AS sma_5,
        {_rolling_expr("avg", "close", 20)} AS sma_20,
        {_rolling_expr("avg", "close", 50)} AS sma_50,
        {_rolling_expr("max", "close", 20)} = {_rolling_expr("min", "close", 20)} AS flat,
        CASE WHEN flat THEN 0 ELSE {_rolling_expr("stddev_samp", "close", 20)} END AS std_20,
        {_rolling_expr("avg", "volume", 20)} AS mean_volume_20,
        {_rolling_expr("avg", "gain", 14)} AS avg_gain,
        {_rolling_expr("avg", "loss", 14)} AS avg_loss,
        {_rolling_expr("avg", "true_range", 14)} AS atr,
        100 * {_rolling_expr("avg", "plus_dm", 14)} / nullif(atr, 0) AS plus_di,
        100 * {_rolling_expr("avg", "minus_dm", 14)} / nullif(atr, 0) AS minus_di,
        {_ema_expr("close", 12)} AS ema_12,
        {_ema_expr("close", 26)} AS ema_26
    FROM steps
), ratios AS (
    SELECT *,
        close / sma_5 AS close_to_sma_5,
        close / sma_20 AS close_to_sma_20,
        close / sma_50 AS close_to_sma_50,
        100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi_14,
        (close - (sma_20 - 2 * std_20)) / nullif(4 * std_20, 0) AS bb_position,
        volume / mean_volume_20 AS volume_ratio,
        100 * abs(plus_di - minus_di) / nullif(plus_di + minus_di, 0) AS dx,
        ema_12 - ema_26 AS macd
    FROM means
)
SELECT *, {_rolling_expr("avg", "dx", 14)} AS adx, {_ema_expr("macd", 9)} AS macd_signal
FROM ratios
"""


def _select_indicators_sql(columns: str) -> str:
    return f"SELECT symbol, ts, {columns} FROM ({build_indicators_sql(BARS)})"


RETURNS = _select_indicators_sql(
    "prev_close, close_change, returns, log_returns, hl_ratio"
)
MOVING_AVERAGES = _select_indicators_sql(
    ", ".join(f"sma_{n}, close_to_sma_{n}" for n in (5, 20, 50))
)
RSI = _select_indicators_sql("avg_gain, avg_loss, rsi_14")
MACD = _select_indicators_sql("ema_12, ema_26, macd, macd_signal")
BOLLINGER_POSITION = _select_indicators_sql("sma_20, std_20, bb_position")
VOLUME_RATIO = _select_indicators_sql("mean_volume_20, volume_ratio")
ATR = _select_indicators_sql("true_range, atr")
ADX = _select_indicators_sql("plus_dm, minus_dm, plus_di, minus_di, dx, adx")
RATE_OF_CHANGE = _select_indicators_sql("roc_5, roc_20")
LABELS = _select_indicators_sql("next_return, label")
RESOLVED_LABELS = (
    f"{_select_indicators_sql('next_ts, next_return, label')} WHERE next_ts IS NOT NULL"
)
FEATURE_TABLE = _select_indicators_sql(f"{VALUE_COLUMNS}, {_FEATURES}")

FILLED_FEATURES = f"""
SELECT symbol, ts, {", ".join(f"coalesce({name}, 0) AS {name}" for name in FEATURES)},
    (n_null - n_zeroed)::INT AS n_carried, n_zeroed::INT AS n_zeroed
FROM (
    SELECT *, {len(FEATURES)} - list_count([{_FEATURES}]) AS n_zeroed
    FROM (
        SELECT symbol, ts, {len(FEATURES)} - list_count([{_FEATURES}]) AS n_null,
            {", ".join(f"last_value({name} IGNORE NULLS) OVER w AS {name}" for name in FEATURES)}
        FROM ({FEATURE_TABLE}) WINDOW w AS ({_SERIES_WINDOW})
    )
)
"""

REFRESHED_FEATURES = f"""
SELECT features.*, coalesce(ts >= first_change, false) AS refreshed
FROM ({FEATURE_TABLE}) features
LEFT JOIN (
    SELECT symbol, min(ts) AS first_change FROM raw_bars WHERE seq > {MEDIAN_SEQ} GROUP BY symbol
) USING (symbol)
"""

LATEST_FEATURES = f"""
SELECT symbol, position AS n_bars, ts, close, {_FEATURES}
FROM ({build_indicators_sql(BARS)}) WHERE next_ts IS NULL
"""
