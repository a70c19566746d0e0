"""Column names and input table schemas."""

BAR_KEY = ("symbol", "ts")
BAR_VALUES = ("open", "high", "low", "close", "volume")
BAR_COLUMNS = (*BAR_KEY, *BAR_VALUES)
FOLD_KEY = ("symbol", "fold")

# Technical indicator features, in feature table column order.
FEATURES = (
    "returns",
    "log_returns",
    "hl_ratio",
    "sma_5",
    "close_to_sma_5",
    "sma_20",
    "close_to_sma_20",
    "sma_50",
    "close_to_sma_50",
    "rsi_14",
    "macd",
    "macd_signal",
    "bb_position",
    "volume_ratio",
    "atr",
    "adx",
    "roc_5",
    "roc_20",
)

# All columns eligible for feature selection.
CANDIDATE_FEATURES = (*BAR_VALUES, *FEATURES)

# Maps each ensemble member to the column with its predicted probability of a price rise.
MEMBER_COLUMNS = {
    "random_forest": "p_rf",
    "extra_trees": "p_et",
    "gradient_boost": "p_gb",
}


def double_columns_ddl(names: tuple[str, ...]) -> str:
    """Return a DDL string that declares `names` as double columns."""
    return ", ".join(f"{name} double" for name in names)


RAW_BARS_SCHEMA = (
    f"seq bigint, symbol string, ts timestamp, {double_columns_ddl(BAR_VALUES)}"
)
CANDLE_PAGES_SCHEMA = (
    "symbol string, page_no int, since_ms bigint, fetched_at timestamp, error_text string, "
    "candles array<array<double>>"
)
CSV_FILES_SCHEMA = "file_name string, modified_at timestamp, body string"
WATCHLIST_SCHEMA = (
    "symbol string, timeframe string, limit_bars int, requested_at timestamp"
)
MEMBER_SCORES_SCHEMA = "symbol string, fold int, ts timestamp, label int, p_rf double, p_et double, p_gb double"
TIMEFRAMES_SCHEMA = "timeframe string, step_ms bigint"
