"""DuckDB SQL equivalents of the `datasets` queries."""

from candlewick.queries.bars_sql import BARS, VALUE_COLUMNS
from candlewick.queries.indicators_sql import build_indicators_sql
from candlewick.schema import FEATURES

_FEATURES_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)


def build_training_rows_sql(bars_query: str) -> str:
    return f"""
SELECT symbol, ts, {VALUE_COLUMNS}, {", ".join(FEATURES)}, next_return, label
FROM ({build_indicators_sql(bars_query)}) WHERE next_return IS NOT NULL AND {_FEATURES_NOT_NULL}
"""


TRAINING_ROWS = build_training_rows_sql(BARS)

MIN_SAMPLES_CHECK = f"""
SELECT symbol, count(ts) AS n_bars,
    count(*) FILTER (position <= 49) AS n_warmup,
    count(*) FILTER (position > 49 AND next_ts IS NULL) AS n_unlabelled,
    count(next_ts) FILTER (position > 49 AND NOT ({_FEATURES_NOT_NULL})) AS n_undefined,
    count(next_ts) FILTER ({_FEATURES_NOT_NULL}) AS n_samples,
    n_samples >= 500 AS passed
FROM (SELECT DISTINCT symbol FROM raw_bars) LEFT JOIN ({build_indicators_sql(BARS)}) USING (symbol)
GROUP BY symbol
"""

CLASS_BALANCE = f"""
SELECT symbol, label, n_rows, (sum(n_rows) OVER w)::BIGINT AS n_samples,
    n_rows / n_samples AS share, n_samples / (count(*) OVER w * n_rows) AS class_weight
FROM (SELECT symbol, label, count(*) AS n_rows FROM ({TRAINING_ROWS}) GROUP BY ALL)
WINDOW w AS (PARTITION BY symbol)
"""

_FOLD_ROWS = f"""
SELECT *, n - (6 - fold) * (n // 6) AS s, i < s AS trains, i >= s AND i < s + n // 6 AS validates
FROM (
    SELECT symbol, ts, label, count(*) OVER (PARTITION BY symbol) AS n,
        row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i,
        unnest([1, 2, 3, 4, 5]) AS fold
    FROM ({TRAINING_ROWS})
) WHERE n >= 500
"""

FOLDS = f"""
SELECT symbol, fold, count(*) FILTER (trains) AS n_train, count(*) FILTER (validates) AS n_val,
    max(ts) FILTER (trains) AS train_end_ts,
    min(ts) FILTER (validates) AS val_start_ts,
    max(ts) FILTER (validates) AS val_end_ts,
    count(*) FILTER (trains AND label = 1) AS train_positives,
    count(*) FILTER (validates AND label = 1) AS val_positives
FROM ({_FOLD_ROWS}) GROUP BY symbol, fold
"""

SAMPLE_WEIGHTS = f"""
SELECT symbol, fold, ts, label,
    s / (count(DISTINCT label) OVER (PARTITION BY symbol, fold)
         * count(*) OVER (PARTITION BY symbol, fold, label)) AS weight
FROM ({_FOLD_ROWS}) WHERE trains
"""
