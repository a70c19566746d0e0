"""DuckDB SQL equivalents of the `bars` queries."""

VALUE_COLUMNS = "open, high, low, close, volume"
ALL_FINITE = " AND ".join(f"isfinite({name})" for name in VALUE_COLUMNS.split(", "))
IS_VALID = f"coalesce({ALL_FINITE} AND least({VALUE_COLUMNS}) > 0, false)"

MEDIAN_SEQ = """(
SELECT seq FROM (SELECT DISTINCT seq FROM raw_bars)
QUALIFY row_number() OVER (ORDER BY seq) = (count(*) OVER () + 1) // 2
)"""


def _deduplicate_sql(feed: str) -> str:
    return f"""
SELECT symbol, ts, seq, {VALUE_COLUMNS} FROM (
    SELECT * FROM {feed} WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY seq DESC) = 1
) WHERE {IS_VALID}
"""


DEDUPLICATED_BARS = _deduplicate_sql("raw_bars")
BARS = f"SELECT * EXCLUDE (seq) FROM ({DEDUPLICATED_BARS})"

NUMBERED_BARS = f"""
SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS bar_no, {VALUE_COLUMNS}
FROM ({BARS})
"""

INCONSISTENT_BARS = f"""
SELECT *, CASE
    WHEN high < low THEN 'high_below_low'
    WHEN open < low OR open > high THEN 'open_outside_range'
    ELSE 'close_outside_range'
END AS problem
FROM ({BARS}) WHERE least(open, close) < low OR greatest(open, close) > high
"""

REJECTED_ROWS = f"""
SELECT seq, symbol, ts,
    CASE WHEN ts IS NULL THEN 'no_time'
         WHEN seq < max(seq) OVER (PARTITION BY symbol, ts) THEN 'superseded'
         WHEN NOT coalesce({ALL_FINITE}, false) THEN 'missing_value'
         WHEN least({VALUE_COLUMNS}) <= 0 THEN 'not_positive' END AS reason,
    n_copies
FROM (SELECT *, count(*) AS n_copies FROM raw_bars GROUP BY ALL)
QUALIFY reason IS NOT NULL
"""

LATEST_ROWS = f"""
SELECT seq, symbol, ts,
    row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) AS recency,
    {", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in VALUE_COLUMNS.split(", "))}
FROM (SELECT DISTINCT * FROM raw_bars WHERE ts IS NOT NULL)
LEFT JOIN (SELECT DISTINCT symbol, limit_bars FROM watchlist) USING (symbol)
QUALIFY recency <= coalesce(limit_bars, 35040)
"""

MERGE_ACTIONS = f"""
WITH earlier AS ({_deduplicate_sql(f"(SELECT * FROM raw_bars WHERE seq <= {MEDIAN_SEQ})")}),
later AS ({DEDUPLICATED_BARS})
SELECT symbol, ts,
    CASE WHEN earlier.seq IS NULL THEN 'insert' WHEN later.seq IS NULL THEN 'delete'
         WHEN later.seq > earlier.seq THEN 'update' ELSE 'keep' END AS action,
    later.seq, later.open, later.high, later.low, later.close, later.volume
FROM earlier FULL JOIN later USING (symbol, ts)
"""

SERIES_PROFILE = f"""
SELECT symbol, n_raw, count(ts) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT symbol, count(*) AS n_raw FROM raw_bars GROUP BY symbol)
LEFT JOIN ({BARS}) USING (symbol)
GROUP BY symbol, n_raw
"""

_TIMEFRAME_JOIN = """
LEFT JOIN (SELECT DISTINCT symbol, timeframe AS listed FROM watchlist) USING (symbol)
JOIN timeframes ON timeframe = coalesce(listed, '1h')
"""


def build_gaps_sql(bars_sql: str) -> str:
    return f"""
SELECT symbol, timeframe, before_ts, after_ts, step_ms,
    ceil((epoch_us(after_ts) - epoch_us(before_ts)) / 1000 / step_ms)::BIGINT - 1 AS n_missing
FROM (
    SELECT symbol, ts AS before_ts, lead(ts) OVER (PARTITION BY symbol ORDER BY ts) AS after_ts
    FROM ({bars_sql})
) {_TIMEFRAME_JOIN}
WHERE epoch_us(after_ts) - epoch_us(before_ts) > step_ms * 1000
"""


def build_gap_pages_sql(bars_sql: str) -> str:
    return f"""
SELECT symbol, timeframe,
    row_number() OVER (PARTITION BY symbol ORDER BY min(ms) DESC)::INT - 1 AS page_no,
    min(ms) AS since_ms, max(ms) AS until_ms, ((until_ms - since_ms) // step_ms + 1)::INT AS n_bars
FROM (
    SELECT *, epoch_ms(before_ts) + step_ms * unnest(range(1, n_missing + 1)) AS ms
    FROM ({build_gaps_sql(bars_sql)})
)
GROUP BY symbol, timeframe, step_ms, floor(ms / (1000 * step_ms))
"""


GAPS = f"SELECT * EXCLUDE (timeframe, step_ms) FROM ({build_gaps_sql(BARS)})"
GAP_PAGES = build_gap_pages_sql(BARS)

RESAMPLED_BARS = f"""
SELECT symbol, target.timeframe,
    make_timestamptz(floor(ms / target.step_ms)::BIGINT * target.step_ms * 1000) AS ts,
    arg_min(open, opened) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, opened) AS close, sum(volume) AS volume, count(*) AS n_bars,
    count(*) * own.step_ms >= target.step_ms AS complete
FROM (
    SELECT symbol, ts AS opened, epoch_ms(ts) AS ms, {VALUE_COLUMNS}, step_ms
    FROM ({BARS}) {_TIMEFRAME_JOIN}
) own
JOIN timeframes target ON target.step_ms > own.step_ms AND target.step_ms % own.step_ms = 0
GROUP BY symbol, target.timeframe, ts, own.step_ms, target.step_ms
"""
