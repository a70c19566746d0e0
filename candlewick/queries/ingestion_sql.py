"""DuckDB SQL equivalents of the `ingestion` queries."""

from candlewick.queries.bars_sql import (
    BARS,
    GAPS,
    IS_VALID,
    VALUE_COLUMNS,
    build_gaps_sql,
)
from candlewick.queries.datasets_sql import build_training_rows_sql
from candlewick.schema import BAR_VALUES

_REQUESTS = """
SELECT DISTINCT symbol, requested_at, step_ms, coalesce(limit_bars, 35040) AS n,
    greatest(ceil(n / 1000), 0)::INT AS pages_wanted,
    replace(symbol, '/', '') || '_' || coalesce(watchlist.timeframe, '1h') || '_data.csv'
        AS file_name
FROM watchlist LEFT JOIN timeframes ON timeframes.timeframe = coalesce(watchlist.timeframe, '1h')
"""

_CANDLES = f"""
SELECT symbol, page_no, error_text, candle_no,
    CASE WHEN isfinite(c[1]) THEN make_timestamptz(c[1]::BIGINT * 1000) END AS ts,
    {", ".join(f"if(isfinite(c[{i}]), c[{i}], NULL) AS {name}" for i, name in enumerate(BAR_VALUES, 2))}
FROM (
    SELECT symbol, page_no, error_text, unnest(candles) AS c,
        unnest(range(len(candles)))::INT AS candle_no
    FROM (SELECT DISTINCT * FROM candle_pages)
)
"""

DECODED_CANDLES = f"""
SELECT symbol, page_no, candle_no,
    row_number() OVER (PARTITION BY symbol ORDER BY page_no DESC, candle_no) - 1 AS line_no,
    ts, {VALUE_COLUMNS}
FROM ({_CANDLES})
"""

_GOOD_PAGES = f"""
SELECT symbol, page_no, candles, n
FROM (SELECT DISTINCT * FROM candle_pages) JOIN ({_REQUESTS}) USING (symbol)
WHERE error_text IS NULL AND len(candles) > 0 AND page_no >= 0 AND page_no < pages_wanted
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY page_no) = page_no + 1
"""

PULLED_BARS = f"""
SELECT symbol, ts, {VALUE_COLUMNS} FROM (
    SELECT * FROM (
        SELECT decoded.* FROM ({DECODED_CANDLES}) decoded
        JOIN ({_GOOD_PAGES}) USING (symbol, page_no)
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY line_no DESC) <= n
    ) WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY line_no DESC) = 1
) WHERE {IS_VALID}
"""

MERGED_CANDLES = f"""
SELECT symbol, ts, page_no, {VALUE_COLUMNS} FROM (
    SELECT * FROM ({_CANDLES}) WHERE error_text IS NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY page_no, candle_no DESC) = 1
) WHERE {IS_VALID}
"""

_FILLED_BARS = f"""
SELECT *, false AS repaired FROM ({BARS})
UNION ALL
SELECT symbol, ts, {VALUE_COLUMNS}, true FROM ({MERGED_CANDLES}) JOIN ({GAPS}) USING (symbol)
WHERE ts > before_ts AND ts < after_ts
"""

REPAIRED_BARS = f"""
WITH filled AS ({_FILLED_BARS})
SELECT filled.*, coalesce(n_missing, 0) AS n_missing_after
FROM filled LEFT JOIN ({build_gaps_sql("FROM filled")}) holes
    ON filled.symbol = holes.symbol AND ts = before_ts
"""

PAGE_PLAN = f"""
SELECT symbol, page_no::INT AS page_no, until_ms - (n_bars - 1) * step_ms AS since_ms, until_ms,
    n_bars
FROM (
    SELECT *, least(1000, n - 1000 * page_no)::INT AS n_bars,
        (floor(epoch_ms(requested_at) / step_ms)::BIGINT - 1000 * page_no) * step_ms AS until_ms
    FROM (SELECT *, unnest(range(pages_wanted)) AS page_no FROM ({_REQUESTS}))
) WHERE step_ms IS NOT NULL
"""

CURSOR_WALK = f"""
WITH RECURSIVE archives AS (
    SELECT symbol, step_ms, pages_wanted, list_sort(list(DISTINCT ts)) AS times
    FROM raw_bars JOIN ({_REQUESTS}) USING (symbol)
    WHERE ts IS NOT NULL AND step_ms IS NOT NULL AND n >= 1 GROUP BY ALL
), walk AS (
    SELECT symbol, 0 AS page_no, NULL::BIGINT AS since_ms,
        times[greatest(len(times) - 999, 1):] AS page
    FROM archives
    UNION ALL
    SELECT symbol, page_no + 1, epoch_ms(page[1]) - 1000 * step_ms,
        list_filter(times, lambda t: epoch_ms(t) >= epoch_ms(first_ts) - 1000 * step_ms)[:1000]
    FROM (SELECT *, page[1] AS first_ts FROM walk) JOIN archives USING (symbol)
    WHERE page_no + 1 < pages_wanted
)
SELECT symbol, page_no, since_ms, count(*)::INT AS n_candles, min(ts) AS first_ts,
    max(ts) AS last_ts, (count(*) FILTER (page_no = first_page))::INT AS n_new
FROM (
    SELECT *, min(page_no) OVER (PARTITION BY symbol, ts) AS first_page
    FROM (SELECT symbol, page_no, since_ms, unnest(page) AS ts FROM walk)
) GROUP BY symbol, page_no, since_ms
"""

RESUME_PLAN = f"""
SELECT progress.symbol,
    CASE WHEN pages_good = pages_wanted THEN 'complete' WHEN page_no IS NULL THEN 'missing'
         WHEN error_text IS NOT NULL THEN 'failed' ELSE 'exhausted' END AS status,
    pages_wanted, pages_good, n_candles,
    CASE WHEN status IN ('missing', 'failed') THEN pages_good END AS next_page_no,
    CASE WHEN status IN ('missing', 'failed') AND isfinite(oldest_ms)
         THEN oldest_ms::BIGINT - 1000 * step_ms END AS next_since_ms
FROM (
    SELECT symbol, pages_wanted, step_ms, count(page_no)::INT AS pages_good,
        coalesce(sum(len(candles)), 0)::BIGINT AS n_candles,
        last(candles[1][1] ORDER BY page_no) AS oldest_ms
    FROM ({_REQUESTS}) LEFT JOIN ({_GOOD_PAGES}) USING (symbol) GROUP BY ALL
) progress
LEFT JOIN (SELECT DISTINCT symbol, page_no, error_text FROM candle_pages) following
    ON following.symbol = progress.symbol AND page_no = pages_good
"""

FILE_MATCHES = f"""
SELECT file_name,
    CASE WHEN wanting IS NULL THEN 'unrequested' WHEN body IS NULL THEN 'missing'
         ELSE 'found' END AS status,
    coalesce(wanting, []) AS symbols, len(symbols) > 1 AS collision, strlen(body) AS n_bytes
FROM (SELECT file_name, list(symbol ORDER BY symbol) AS wanting FROM ({_REQUESTS}) GROUP BY ALL)
FULL JOIN csv_files USING (file_name)
"""

_LINES = r"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_no,
    regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1) AS cells
FROM (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT file_name,
            regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM csv_files
    )
) WHERE line <> ''
"""

_REQUIRED_COLUMNS = "['timestamp', 'open', 'high', 'low', 'close', 'volume']"

_LAYOUTS = rf"""
SELECT file_name, layout,
    list_filter({_REQUIRED_COLUMNS}, lambda name: NOT list_contains(layout, name)) AS missing,
    list_filter({_REQUIRED_COLUMNS}, lambda name: len(list_filter(layout, lambda x: x = name)) > 1)
        AS doubled,
    len(list_filter(layout, lambda x: x = 'extra'))::INT AS n_extra,
    len(missing) + len(doubled) = 0 AS accepted
FROM (
    SELECT file_name, list_transform(
        list_transform(coalesce(cells, []), lambda x: regexp_replace(x, '^"(.*)"$', '\1')),
        lambda x: CASE
            WHEN x IN ('timestamp', 'time', 'date', 'datetime', 'Time', 'Date', 'open_time')
                THEN 'timestamp'
            WHEN x IN ('open', 'Open', 'o') THEN 'open'
            WHEN x IN ('high', 'High', 'h') THEN 'high'
            WHEN x IN ('low', 'Low', 'l') THEN 'low'
            WHEN x IN ('close', 'Close', 'c') THEN 'close'
            WHEN x IN ('volume', 'Volume', 'v') THEN 'volume'
            ELSE 'extra' END
    ) AS layout
    FROM csv_files LEFT JOIN (SELECT * FROM ({_LINES}) WHERE row_no = 0) USING (file_name)
)
"""

HEADER_CHECKS = f"SELECT * EXCLUDE (layout) FROM ({_LAYOUTS})"

_TIMESTAMP_EXPR = r"""
CASE WHEN regexp_full_match(texts[1], '\d{1,13}') THEN make_timestamptz(texts[1]::BIGINT * 1000)
     WHEN iso.day <> '' THEN try_cast(
         iso.day || ' ' || coalesce(nullif(iso.clock, ''), '00:00')
             || coalesce(nullif(iso.seconds, ''), ':00') || coalesce(nullif(iso.zone, ''), 'Z')
         AS TIMESTAMPTZ) END
"""
_ISO_PARTS = r"""regexp_extract(
    texts[1],
    '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?$',
    ['day', 'clock', 'seconds', 'zone'])"""

PARSED_ROWS = rf"""
SELECT file_name, row_no, ts,
    {", ".join(f"numbers[{i}] AS {name}" for i, name in enumerate(BAR_VALUES, 1))},
    overlong OR (ts IS NOT NULL)::INT + list_count(numbers) < list_count(texts) AS malformed
FROM (
    SELECT *, {_TIMESTAMP_EXPR} AS ts, list_transform(texts[2:], lambda x: CASE
        WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN x::DOUBLE END
    ) AS numbers
    FROM (
        SELECT *, {_ISO_PARTS} AS iso FROM (
            SELECT file_name, row_no, len(cells) > len(layout) AS overlong, list_transform(
                list_transform({_REQUIRED_COLUMNS}, lambda name: trim(
                    regexp_replace(trim(cells[list_position(layout, name)], ' '), '^"(.*)"$', '\1'),
                    ' ')),
                lambda x: CASE WHEN len(cells) <= len(layout)
                    AND x NOT IN ('', 'NaN', 'nan', 'NA', 'N/A', 'null', 'NULL') THEN x END
            ) AS texts
            FROM ({_LINES}) JOIN ({_LAYOUTS}) USING (file_name) WHERE accepted AND row_no > 0
        )
    )
)
"""

_FILE_BARS = f"""
SELECT file_name, ts, {VALUE_COLUMNS} FROM (
    SELECT * FROM ({PARSED_ROWS})
    QUALIFY NOT bool_or(malformed) OVER (PARTITION BY file_name)
        AND row_number() OVER (PARTITION BY file_name, ts ORDER BY row_no DESC) = 1
) WHERE ts IS NOT NULL AND {IS_VALID}
"""

CSV_BARS = f"SELECT symbol, ts, {VALUE_COLUMNS} FROM ({_FILE_BARS}) JOIN ({_REQUESTS}) USING (file_name)"

CSV_TRAINING_ROWS = build_training_rows_sql(CSV_BARS)

FILE_STATUSES = f"""
SELECT file_name,
    CASE WHEN NOT accepted THEN 'bad_header' WHEN malformed THEN 'malformed'
         ELSE 'loaded' END AS status,
    coalesce(n_rows, 0) AS n_rows, coalesce(n_bars, 0) AS n_bars, first_ts, last_ts
FROM ({HEADER_CHECKS})
LEFT JOIN (
    SELECT file_name, count(*) AS n_rows, bool_or(malformed) AS malformed
    FROM ({PARSED_ROWS}) GROUP BY file_name
) USING (file_name)
LEFT JOIN (
    SELECT file_name, count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts
    FROM ({_FILE_BARS}) GROUP BY file_name
) USING (file_name)
"""

LOAD_REPORT = f"""
SELECT symbol, file_name,
    CASE WHEN ledger.status IS NULL THEN 'no_file' WHEN ledger.status = 'loaded' THEN 'loaded'
         ELSE 'refused' END AS status,
    nullif(ledger.status, 'loaded') AS reason, missing, doubled
FROM ({_REQUESTS})
LEFT JOIN ({FILE_STATUSES}) ledger USING (file_name)
LEFT JOIN ({HEADER_CHECKS}) USING (file_name)
"""

_VALUES_MATCH = " AND ".join(
    f"abs(a.{c} - b.{c}) <= 1e-9 * greatest(a.{c}, b.{c})" for c in BAR_VALUES
)

RECONCILIATION = f"""
SELECT symbol, count(*) FILTER (agree) AS n_same, count(*) FILTER (NOT agree) AS n_different,
    count(*) FILTER (only_csv) AS n_only_csv, count(*) FILTER (only_pages) AS n_only_pages,
    min(ts) FILTER (NOT agree) AS first_different_ts
FROM ({_REQUESTS}) LEFT JOIN (
    SELECT symbol, ts, {_VALUES_MATCH} AS agree, b.close IS NULL AS only_csv, a.close IS NULL AS only_pages
    FROM ({CSV_BARS}) a FULL JOIN ({PULLED_BARS}) b USING (symbol, ts)
) USING (symbol)
GROUP BY symbol
"""

RUN_OUTCOMES = f"""
WITH samples AS (
    SELECT symbol, count(*) AS n_samples, sum(label)::BIGINT AS n_positives,
        min(ts) AS trained_from, max(ts) AS trained_until
    FROM ({CSV_TRAINING_ROWS}) GROUP BY symbol
)
SELECT symbol,
    CASE WHEN status <> 'loaded' THEN status WHEN n_samples >= 500 THEN 'trained'
         ELSE 'skipped' END AS status,
    reason, missing, doubled, coalesce(n_bars, 0) AS n_bars, first_ts, last_ts,
    coalesce(n_samples, 0) AS n_samples, n_positives, trained_from, trained_until,
    if(n_positives IS NULL, 0, 3) AS n_models
FROM ({LOAD_REPORT})
LEFT JOIN (
    SELECT symbol, count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts
    FROM ({CSV_BARS}) GROUP BY symbol
) USING (symbol)
LEFT JOIN (SELECT symbol, n_samples FROM samples) USING (symbol)
LEFT JOIN (SELECT * EXCLUDE (n_samples) FROM samples WHERE n_samples >= 500) USING (symbol)
"""
