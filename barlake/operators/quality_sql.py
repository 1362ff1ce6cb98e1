"""DuckDB SQL stating the data-quality reports (default parameters), for tests."""

from barlake.operators.clean_sql import BAR_TS, CLEAN_CTES

# Text to number, as the normaliser reads it: surrounding spaces removed,
# then plain decimal (or integer, after dropping a trailing fraction) text.
PRICE = """CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
  THEN CAST(trim({c}) AS DOUBLE) END"""
VOLUME = """CASE WHEN regexp_full_match(regexp_replace(trim({c}), '[.][0-9]*$', ''), '[+-]?[0-9]+')
  THEN CAST(regexp_replace(trim({c}), '[.][0-9]*$', '') AS BIGINT) END"""

PARSED_LANDED = f"""parsed AS (
  SELECT *,
    {PRICE.format(c='open')} AS open_d, {PRICE.format(c='high')} AS high_d,
    {PRICE.format(c='low')} AS low_d, {PRICE.format(c='close')} AS close_d,
    {VOLUME.format(c='volume')} AS volume_l
  FROM (SELECT *, CASE WHEN symbol LIKE '%/%' THEN 'forex' ELSE 'equity' END AS data_type
        FROM landed_bars)
), parsed_ts AS (
  SELECT *, {BAR_TS} AS ts FROM parsed
)"""

BAR_TIME_PARSE = f"""WITH c AS (
  SELECT CASE WHEN symbol LIKE '%/%' THEN 'forex' ELSE 'equity' END AS data_type,
         "timestamp", COUNT(*) AS rows
  FROM landed_bars GROUP BY ALL
)
SELECT data_type, "timestamp", {BAR_TS} AS ts, CAST({BAR_TS} AS DATE) AS date_parsed, rows
FROM c"""

LANDING_QUALITY_REPORT = f"""WITH {PARSED_LANDED}, d AS (
  SELECT file_path, COUNT(*) AS n FROM (
    SELECT DISTINCT "timestamp", open, high, low, close, volume, symbol, ingest_seq, file_path
    FROM landed_bars) GROUP BY file_path
)
SELECT p.file_path, COUNT(*) AS rows, COUNT(*) - MAX(d.n) AS repeated_rows,
       COUNT(*) FILTER (WHERE ts IS NULL) AS bad_time_rows,
       COUNT(*) FILTER (WHERE open_d IS NULL OR high_d IS NULL OR low_d IS NULL
                          OR close_d IS NULL) AS bad_price_rows,
       COUNT(*) FILTER (WHERE data_type = 'equity' AND volume_l IS NULL) AS bad_volume_rows
FROM parsed_ts p JOIN d ON p.file_path = d.file_path
GROUP BY p.file_path"""

DUPLICATE_DELIVERY_REPORT = f"""WITH {PARSED_LANDED}, r AS (
  SELECT data_type, symbol, COUNT(*) AS rows, COUNT(DISTINCT ts) AS bars
  FROM parsed_ts GROUP BY ALL
), d AS (
  SELECT data_type, symbol, COUNT(*) AS distinct_rows FROM (
    SELECT DISTINCT data_type, "timestamp", open, high, low, close, volume, symbol, ingest_seq,
           file_path FROM parsed_ts) GROUP BY ALL
), v AS (
  SELECT data_type, symbol, COUNT(*) AS revised_bars FROM (
    SELECT data_type, symbol, ts FROM (
      SELECT DISTINCT data_type, symbol, ts, open_d, high_d, low_d, close_d, volume_l
      FROM parsed_ts WHERE ts IS NOT NULL)
    GROUP BY ALL HAVING COUNT(*) >= 2) GROUP BY ALL
)
SELECT r.data_type, r.symbol, r.rows, r.bars, r.rows - d.distinct_rows AS exact_repeats,
       COALESCE(v.revised_bars, 0) AS revised_bars
FROM r JOIN d ON r.data_type = d.data_type AND r.symbol IS NOT DISTINCT FROM d.symbol
LEFT JOIN v ON r.data_type = v.data_type AND r.symbol IS NOT DISTINCT FROM v.symbol"""

LATE_BAR_REPORT = f"""WITH {PARSED_LANDED}
SELECT data_type, symbol, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE ingest_seq - epoch_us(ts) > 7 * 86400000000) AS late_rows,
       MAX(ingest_seq - epoch_us(ts)) / 86400000000.0 AS max_lag_days
FROM parsed_ts WHERE ts IS NOT NULL GROUP BY ALL"""

OHLC_SANITY_QUARANTINE = f"""WITH {PARSED_LANDED}, r AS (
  SELECT "timestamp", symbol, ingest_seq, file_path,
    CASE WHEN open_d IS NULL OR high_d IS NULL OR low_d IS NULL OR close_d IS NULL
           THEN 'missing_price'
         WHEN open_d <= 0 OR high_d <= 0 OR low_d <= 0 OR close_d <= 0 THEN 'non_positive'
         WHEN high_d < low_d THEN 'high_below_low'
         WHEN open_d < low_d OR open_d > high_d THEN 'open_outside_range'
         WHEN close_d < low_d OR close_d > high_d THEN 'close_outside_range'
         WHEN volume_l < 0 THEN 'negative_volume' END AS reason
  FROM parsed
)
SELECT * FROM r WHERE reason IS NOT NULL"""

SYMBOL_SPELLING_REPORT = """WITH s AS (
  SELECT symbol, COUNT(*) AS rows_landed, 0 AS rows_history FROM landed_bars GROUP BY ALL
  UNION ALL
  SELECT symbol, 0, COUNT(*) FROM bars_history GROUP BY ALL
), t AS (
  SELECT symbol, SUM(rows_landed) AS rows_landed, SUM(rows_history) AS rows_history,
         replace(upper(trim(symbol)), '_', '/') AS canonical
  FROM s GROUP BY ALL
)
SELECT symbol, CAST(rows_landed AS BIGINT) AS rows_landed,
       CAST(rows_history AS BIGINT) AS rows_history, canonical,
       COALESCE(symbol IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL), false)
         AS listed,
       COALESCE(canonical IN (SELECT replace(upper(trim(symbol)), '_', '/') FROM watchlist
                              WHERE symbol IS NOT NULL), false) AS canonical_listed
FROM t"""

STALE_SYMBOLS = f"""WITH {CLEAN_CTES}, t AS (
  SELECT 'equity' AS data_type, symbol, "timestamp" AS t FROM stocks_clean
  UNION ALL SELECT 'forex', symbol, local_timestamp FROM forex_clean
), s AS (
  SELECT data_type, symbol, MAX(t) AS last_bar FROM t WHERE t IS NOT NULL GROUP BY ALL
), a AS (
  SELECT *, CAST(date_diff('day', CAST(last_bar AS DATE),
                           CAST(MAX(last_bar) OVER (PARTITION BY data_type) AS DATE))
                 AS INTEGER) AS days_behind
  FROM s
)
SELECT * FROM a WHERE days_behind > 3"""

WATCHLIST_COVERAGE = f"""WITH {CLEAN_CTES}, t AS (
  SELECT 'equity' AS data_type, symbol, "timestamp" AS t FROM stocks_clean
  UNION ALL SELECT 'forex', symbol, local_timestamp FROM forex_clean
), s AS (
  SELECT data_type, symbol, COUNT(*) AS bars, MIN(t) AS first_bar, MAX(t) AS last_bar
  FROM t WHERE t IS NOT NULL GROUP BY ALL
), w AS (
  SELECT DISTINCT function, symbol,
         CASE WHEN starts_with(function, 'FX_') THEN 'forex' ELSE 'equity' END AS cls
  FROM watchlist WHERE symbol IS NOT NULL
)
SELECT w.function, w.symbol, COALESCE(s.bars, 0) AS bars, s.first_bar, s.last_bar
FROM w LEFT JOIN s ON s.data_type = w.cls AND s.symbol = w.symbol"""

REQUEST_MANIFEST = """SELECT function, symbol, interval, outputsize,
  COALESCE(starts_with(function, 'FX_'), false) AS is_fx,
  CASE WHEN NOT COALESCE(starts_with(function, 'FX_'), false) THEN symbol END AS symbol_param,
  CASE WHEN COALESCE(starts_with(function, 'FX_'), false) AND len(string_split(symbol, '/')) = 2
       THEN string_split(symbol, '/')[1] END AS from_symbol,
  CASE WHEN COALESCE(starts_with(function, 'FX_'), false) AND len(string_split(symbol, '/')) = 2
       THEN string_split(symbol, '/')[2] END AS to_symbol,
  'Time Series' || CASE WHEN COALESCE(starts_with(function, 'FX_'), false) THEN ' FX' ELSE '' END
    || ' (' || COALESCE(NULLIF(interval, ''), 'Daily') || ')' AS series_key,
  function IS NOT NULL AND symbol IS NOT NULL
    AND (NOT COALESCE(starts_with(function, 'FX_'), false)
         OR len(string_split(symbol, '/')) = 2) AS valid
FROM watchlist"""

APPROX_TOP_SYMBOLS = """SELECT CAST(row_number() OVER (ORDER BY est_rows DESC, symbol NULLS FIRST)
            AS INTEGER) AS rank, symbol, est_rows
FROM (SELECT symbol, COUNT(*) AS est_rows FROM landed_bars GROUP BY ALL)
ORDER BY est_rows DESC, symbol NULLS FIRST LIMIT 10"""
