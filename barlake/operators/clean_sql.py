"""DuckDB SQL stating the clean tables and the averages, for tests.

The bar tables are views named after them. Bar times are parsed strictly:
the text must have the exact shape of a form and be a real calendar time.
"""

# Strict parses of the three bar-time forms.
EQUITY_TS = """CASE WHEN regexp_full_match("timestamp",
    '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END"""

FOREX_TS = """COALESCE(
  CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime("timestamp", '%Y-%m-%d-%H-%M') END,
  CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime("timestamp", '%Y-%m-%d') END,
  """ + EQUITY_TS + ")"

BAR_TS = f"""CASE WHEN data_type = 'equity' THEN {EQUITY_TS}
     WHEN data_type = 'forex' THEN {FOREX_TS} END"""

CLEAN_CTES = f"""
eq_rows AS (
  SELECT symbol, open, high, low, close, volume, ingest_seq, {EQUITY_TS} AS ts
  FROM bars_history WHERE data_type = 'equity'
),
stocks_clean AS (
  SELECT symbol, ts AS "timestamp", CAST(ts AS DATE) AS date_parsed,
         open, high, low, close, volume
  FROM (SELECT *, row_number() OVER (
          PARTITION BY symbol, ts
          ORDER BY ingest_seq DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
                   high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) AS rn
        FROM eq_rows) WHERE rn = 1
),
fx_rows AS (
  SELECT symbol, open, high, low, close, ingest_seq, {FOREX_TS} AS ts
  FROM bars_history WHERE data_type = 'forex'
),
forex_clean AS (
  SELECT symbol, ts AS local_timestamp, CAST(ts AS DATE) AS date_parsed,
         low AS exchange_rate, high AS high_price, open AS open_price, close AS close_price
  FROM (SELECT *, row_number() OVER (
          PARTITION BY symbol, ts
          ORDER BY ingest_seq DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
                   open DESC NULLS LAST, high DESC NULLS LAST) AS rn
        FROM fx_rows) WHERE rn = 1
),
series AS (
  SELECT 'equity' AS data_type, symbol, "timestamp" AS ts, date_parsed, close AS value
  FROM stocks_clean WHERE "timestamp" IS NOT NULL AND close IS NOT NULL
  UNION ALL
  SELECT 'forex', symbol, local_timestamp, date_parsed, exchange_rate
  FROM forex_clean WHERE local_timestamp IS NOT NULL AND exchange_rate IS NOT NULL
)"""

BUILD_STOCKS_CLEAN = f"WITH {CLEAN_CTES} SELECT * FROM stocks_clean"

BUILD_FOREX_CLEAN = f"WITH {CLEAN_CTES} SELECT * FROM forex_clean"

AVG_CLOSE_BY_SYMBOL = f"""WITH {CLEAN_CTES}
SELECT symbol, CAST(SUM(CAST(close AS DECIMAL(38,18))) / COUNT(close) AS DOUBLE) AS avg_close
FROM stocks_clean GROUP BY symbol"""

AVG_FX_BY_SYMBOL = f"""WITH {CLEAN_CTES}
SELECT symbol, CAST(SUM(CAST(exchange_rate AS DECIMAL(38,18))) / COUNT(exchange_rate) AS DOUBLE)
       AS avg_fx
FROM forex_clean GROUP BY symbol"""

COMPACT_HISTORY = f"""SELECT DISTINCT "timestamp", open, high, low, close, volume, symbol, data_type,
       ingestion_time, ingest_seq, CAST({BAR_TS} AS DATE) AS date_parsed
FROM bars_history"""

HISTORY_LOAD_REPORT = """WITH k AS (
  SELECT ingestion_time, data_type, symbol, "timestamp", COUNT(*) AS n
  FROM bars_history GROUP BY ALL
), f AS (
  SELECT *, ingestion_time = MIN(ingestion_time) OVER (
              PARTITION BY data_type, symbol, "timestamp") AS is_new
  FROM k
), l AS (
  SELECT ingestion_time, SUM(n) AS rows, COUNT(*) AS distinct_keys,
         COUNT(*) FILTER (WHERE is_new) AS new_keys
  FROM f GROUP BY ingestion_time
)
SELECT ingestion_time, rows, distinct_keys, new_keys, rows - distinct_keys AS repeat_rows,
       SUM(rows) OVER (ORDER BY ingestion_time) AS cumulative_rows
FROM l"""
