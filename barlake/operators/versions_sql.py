"""DuckDB SQL stating bar versions and how landed files compare with history, for tests."""

from barlake.operators.clean_sql import BAR_TS

BAR_VERSION_TABLE = f"""WITH h AS (
  SELECT data_type, symbol, {BAR_TS} AS ts, ingest_seq, open, high, low, close,
         CASE WHEN data_type = 'equity' THEN volume END AS volume
  FROM bars_history
), s AS (
  SELECT * FROM h QUALIFY row_number() OVER (
    PARTITION BY data_type, symbol, ts, ingest_seq
    ORDER BY CASE WHEN data_type = 'equity' THEN close ELSE low END DESC NULLS LAST,
             CASE WHEN data_type = 'equity' THEN open ELSE close END DESC NULLS LAST,
             CASE WHEN data_type = 'equity' THEN high ELSE open END DESC NULLS LAST,
             CASE WHEN data_type = 'equity' THEN low ELSE high END DESC NULLS LAST,
             volume DESC NULLS LAST) = 1
), c AS (
  SELECT *, {{'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}} AS state,
         row_number() OVER w AS n,
         lag({{'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}}) OVER w AS before
  FROM s WINDOW w AS (PARTITION BY data_type, symbol, ts ORDER BY ingest_seq)
)
SELECT data_type, symbol, ts, ingest_seq AS valid_from,
       lead(ingest_seq) OVER (PARTITION BY data_type, symbol, ts ORDER BY ingest_seq) AS valid_to,
       open, high, low, close, volume
FROM c WHERE n = 1 OR state IS DISTINCT FROM before"""

# Prices and volumes count only as plain numbers; a volume loses its fraction.
_PRICE = r"CASE WHEN regexp_full_match({0}, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*') " \
         "THEN TRY_CAST(trim({0}) AS DOUBLE) END AS {0}"

LANDING_HISTORY_RECONCILIATION = f"""WITH landed AS (
  SELECT CASE WHEN symbol LIKE '%/%' THEN 'forex' ELSE 'equity' END AS data_type, symbol, "timestamp",
         ingest_seq, {", ".join(_PRICE.format(c) for c in ("open", "high", "low", "close"))},
         TRY_CAST(nullif(regexp_extract(volume, '^\\s*([+-]?[0-9]+)([.][0-9]*)?\\s*$', 1), '') AS BIGINT) AS volume
  FROM landed_bars
), sides AS (
  SELECT 'landed' AS side, data_type, symbol, {BAR_TS} AS ts, ingest_seq, open, high, low, close, volume
  FROM landed
  UNION ALL
  SELECT 'history', data_type, symbol, {BAR_TS}, ingest_seq, open, high, low, close, volume
  FROM bars_history
), latest AS (
  SELECT *, {{'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}} AS state FROM sides
  WHERE ts IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY side, data_type, symbol, ts
    ORDER BY ingest_seq DESC, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, volume DESC NULLS LAST) = 1
), bars AS (
  SELECT data_type, symbol, ts, COUNT(*) FILTER (side = 'landed') AS l,
         COUNT(*) FILTER (side = 'history') AS h, COUNT(DISTINCT state) AS states,
         MAX(ingest_seq) FILTER (side = 'landed') > MAX(ingest_seq) FILTER (side = 'history') AS newer
  FROM latest GROUP BY ALL
)
SELECT data_type, symbol, COUNT(*) FILTER (h = 0) AS landed_only, COUNT(*) FILTER (l = 0) AS history_only,
       COUNT(*) FILTER (l + h = 2 AND states = 1) AS matching,
       COUNT(*) FILTER (l + h = 2 AND states = 2 AND newer) AS outdated,
       COUNT(*) FILTER (l + h = 2 AND states = 2 AND NOT newer) AS superseded
FROM bars GROUP BY ALL"""

INGEST_DELAY_REPORT = """WITH l AS (
  SELECT ingest_seq, COUNT(*) AS n FROM landed_bars GROUP BY ALL
), h AS (
  SELECT ingest_seq, COUNT(*) AS n, MIN(ingestion_time) AS loaded_at FROM bars_history GROUP BY ALL
)
SELECT ingest_seq, make_timestamp(ingest_seq) AS fetched_at, COALESCE(l.n, 0) AS landed_rows,
       COALESCE(h.n, 0) AS history_rows, loaded_at,
       (epoch_us(loaded_at) - ingest_seq) / 1e6 AS delay_seconds
FROM l FULL JOIN h USING (ingest_seq)"""
