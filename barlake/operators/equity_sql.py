"""DuckDB SQL stating the equity views (default parameters), for tests."""

from barlake.operators.clean_sql import CLEAN_CTES

DAILY_BARS_EQUITY = f"""WITH {CLEAN_CTES}
SELECT symbol, date_parsed,
       first(open ORDER BY "timestamp") AS open, MAX(high) AS high, MIN(low) AS low,
       first(close ORDER BY "timestamp" DESC) AS close, SUM(volume) AS volume,
       COUNT(*) AS bars
FROM stocks_clean WHERE "timestamp" IS NOT NULL GROUP BY ALL"""

VWAP_DAILY = f"""WITH {CLEAN_CTES}
SELECT symbol, date_parsed, SUM(volume) AS volume,
       CASE WHEN SUM(volume) <> 0 THEN SUM(close * volume) / SUM(volume) END AS vwap
FROM stocks_clean
WHERE "timestamp" IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL AND volume >= 0
GROUP BY ALL"""

INTRADAY_VOLUME_PROFILE = f"""WITH {CLEAN_CTES}, s AS (
  SELECT symbol, strftime("timestamp", '%H:%M') AS slot, COUNT(*) AS bars,
         AVG(volume) AS avg_volume, SUM(volume) AS vol
  FROM stocks_clean WHERE "timestamp" IS NOT NULL GROUP BY ALL
)
SELECT symbol, slot, bars, avg_volume,
       CASE WHEN SUM(vol) OVER (PARTITION BY symbol) <> 0
            THEN vol / SUM(vol) OVER (PARTITION BY symbol) END AS volume_share
FROM s"""

VOLUME_SPIKES = f"""WITH {CLEAN_CTES}, v AS (
  SELECT symbol, "timestamp", volume,
         AVG(volume) OVER w AS avg_prev, COUNT(*) OVER w AS n
  FROM stocks_clean WHERE "timestamp" IS NOT NULL AND volume IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY "timestamp" ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, "timestamp", volume, avg_prev, volume / avg_prev AS ratio
FROM v WHERE n >= 20 AND volume > 3 * avg_prev"""

TOP_MOVERS_DAILY = f"""WITH {CLEAN_CTES}, d AS (
  SELECT symbol, date_parsed, first(close ORDER BY "timestamp" DESC) AS close
  FROM stocks_clean WHERE "timestamp" IS NOT NULL GROUP BY ALL
), c AS (
  SELECT * FROM d WHERE close IS NOT NULL
), r AS (
  SELECT symbol, date_parsed,
         CASE WHEN lag(close) OVER (PARTITION BY symbol ORDER BY date_parsed) <> 0
              THEN close / lag(close) OVER (PARTITION BY symbol ORDER BY date_parsed) - 1
         END AS ret
  FROM c
), g AS (
  SELECT date_parsed, 'gain' AS direction, symbol, ret,
         row_number() OVER (PARTITION BY date_parsed ORDER BY ret DESC, symbol) AS rank
  FROM r WHERE ret > 0 AND symbol IS NOT NULL
  UNION ALL
  SELECT date_parsed, 'loss', symbol, ret,
         row_number() OVER (PARTITION BY date_parsed ORDER BY ret ASC, symbol) AS rank
  FROM r WHERE ret < 0 AND symbol IS NOT NULL
)
SELECT date_parsed, direction, CAST(rank AS INTEGER) AS rank, symbol, ret FROM g WHERE rank <= 5"""

INTRADAY_RETURN_HEATMAP = f"""WITH {CLEAN_CTES}
SELECT symbol, isodow("timestamp") AS weekday, strftime("timestamp", '%H:%M') AS slot, COUNT(*) AS bars,
       AVG(close / open - 1) AS mean_return, AVG(abs(close / open - 1)) AS mean_abs_return
FROM stocks_clean WHERE "timestamp" IS NOT NULL AND open > 0 AND close > 0 GROUP BY ALL"""
