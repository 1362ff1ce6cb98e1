"""DuckDB SQL stating the chart-series queries (default parameters), for tests."""

from barlake.operators.clean_sql import CLEAN_CTES

DAILY_SERIES = f"""WITH {CLEAN_CTES}
SELECT data_type, symbol, date_parsed, arg_min(value, ts) AS first_value,
       MAX(value) AS high_value, MIN(value) AS low_value, arg_max(value, ts) AS last_value,
       COUNT(*) AS observations
FROM series GROUP BY data_type, symbol, date_parsed"""

PERIOD_SERIES = f"""WITH {CLEAN_CTES}
SELECT data_type, symbol, CAST(date_trunc('week', date_parsed) AS DATE) AS period_start,
       arg_min(value, ts) AS first_value, MAX(value) AS high_value, MIN(value) AS low_value,
       arg_max(value, ts) AS last_value, COUNT(*) AS observations
FROM series GROUP BY ALL"""

CURRENCY_MOVEMENT = f"""WITH {CLEAN_CTES}, m AS (
  SELECT symbol, ts AS local_timestamp, value,
         lag(value) OVER (PARTITION BY symbol ORDER BY ts) AS prev_value
  FROM series WHERE data_type = 'forex'
)
SELECT *, value - prev_value AS abs_change,
       CASE WHEN prev_value <> 0 THEN (value - prev_value) / prev_value END AS pct_change
FROM m"""

STOCK_PERFORMANCE = f"""WITH {CLEAN_CTES}, p AS (
  SELECT symbol, ts AS "timestamp", value AS close,
         first_value(value) OVER (PARTITION BY symbol ORDER BY ts) AS base_close
  FROM series WHERE data_type = 'equity'
)
SELECT *, CASE WHEN base_close <> 0 THEN close / base_close - 1 END AS cum_return FROM p"""

TREND_MOVING_AVERAGE = f"""WITH {CLEAN_CTES}
SELECT data_type, symbol, ts, value,
       CAST(COUNT(*) OVER w AS INTEGER) AS window_rows, AVG(value) OVER w AS moving_avg
FROM series
WINDOW w AS (PARTITION BY data_type, symbol ORDER BY ts ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

HISTORICAL_LOW = f"""WITH {CLEAN_CTES}, l AS (
  SELECT data_type, symbol, ts, value,
         MIN(value) OVER (PARTITION BY data_type, symbol ORDER BY ts
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_low,
         MIN(value) OVER (PARTITION BY data_type, symbol ORDER BY ts
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_low
  FROM series
)
SELECT data_type, symbol, ts, value, running_low, value - running_low AS above_low,
       COALESCE(value < earlier_low, false) AS new_low
FROM l"""

NEW_LOWS_DAILY = HISTORICAL_LOW.replace(
    "SELECT data_type, symbol, ts, value, running_low, value - running_low AS above_low,\n"
    "       COALESCE(value < earlier_low, false) AS new_low\nFROM l",
    """, h AS (SELECT data_type, symbol, ts, COALESCE(value < earlier_low, false) AS new_low FROM l)
SELECT data_type, CAST(ts AS DATE) AS date_parsed, COUNT(*) AS observations,
       COUNT(*) FILTER (WHERE new_low) AS new_low_rows,
       COUNT(DISTINCT COALESCE(symbol, chr(0))) FILTER (WHERE new_low) AS symbols_new_low
FROM h GROUP BY ALL""")

LATEST_QUOTE = f"""WITH {CLEAN_CTES}, q AS (
  SELECT data_type, symbol, ts, value,
         lag(value) OVER (PARTITION BY data_type, symbol ORDER BY ts) AS prev_value,
         row_number() OVER (PARTITION BY data_type, symbol ORDER BY ts DESC) AS rn
  FROM series
)
SELECT data_type, symbol, ts AS last_ts, value AS last_value, prev_value,
       value - prev_value AS change
FROM q WHERE rn = 1"""

RETURN_VOLATILITY = f"""WITH {CLEAN_CTES}, d AS (
  SELECT data_type, symbol, date_parsed, arg_max(value, ts) AS last_value
  FROM series GROUP BY ALL
), r AS (
  SELECT *, lag(last_value) OVER (PARTITION BY data_type, symbol ORDER BY date_parsed) AS prev
  FROM d
), r2 AS (
  SELECT data_type, symbol, date_parsed,
         CASE WHEN prev <> 0 THEN last_value / prev - 1 END AS ret FROM r
)
SELECT data_type, symbol, date_parsed, ret,
       CASE WHEN COUNT(ret) OVER w >= 20 THEN stddev_samp(ret) OVER w END AS vol_20
FROM r2
WINDOW w AS (PARTITION BY data_type, symbol ORDER BY date_parsed
             ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

YEARLY_HIGH_LOW = f"""WITH {CLEAN_CTES}, y AS (
  SELECT *, CAST(year(ts) AS INTEGER) AS year FROM series
), e AS (
  SELECT data_type, symbol, year, MAX(value) AS high_value, MIN(value) AS low_value
  FROM y GROUP BY ALL
)
SELECT e.data_type, e.symbol, e.year, e.high_value,
       (SELECT MIN(ts) FROM y WHERE y.data_type = e.data_type
          AND y.symbol IS NOT DISTINCT FROM e.symbol AND y.year = e.year
          AND y.value = e.high_value) AS high_ts,
       e.low_value,
       (SELECT MIN(ts) FROM y WHERE y.data_type = e.data_type
          AND y.symbol IS NOT DISTINCT FROM e.symbol AND y.year = e.year
          AND y.value = e.low_value) AS low_ts
FROM e"""

MAX_DRAWDOWN = f"""WITH {CLEAN_CTES}, p AS (
  SELECT data_type, symbol, ts, value,
         MAX(value) OVER (PARTITION BY data_type, symbol ORDER BY ts
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM series WHERE value > 0
), d AS (
  SELECT *, (peak - value) / peak AS dd FROM p
), m AS (
  SELECT data_type, symbol, MAX(dd) AS max_drawdown FROM d GROUP BY ALL
), t AS (
  SELECT d.data_type, d.symbol, m.max_drawdown, arg_min(d.ts, d.ts) AS trough_ts,
         arg_min(d.peak, d.ts) AS peak_at_trough
  FROM d JOIN m ON d.data_type = m.data_type AND d.symbol IS NOT DISTINCT FROM m.symbol
                AND d.dd = m.max_drawdown
  GROUP BY ALL
)
SELECT t.data_type, t.symbol, t.max_drawdown,
       (SELECT MIN(ts) FROM p WHERE p.data_type = t.data_type
          AND p.symbol IS NOT DISTINCT FROM t.symbol AND p.ts <= t.trough_ts
          AND p.value = t.peak_at_trough) AS peak_ts,
       t.trough_ts
FROM t"""

TREND_SLOPE = f"""WITH {CLEAN_CTES}, p AS (
  SELECT data_type, symbol, epoch_us(ts) / 86400000000.0 AS x, value AS y FROM series
)
SELECT data_type, symbol, COUNT(*) AS points, regr_slope(y, x) AS slope_per_day,
       regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN corr(x, y) * corr(x, y) END AS r2
FROM p GROUP BY ALL HAVING MIN(x) < MAX(x)"""

YEAR_PERCENTILE_DAILY = f"""WITH {CLEAN_CTES}, d AS (
  SELECT data_type, symbol, date_parsed, arg_max(value, ts) AS value FROM series GROUP BY ALL
)
SELECT a.data_type, a.symbol, a.date_parsed, a.value, COUNT(*) AS days, MIN(b.value) AS year_low,
       MAX(b.value) AS year_high, COUNT(*) FILTER (b.value <= a.value) / COUNT(*) AS percentile
FROM d a JOIN d b ON a.data_type = b.data_type AND a.symbol IS NOT DISTINCT FROM b.symbol
  AND b.date_parsed BETWEEN a.date_parsed - 364 AND a.date_parsed
GROUP BY ALL"""
