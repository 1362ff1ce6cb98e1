"""DuckDB SQL stating the FX views (default parameters), for tests."""

from barlake.operators.clean_sql import CLEAN_CTES

FX_ASOF_DAILY_RATES = f"""WITH {CLEAN_CTES}, d AS (
  SELECT symbol, date_parsed, arg_max(exchange_rate, local_timestamp) AS rate
  FROM forex_clean WHERE date_parsed IS NOT NULL AND exchange_rate IS NOT NULL GROUP BY ALL
), span AS (
  SELECT symbol, MIN(date_parsed) AS f, MAX(date_parsed) AS l FROM d GROUP BY ALL
), cal AS (
  SELECT symbol, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS rate_date
  FROM span
)
SELECT c.symbol, c.rate_date,
       (SELECT arg_max(rate, date_parsed) FROM d WHERE d.symbol IS NOT DISTINCT FROM c.symbol
          AND d.date_parsed <= c.rate_date) AS rate,
       (SELECT MAX(date_parsed) FROM d WHERE d.symbol IS NOT DISTINCT FROM c.symbol
          AND d.date_parsed <= c.rate_date) AS source_date,
       CAST(c.rate_date - (SELECT MAX(date_parsed) FROM d
          WHERE d.symbol IS NOT DISTINCT FROM c.symbol AND d.date_parsed <= c.rate_date)
          AS INTEGER) AS carried_days
FROM cal c WHERE isodow(c.rate_date) <= 5"""

FX_MISSING_DAYS = f"""WITH {CLEAN_CTES}, d AS (
  SELECT DISTINCT symbol, date_parsed FROM forex_clean WHERE date_parsed IS NOT NULL
), span AS (
  SELECT symbol, MIN(date_parsed) AS f, MAX(date_parsed) AS l FROM d GROUP BY ALL
), cal AS (
  SELECT symbol, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM span
), m AS (
  SELECT c.symbol, c.day AS missing_date FROM cal c
  WHERE isodow(c.day) <= 5 AND NOT EXISTS (
    SELECT 1 FROM d WHERE d.symbol IS NOT DISTINCT FROM c.symbol AND d.date_parsed = c.day)
), n AS (
  SELECT *, (floor(date_diff('day', DATE '1970-01-05', missing_date) / 7) * 5
             + (date_diff('day', DATE '1970-01-05', missing_date) % 7))
            - row_number() OVER (PARTITION BY symbol ORDER BY missing_date) AS island
  FROM m
)
SELECT symbol, missing_date,
       CAST(COUNT(*) OVER (PARTITION BY symbol, island) AS INTEGER) AS run_length
FROM n"""

EQUITY_RETURN_IN_CURRENCY = f"""WITH {CLEAN_CTES}, c AS (
  SELECT symbol, date_parsed, first(close ORDER BY "timestamp" DESC) AS close
  FROM stocks_clean WHERE "timestamp" IS NOT NULL GROUP BY ALL HAVING close > 0
), r AS (
  SELECT symbol[5:] AS currency, date_parsed, arg_max(exchange_rate, local_timestamp) AS rate
  FROM forex_clean
  WHERE local_timestamp IS NOT NULL AND exchange_rate > 0 AND regexp_full_match(symbol, 'USD/[^/]+')
  GROUP BY ALL
), v AS (
  SELECT c.symbol, c.date_parsed, r.currency, c.close, arg_max(r.rate, r.date_parsed) AS rate
  FROM c JOIN r ON r.date_parsed <= c.date_parsed GROUP BY ALL
)
SELECT symbol, date_parsed, currency, close, rate, close * rate AS value,
       close / first_value(close) OVER w - 1 AS price_return,
       rate / first_value(rate) OVER w - 1 AS fx_return,
       close * rate / first_value(close * rate) OVER w - 1 AS total_return
FROM v WINDOW w AS (PARTITION BY symbol, currency ORDER BY date_parsed)"""
