"""Fixed schemas of the bar tables, as Spark DDL strings."""

WATCHLIST = "function STRING, symbol STRING, interval STRING, outputsize STRING"

PAYLOADS = ("function STRING, symbol STRING, interval STRING, "
            "fetched_at TIMESTAMP, body STRING")

# Rows of landed CSV files: everything is text as delivered, except the
# arrival stamp of the file (microseconds since 1970 UTC).
LANDED_TEXT_COLUMNS = ["timestamp", "open", "high", "low", "close", "volume", "symbol"]
LANDED_CSV = ", ".join(f"`{c}` STRING" for c in LANDED_TEXT_COLUMNS) + ", ingest_seq STRING"
LANDED_BARS = ", ".join(f"`{c}` STRING" for c in LANDED_TEXT_COLUMNS) + \
    ", ingest_seq BIGINT, file_path STRING"

# Normalised snapshot rows.
BARS = ("`timestamp` STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
        "volume BIGINT, symbol STRING, data_type STRING, ingestion_time TIMESTAMP, "
        "ingest_seq BIGINT")
BARS_COLUMNS = ["timestamp", "open", "high", "low", "close", "volume", "symbol",
                "data_type", "ingestion_time", "ingest_seq"]

# History rows: normalised bars plus the bar date used for partition pruning.
HISTORY = BARS + ", date_parsed DATE"
HISTORY_COLUMNS = BARS_COLUMNS + ["date_parsed"]

STOCKS_CLEAN = ("symbol STRING, `timestamp` TIMESTAMP, date_parsed DATE, open DOUBLE, "
                "high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT")
STOCKS_CLEAN_COLUMNS = ["symbol", "timestamp", "date_parsed", "open", "high", "low",
                        "close", "volume"]

FOREX_CLEAN = ("symbol STRING, local_timestamp TIMESTAMP, date_parsed DATE, "
               "exchange_rate DOUBLE, high_price DOUBLE, open_price DOUBLE, "
               "close_price DOUBLE")
FOREX_CLEAN_COLUMNS = ["symbol", "local_timestamp", "date_parsed", "exchange_rate",
                       "high_price", "open_price", "close_price"]

# Flattened series entries: one text row per bar inside a saved response.
FLAT_BARS = ("function STRING, symbol STRING, interval STRING, fetched_at TIMESTAMP, "
             "`timestamp` STRING, open STRING, high STRING, low STRING, close STRING, "
             "volume STRING")
RAW_BARS = ", ".join(f"`{c}` STRING" for c in LANDED_TEXT_COLUMNS) + ", ingest_seq BIGINT"
RAW_BARS_COLUMNS = LANDED_TEXT_COLUMNS + ["ingest_seq"]

