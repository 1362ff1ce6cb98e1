"""Deduplicated clean tables, one per asset class.

A bar is delivered many times: files overlap, files are read twice and the
newest bar of a file may still be forming. The clean tables keep one row per
(symbol, parsed bar time), the latest delivery.

Dedup is a hash aggregation of ``max(struct(order..., values...))`` rather than
a ``row_number`` window: Spark's struct ordering puts NULL fields lowest, which
is exactly the tie-break wanted, and the aggregation combines map-side, so a
key delivered millions of times shrinks to one row per task before the
shuffle. A hot key never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.parsing import EQUITY_TIME_FORMAT, FOREX_TIME_FORMATS, parse_time
from barlake.schemas import FOREX_CLEAN_COLUMNS, STOCKS_CLEAN_COLUMNS

# Order in which deliveries of one bar compete; the largest wins, NULLs lowest.
STOCKS_ORDER = ("ingest_seq", "close", "open", "high", "low", "volume")
FOREX_ORDER = ("ingest_seq", "low", "close", "open", "high")


def latest_delivery(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    carry: Sequence[str] = ()) -> DataFrame:
    """Keep one row per ``keys``: the row with the largest ``order`` tuple.

    ``carry`` columns ride along from the winning row. NULL keys group
    together; NULLs in ``order`` rank lowest. The result does not depend on
    input order or partitioning.
    """
    fields = list(order) + [c for c in carry if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return (df.groupBy(*[F.col(k) for k in keys]).agg(best)
              .select(*[F.col(k) for k in keys],
                      *[F.col("_best")[c].alias(c) for c in fields]))


def stocks_clean(history: DataFrame) -> DataFrame:
    """Clean equity table from history rows.

    Equity rows; ``timestamp`` parsed strictly as ``yyyy-MM-dd HH:mm:ss``;
    one row per (symbol, timestamp), a NULL time being one value; the bar
    date added.
    """
    rows = (history.where(F.col("data_type") == "equity")
                   .select("symbol", parse_time("timestamp", EQUITY_TIME_FORMAT).alias("ts"),
                           *STOCKS_ORDER))
    kept = latest_delivery(rows, ["symbol", "ts"], STOCKS_ORDER)
    return kept.select(
        "symbol", F.col("ts").alias("timestamp"), F.to_date("ts").alias("date_parsed"),
        "open", "high", "low", "close", "volume",
    ).select(*STOCKS_CLEAN_COLUMNS)


def forex_clean(history: DataFrame,
                formats: tuple[str, ...] = FOREX_TIME_FORMATS,
                rate_column: str = "low") -> DataFrame:
    """Clean FX table from history rows.

    FX rows; the time is the first of ``formats`` that fits; one row per
    (symbol, time). The rate is the bar's ``rate_column``; volume is dropped.
    """
    ts = F.coalesce(*[parse_time("timestamp", f) for f in formats])
    rows = (history.where(F.col("data_type") == "forex")
                   .select("symbol", ts.alias("ts"), *FOREX_ORDER))
    kept = latest_delivery(rows, ["symbol", "ts"], FOREX_ORDER)
    return kept.select(
        "symbol", F.col("ts").alias("local_timestamp"), F.to_date("ts").alias("date_parsed"),
        F.col(rate_column).alias("exchange_rate"), F.col("high").alias("high_price"),
        F.col("open").alias("open_price"), F.col("close").alias("close_price"),
    ).select(*FOREX_CLEAN_COLUMNS)
