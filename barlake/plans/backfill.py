"""Rebuilding date ranges of the clean tables from history."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from barlake.operators import clean
from barlake.sources import clean_tables, history


def backfill_stocks(spark: SparkSession, history_path: str, table_path: str,
                    first_date, last_date) -> None:
    """Rebuild the clean equity table's dates in ``[first_date, last_date]`` only.

    The range filter reaches the history scan as a partition filter, so only
    those dates' files are read; dates outside the range, and the NULL date,
    stay exactly as they were. A date that history no longer holds becomes empty.
    """
    hist = history.in_dates(
        history.read_history(spark, history_path).where(F.col("data_type") == "equity"),
        first_date, last_date)
    dates = history.in_dates(clean_tables.read_clean(spark, table_path, "stocks"), first_date, last_date)
    # Bounded by the calendar.
    gone = [r[0] for r in dates.select("date_parsed").distinct().join(
        hist.select("date_parsed").distinct(), "date_parsed", "left_anti").collect()]
    clean_tables.overwrite_dates(clean.stocks_clean(hist), table_path)
    clean_tables.empty_dates(spark, table_path, gone, "stocks")
