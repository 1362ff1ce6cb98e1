"""Bringing a dashboard's tables up to date from newly landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import clean, series
from barlake.operators.normalize import normalize_bars
from barlake.plans.publish import publish
from barlake.sources import clean_tables, history


def refresh_dashboard(spark: SparkSession, landed: DataFrame, history_path: str, stocks_path: str,
                      forex_path: str, root: str, daily_table: str = "daily_series",
                      overview_table: str = "symbol_overview", run_time=None) -> None:
    """Append landed rows to history, replace both clean tables, and publish what is shown.

    ``daily_table`` holds the series to draw, ``overview_table`` one row per symbol. Both
    change together, once complete. Loading a file twice changes neither.
    """
    history.append_history(normalize_bars(landed, run_time), history_path)
    rows = history.read_history(spark, history_path)
    clean_tables.replace_clean(clean.stocks_clean(rows), stocks_path)
    clean_tables.replace_clean(clean.forex_clean(rows), forex_path)
    daily = series.daily_series(series.value_series(
        clean_tables.read_clean(spark, stocks_path, "stocks"), clean_tables.read_clean(spark, forex_path, "forex")))
    publish(spark, {daily_table: daily, overview_table: series.symbol_overview(daily)}, root)
