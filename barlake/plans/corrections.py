"""Correcting history: taking out bad loads, and repairing misspelled symbols.

History and the clean tables are published under names (:func:`barlake.plans.publish.publish`).
A correction writes history anew, with everything built from it, and then all names
change together. Dashboards read the old tables until then, and for good if it fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.parsing import asset_class
from barlake.functions.symbols import canonical_symbol
from barlake.operators import clean
from barlake.operators.normalize import with_bar_date
from barlake.plans.publish import publish

# Published tables are partitioned by those of these that they have.
PARTITIONS = ["data_type", "period_start"]


def _with_clean_tables(history_table: str, history: DataFrame, stocks_table: str,
                       forex_table: str) -> dict:
    """New contents of history and both clean tables, by month.

    The clean tables are built from the new history as written, so that a correction is
    worked out once and not again for each of them.
    """
    by_month = lambda rows: rows.withColumn("period_start", F.trunc("date_parsed", "month"))
    return {history_table: by_month(history),
            stocks_table: lambda new: by_month(clean.stocks_clean(new[history_table])),
            forex_table: lambda new: by_month(clean.forex_clean(new[history_table]))}


def start_history(spark: SparkSession, bars: DataFrame, history_table: str, stocks_table: str,
                  forex_table: str, root: str) -> None:
    """Publish normalised bars as history, and the clean tables over them."""
    publish(spark, _with_clean_tables(history_table, with_bar_date(bars), stocks_table, forex_table),
            root, PARTITIONS)


def withdraw_loads(spark: SparkSession, history_table: str, withdrawn_table: str, stocks_table: str,
                   forex_table: str, root: str, from_time: str, to_time: str) -> None:
    """Move the rows loaded from ``from_time`` up to ``to_time`` (excluded) out of history.

    They go to ``withdrawn_table``, with those withdrawn before. A bar that only they
    delivered disappears from the clean tables; one that they revised returns to the
    best of its other deliveries. Withdrawing a span again changes nothing.
    """
    history = spark.table(history_table)
    loaded = F.col("ingestion_time")
    bad = F.coalesce((loaded >= F.lit(from_time).cast("timestamp")) & (loaded < F.lit(to_time).cast("timestamp")),
                     F.lit(False))
    withdrawn = history.where(bad)
    if spark.catalog.tableExists(withdrawn_table):
        withdrawn = spark.table(withdrawn_table).unionByName(withdrawn)
    publish(spark, {**_with_clean_tables(history_table, history.where(~bad), stocks_table, forex_table),
                    withdrawn_table: withdrawn}, root, PARTITIONS)


def repair_symbols(spark: SparkSession, history_table: str, repairs_table: str, stocks_table: str,
                   forex_table: str, root: str, watchlist: DataFrame) -> None:
    """Give misspelled symbols in history their canonical form, if it is watched.

    The asset class and bar date follow the repaired symbol, so ``EUR_USD`` becomes a
    pair. ``repairs_table`` records each repaired row with the ``delivered`` spelling.
    All other rows stay as they are, so a second repair changes nothing.
    """
    watched = watchlist.select(F.col("symbol").alias("_watched")).where("_watched is not null").distinct()
    canonical = canonical_symbol("symbol")
    rows = spark.table(history_table).join(watched, canonical == F.col("_watched"), "left")
    wrong = F.col("_watched").isNotNull() & (F.col("symbol") != F.col("_watched"))
    marked = rows.withColumn("delivered", F.when(wrong, F.col("symbol"))).withColumn(
        "symbol", F.when(wrong, F.col("_watched")).otherwise(F.col("symbol"))).withColumn(
        "data_type", F.when(F.col("delivered").isNotNull(), asset_class("symbol")).otherwise(F.col("data_type")))
    repaired = marked.where("delivered is not null").drop("_watched", "period_start", "date_parsed")
    if spark.catalog.tableExists(repairs_table):
        repaired = spark.table(repairs_table).unionByName(repaired)
    publish(spark, {**_with_clean_tables(history_table, with_bar_date(marked), stocks_table, forex_table),
                    repairs_table: repaired}, root, PARTITIONS)


def published_bars(spark: SparkSession, stocks_table: str, forex_table: str) -> DataFrame:
    """All rows of both published clean tables in one layout; ``low`` is a pair's rate."""
    stocks = spark.table(stocks_table).select(
        F.lit("equity").alias("data_type"), "symbol", F.col("timestamp").alias("ts"),
        "open", "high", "low", "close", "volume")
    forex = spark.table(forex_table).select(
        F.lit("forex").alias("data_type"), "symbol", F.col("local_timestamp").alias("ts"),
        F.col("open_price").alias("open"), F.col("high_price").alias("high"),
        F.col("exchange_rate").alias("low"), F.col("close_price").alias("close"),
        F.lit(None).cast("bigint").alias("volume"))
    return stocks.unionByName(forex)
