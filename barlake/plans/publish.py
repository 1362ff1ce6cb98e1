"""Publishing the clean tables under table names, for dashboards."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import clean
from barlake.sources.history import ROWS_PER_FILE
from barlake.sources.layout import spread_large_partitions


def publish(spark: SparkSession, tables: dict[str, DataFrame | Callable[[dict], DataFrame]], root: str,
            partition_by: Sequence[str] = ()) -> None:
    """Give each name in ``tables`` new content, all of them or none.

    The content is a DataFrame, or a function that gives it from the new tables that stand
    before it, by name. Those are then read from storage, not computed again.

    The content of a run is written below ``root`` as new tables, named after the
    published ones and the run. Only when all are complete does each name, which is a
    view, move on to them. So a name can be read at any time, a query that has begun
    goes on reading the old content, and after a failure every name shows what it did
    before. Tables of earlier runs stay until someone drops them. Each table is
    partitioned by those columns of ``partition_by`` that it has.
    """
    before = {name: _release(spark, name) for name in tables}
    run = uuid.uuid4().hex
    written: dict[str, DataFrame] = {}
    for name, rows in tables.items():
        if callable(rows):
            rows = rows(written)
        partitions = [c for c in partition_by if c in rows.columns]
        if partitions:
            rows = spread_large_partitions(rows, partitions, ROWS_PER_FILE)
        (rows.write.format("parquet").option("path", f"{root}/{name}-{run}")
             .partitionBy(*partitions).saveAsTable(f"{name}_{run}"))
        written[name] = spark.table(f"{name}_{run}")
    moved = []
    try:
        for name in tables:
            moved.append(name)
            _show(spark, name, f"{name}_{run}")
    except Exception:
        for name in moved:
            if before[name]:
                _show(spark, name, before[name])
            else:
                spark.sql(f"DROP VIEW IF EXISTS {name}")
        raise


def _release(spark: SparkSession, name: str) -> str | None:
    """The table that a published name shows; None where the name is free."""
    if not spark.catalog.tableExists(name):
        return None
    found = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get("shows")
    if found is None:
        raise ValueError(f"{name} wasn't published by this library; drop it or choose another name")
    return found


def _show(spark: SparkSession, name: str, table: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('shows' = '{table}') AS SELECT * FROM {table}")


def publish_clean_tables(spark: SparkSession, history_table: str, stocks_table: str,
                         forex_table: str, root: str, grain: str = "month",
                         rate_column: str = "low") -> None:
    """Replace both named clean tables with a rebuild from the named history.

    They are partitioned by ``period_start``, the first date of each ``grain``
    (``day``, ``month`` or ``year``). ``rate_column`` names the FX price that
    becomes the exchange rate. :func:`publish` says how the names are replaced.
    """
    if grain not in ("day", "month", "year"):
        raise ValueError(f"grain must be 'day', 'month' or 'year', not {grain!r}")
    start = F.col("date_parsed") if grain == "day" else F.trunc("date_parsed", grain)
    history = spark.table(history_table)
    built = {stocks_table: clean.stocks_clean(history),
             forex_table: clean.forex_clean(history, rate_column=rate_column)}
    publish(spark, {name: rows.withColumn("period_start", start) for name, rows in built.items()},
            root, ["period_start"])


def published_periods(spark: SparkSession, stocks_table: str, forex_table: str) -> DataFrame:
    """Rows, symbols and range of values of every published period."""
    values = (spark.table(stocks_table).select(F.lit("equity").alias("data_type"), "period_start", "symbol",
                                               F.col("close").alias("value"))
              .unionByName(spark.table(forex_table).select(
                  F.lit("forex").alias("data_type"), "period_start", "symbol",
                  F.col("exchange_rate").alias("value"))))
    return values.groupBy("data_type", "period_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("symbol")).alias("symbols"),  # a NULL symbol counts as one
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
