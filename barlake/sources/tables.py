"""Reading the bar tables from a folder of Parquet files, with fixed schemas.

A schema is always given, so nothing is inferred, and Spark prunes the
columns each query needs straight from the Parquet footer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas

TABLE_SCHEMAS = {
    "watchlist": schemas.WATCHLIST,
    "payloads": schemas.PAYLOADS,
    "landed_bars": schemas.LANDED_BARS,
    "bars_history": schemas.BARS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the bar tables (watchlist, payloads, landed_bars, bars_history)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist")


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payloads")


def landed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_bars")


def bars_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bars_history")
