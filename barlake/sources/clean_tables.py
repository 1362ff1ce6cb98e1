"""Clean tables stored as Parquet partitioned by ``date_parsed``.

A full rebuild replaces the table; incremental runs replace only the date
partitions they touch (dynamic partition overwrite), the NULL date being its
own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.sources.layout import route_to_partitions

_SCHEMAS = {"stocks": (schemas.STOCKS_CLEAN, schemas.STOCKS_CLEAN_COLUMNS),
            "forex": (schemas.FOREX_CLEAN, schemas.FOREX_CLEAN_COLUMNS)}


def _writer(clean: DataFrame, mode: str):
    # One task per date: each date partition gets one file. A day of clean
    # bars is bounded by the symbol universe, not by delivery volume.
    return (route_to_partitions(clean, ["date_parsed"]).write.mode("overwrite")
                 .option("partitionOverwriteMode", mode).partitionBy("date_parsed"))


def replace_clean(clean: DataFrame, path: str) -> None:
    """Replace the whole clean table at ``path``."""
    _writer(clean, "static").parquet(path)


def overwrite_dates(clean_rows: DataFrame, path: str) -> None:
    """Replace only the date partitions present in ``clean_rows``."""
    _writer(clean_rows, "dynamic").parquet(path)


def empty_dates(spark: SparkSession, path: str, dates: list, kind: str) -> None:
    """Replace the rows of ``dates`` by a file without rows.

    A dynamic overwrite leaves dates alone that its rows don't have.
    """
    empty = spark.createDataFrame([], _SCHEMAS[kind][0]).drop("date_parsed")
    for date in dates:
        empty.write.mode("overwrite").parquet(f"{path}/date_parsed={date}")


def read_clean(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a clean table (``kind`` is ``stocks`` or ``forex``) in column order."""
    ddl, cols = _SCHEMAS[kind]
    return spark.read.schema(ddl).parquet(path).select(*cols)
