"""The append-only bar history, partitioned by asset class and bar date.

Appends never rewrite existing files. Partitioning by ``data_type`` and
``date_parsed`` lets a clean-table rebuild of some dates read only those
dates' files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators.normalize import with_bar_date
from barlake.sources.layout import spread_large_partitions

PARTITIONS = ["data_type", "date_parsed"]
ROWS_PER_FILE = 2_000_000


def append_history(bars: DataFrame, history_path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Append normalised bars to the history, adding the bar date if they lack it.

    Each (data_type, date_parsed) partition receives one new file per append,
    or several of about ``rows_per_file`` rows, written by as many tasks.
    """
    dated = bars if "date_parsed" in bars.columns else with_bar_date(bars)
    rows = spread_large_partitions(dated.select(*schemas.HISTORY_COLUMNS), PARTITIONS, rows_per_file)
    rows.write.mode("append").partitionBy(*PARTITIONS).parquet(history_path)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The history in its column order; filters on the partitions prune files."""
    df = spark.read.schema(schemas.HISTORY).parquet(history_path)
    return df.select(*schemas.HISTORY_COLUMNS)


def rewrite_history(rows: DataFrame, history_path: str,
                    rows_per_file: int = ROWS_PER_FILE) -> None:
    """Replace, partition by partition, the history partitions ``rows`` cover.

    Dynamic overwrite commits each partition's new files as a whole once the
    job's tasks are complete; partitions not covered are left alone.
    """
    routed = spread_large_partitions(rows.select(*schemas.HISTORY_COLUMNS), PARTITIONS,
                                     rows_per_file)
    (routed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(*PARTITIONS).parquet(history_path))


def in_dates(df: DataFrame, first_date, last_date) -> DataFrame:
    """Rows with ``date_parsed`` in ``[first_date, last_date]``."""
    return df.where(F.col("date_parsed").between(F.lit(first_date).cast("date"),
                                                 F.lit(last_date).cast("date")))
