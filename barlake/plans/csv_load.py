"""Loading landed CSV files into a warehouse table with detected column types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barlake.sources.paths import path_exists

LOAD_MODES = ("truncate", "append")


def read_csv_inferred(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Every CSV below ``paths`` with a header and detected column types."""
    return (spark.read.option("header", "true").option("inferSchema", "true")
                 .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
                 .csv(list(paths)))


def load_csv_inferred(spark: SparkSession, paths: Sequence[str], table_path: str,
                      mode: str = "append") -> DataFrame:
    """Load landed CSV files into the Parquet table at ``table_path``.

    The table is created when absent; ``mode`` then truncates it (replace
    its contents) or appends. Appended rows take the table's column types; text
    that doesn't fit them fails the load, and the table stays as it was. A glob
    that matches no file raises before the table is touched. Type detection reads the data once more; use the
    fixed-schema landing scan where types are known.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"mode must be one of {LOAD_MODES}, not {mode!r}")
    df = read_csv_inferred(spark, paths)
    if mode == "append" and path_exists(spark, table_path):
        table = spark.read.parquet(table_path).schema
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in table])
    df.write.mode("overwrite" if mode == "truncate" else "append").parquet(table_path)
    return spark.read.parquet(table_path)
