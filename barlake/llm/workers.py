"""Helpers shared by operators that run Python code inside Spark tasks."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.session import run_folder

# Rows per Arrow batch sent to Python. Texts can be long, so batches stay short
# enough that a worker holds some tens of megabytes at a time.
BATCH_ROWS = 1000

# Groups with more than this share of the rows are split before a join.
HOT_SHARE = 0.001


def prepare(spark: SparkSession, batch_rows: int = BATCH_ROWS) -> SparkSession:
    """Bound Arrow batches, and let local Python workers import this package.

    A cluster gets the package as usual (``--py-files`` or an installed wheel).
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    here = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(":") if p]
    if here not in paths:
        environment["PYTHONPATH"] = ":".join([*paths, here])
    return spark


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: later jobs, and retries after a lost executor, start
    from the files instead of computing ``df`` again.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with facts about their groups, however large a group is.

    ``groups`` is a stored table with one row per key and the number ``n`` of its
    rows. Groups with more than ``HOT_SHARE`` of the rows are dealt into pieces of
    about that size, each joined by itself. There are fewer than 1 / ``HOT_SHARE``
    such groups, so their keys can be broadcast.
    """
    most = max(1.0, float(groups.agg(F.sum("n")).first()[0] or 0) * HOT_SHARE)
    pieces = F.ceil(F.col("n") / most).cast("int")
    hot = groups.where(F.col("n") > most).select(*keys, pieces.alias("_pieces"))
    dealt = rows.join(F.broadcast(hot), keys, "left").withColumn("_piece", F.pmod(
        F.xxhash64(*rows.columns), F.coalesce("_pieces", F.lit(1))).cast("int")).drop("_pieces")
    split = groups.withColumn("_piece", F.explode(F.sequence(F.lit(0), F.when(
        F.col("n") > most, pieces - 1).otherwise(0))))
    return dealt.join(split, [*keys, "_piece"], how).drop("_piece")
