"""Routing rows to writer tasks for partitioned tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_tasks(df: DataFrame) -> int:
    """Number of writer tasks: the session's shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def route_to_partitions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash rows to writer tasks by the table's partition columns: one file each.

    The task count is explicit: adaptive execution would otherwise coalesce a
    small input into one task that writes every partition serially.
    """
    return df.repartition(write_tasks(df), *[F.col(c) for c in columns])


def spread_large_partitions(df: DataFrame, columns: Sequence[str], rows_per_file: int,
                            together: Sequence[str] | None = None) -> DataFrame:
    """Like :func:`route_to_partitions`, but a large partition goes to several tasks.

    Partitions are counted first. One with more than ``rows_per_file`` rows is
    dealt, by a hash of the whole row, into files of about that size, so that no
    task writes a busy day, or all rows without a date, alone. Rows with the same
    values of ``together``, if given, stay in one file. The list of large
    partitions is broadcast, so the rows are shuffled once; it has at most one row
    per partition of the table.
    """
    large = (df.groupBy(*[F.col(c).alias(f"_{c}") for c in columns])
               .agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
               .where(F.col("_files") > 1))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    deal = F.when(F.col("_files").isNotNull(),
                  F.pmod(F.xxhash64(*[F.col(c) for c in together or df.columns]), F.col("_files")))
    return (df.join(F.broadcast(large), reduce(and_, same), "left").withColumn("_deal", deal)
              .repartition(write_tasks(df), *[F.col(c) for c in columns], "_deal")
              .select(*df.columns))
