"""Catching up after a stop: replaying landed batches into history and clean tables.

A batch is the rows of one arrival stamp (``ingest_seq``). Batches apply in
ascending order: each appends its normalised rows to history and rebuilds
the clean dates it touches, from history. Progress is recorded after every
step, so a stopped replay resumes at the next step; a step applied twice
only appends exact repeats, which the dedup absorbs.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import clean, normalize
from barlake.sources import clean_tables, history
from barlake.sources.layout import route_to_partitions
from barlake.sources.paths import folder_names, path_exists, remove_own_folder

ROWS_PER_STEP = 5_000_000


def touched_dates(rows: DataFrame, data_type: str) -> list:
    """Distinct bar dates (NULL included) of ``data_type`` rows in history layout.

    Bounded by the calendar span of the rows, not by their number; used as a
    literal partition filter so that rebuilds read only those dates' files.
    """
    return [r[0] for r in (rows.where(F.col("data_type") == data_type)
                               .select("date_parsed").distinct().collect())]


def rebuild_clean_dates(spark: SparkSession, history_path: str, table_path: str,
                        dates: list, kind: str) -> None:
    """Replace the clean partitions of ``dates`` with their rebuild from history."""
    if not dates:
        return
    data_type = "equity" if kind == "stocks" else "forex"
    hist = history.read_history(spark, history_path).where(F.col("data_type") == data_type)
    known = [d for d in dates if d is not None]
    cond = F.col("date_parsed").isin(known) if known else F.lit(False)
    if len(known) < len(dates):
        cond = cond | F.col("date_parsed").isNull()
    rows = hist.where(cond)
    rebuilt = clean.stocks_clean(rows) if kind == "stocks" else clean.forex_clean(rows)
    clean_tables.overwrite_dates(rebuilt, table_path)


def apply_batch(spark: SparkSession, raw_rows: DataFrame, history_path: str,
                table_path: str, run_time=None, kind: str = "stocks") -> None:
    """Append landed text rows to history and rebuild the clean dates they touch."""
    rows = normalize.with_bar_date(normalize.normalize_bars(raw_rows, run_time))
    history.append_history(rows.drop("date_parsed"), history_path)
    data_type = "equity" if kind == "stocks" else "forex"
    rebuild_clean_dates(spark, history_path, table_path, touched_dates(rows, data_type), kind)


def replay_batches(spark: SparkSession, landed: DataFrame, history_path: str,
                   table_path: str, progress_path: str, run_time=None,
                   batches_per_step: int | None = None, kind: str = "stocks",
                   rows_per_step: int = ROWS_PER_STEP) -> int:
    """Replay every landed batch not yet applied, in ascending order; return the steps.

    A step takes consecutive batches with about ``rows_per_step`` rows, as rebuilding
    the dates that a step touches costs much the same for few rows as for many; or about
    ``batches_per_step`` batches, if that is given. Applying
    consecutive batches together gives the same tables as applying them one
    by one: appends commute, and the rebuild keeps the largest ``ingest_seq``
    per bar whatever the order. ``batches_per_step=1`` applies single batches.
    The batches of a finished step are noted under ``progress_path``, so a later
    call goes on after them and takes in whatever landed since. The waiting rows are
    first stored there by step, so that each step reads only its own.
    """
    done_path = f"{progress_path}/done"
    waiting = landed.groupBy("ingest_seq").agg(F.count(F.lit(1)).alias("rows"))
    if path_exists(spark, done_path):
        done = spark.read.schema("ingest_seq bigint").parquet(done_path)
        waiting = waiting.join(done, "ingest_seq", "left_anti")
    # Steps end at quantiles of the waiting batch ids: one aggregation, and one
    # value per step reaches the driver.
    waiting = waiting.persist()
    size = waiting.agg(F.count(F.lit(1)).alias("batches"), F.sum("rows").alias("rows")).first()
    steps = math.ceil(size.batches / batches_per_step) if batches_per_step else math.ceil(
        (size.rows or 0) / rows_per_step)
    ends = waiting.agg(F.percentile_approx(
        "ingest_seq", [i / steps for i in range(1, steps + 1)], 100_000)).first()[0] if steps else []
    if not ends:
        waiting.unpersist()
        return 0
    step = F.size(F.filter(F.lit(list(ends)), lambda end: end < F.col("ingest_seq")))
    staged = f"{progress_path}/waiting-{uuid.uuid4().hex}"
    rows = landed.join(waiting.select("ingest_seq", step.alias("step")), "ingest_seq")
    route_to_partitions(rows, ["step", "ingest_seq"]).write.partitionBy("step").parquet(staged)
    waiting.unpersist()
    numbers = sorted(int(name.removeprefix("step=")) for name in folder_names(spark, staged) if name.startswith("step="))
    for number in numbers:
        rows = spark.read.schema(landed.schema).parquet(f"{staged}/step={number}")
        apply_batch(spark, rows, history_path, table_path, run_time, kind)
        rows.select("ingest_seq").distinct().write.mode("append").parquet(done_path)
    remove_own_folder(spark, staged)
    return len(numbers)
