"""Moving landed files into history as they arrive, and keeping clean tables current.

Each micro-batch holds whole files. A file is taken once: the file source's
checkpoint never offers it again, and a log of taken files filters out a file
that is landed again under the same path or offered again by a retried
batch. Within a file, rows read twice are taken once.

The clean tables are maintained by rebuilding only the bar dates a batch
touches, from history (never from the table being rewritten), so a late bar
lands in its own date and a retried batch rewrites the same partitions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import normalize
from barlake.plans.replay import rebuild_clean_dates
from barlake.sources import history
from barlake.sources.paths import path_exists
from barlake.streaming.sources import landed_files_stream, run_until_drained

FILES_LOG_SCHEMA = "file_path STRING, batch_id BIGINT, ingestion_time TIMESTAMP"


def _new_files(spark: SparkSession, batch: DataFrame, files_log: str) -> DataFrame:
    """Distinct rows per file of ``batch``, without files already in the log."""
    rows = batch.distinct()
    if path_exists(spark, files_log):
        taken = spark.read.schema(FILES_LOG_SCHEMA).parquet(files_log).select("file_path")
        rows = rows.join(taken, "file_path", "left_anti")
    return rows


def _batch_time(spark: SparkSession, note: str) -> tuple[_dt.datetime, bool]:
    """The time of a micro-batch, and whether an earlier attempt has noted it."""
    if path_exists(spark, f"{note}/_SUCCESS"):
        return spark.read.parquet(note).first()[0].astimezone(_dt.timezone.utc), True
    now = _dt.datetime.now(_dt.timezone.utc)
    spark.range(1).select(F.lit(now).alias("batch_time")).write.mode("overwrite").parquet(note)
    return now, False


def _not_yet_appended(spark: SparkSession, bars: DataFrame, history_path: str) -> DataFrame:
    """``bars`` without the rows that a failed attempt at the same batch left in history.

    They carry the batch's own time stamp; repeats are subtracted one for one.
    """
    if not path_exists(spark, history_path):
        return bars
    stamps = bars.select("ingest_seq", "ingestion_time").distinct()
    left = history.read_history(spark, history_path).join(
        stamps, ["ingest_seq", "ingestion_time"], "left_semi")
    return bars.exceptAll(left.select(bars.columns))


def take_files(spark: SparkSession, batch: DataFrame, batch_id: int, history_path: str,
               files_log: str, after_append=None) -> dict[str, list]:
    """Append the new files of one micro-batch to history and log them as taken.

    Returns the bar dates the appended rows touch, per asset class (NULL
    included). ``after_append(touched)`` runs before the files are logged,
    so that work depending on the batch (rebuilding clean dates) is redone
    if the batch is retried: a batch that failed before its log write takes
    its files again, and appends only the rows that history still lacks.
    ``ingestion_time`` is the micro-batch's time, noted before the append, or the
    file's arrival time when that is later, so it is never earlier than the
    file's ingest_seq and is the same for every row of a file.
    """
    now, retried = _batch_time(spark, f"{files_log}_begun/{batch_id}")
    rows = _new_files(spark, batch, files_log)
    stamp = F.greatest(F.lit(now).cast("timestamp"), F.timestamp_micros("ingest_seq"))
    # Bar dates are kept with the rows, so that their text is parsed once.
    bars = normalize.with_bar_date(
        normalize.normalize_bars(rows, None, carry=["file_path"]).withColumn("ingestion_time", stamp),
        carry=["file_path"]).persist()
    fresh = bars.drop("file_path")
    history.append_history(_not_yet_appended(spark, fresh, history_path) if retried else fresh, history_path)
    touched: dict[str, list] = {"equity": [], "forex": []}
    # Bounded by the calendar span of the batch, not by its row count.
    for r in bars.select("data_type", "date_parsed").distinct().collect():
        touched.setdefault(r[0], []).append(r[1])
    if after_append is not None:
        after_append(touched)
    (bars.select("file_path", F.lit(batch_id).cast("bigint").alias("batch_id"),
                 "ingestion_time").distinct()
         .write.mode("append").parquet(files_log))
    bars.unpersist()
    return touched


def incremental_ingest(spark: SparkSession, landing_root: str, history_path: str,
                       checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Take every landed file not yet taken into history; return when drained."""
    files_log = f"{checkpoint}/files_taken"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        take_files(spark, batch, batch_id, history_path, files_log)

    stream = landed_files_stream(spark, landing_root, max_files_per_trigger)
    run_until_drained(stream.writeStream.foreachBatch(each_batch)
                      .option("checkpointLocation", f"{checkpoint}/stream"))


def incremental_clean(spark: SparkSession, landing_root: str, history_path: str,
                      table_path: str, checkpoint: str, kind: str = "stocks",
                      max_files_per_trigger: int | None = None) -> None:
    """Keep a clean table current as landed files arrive; return when drained.

    ``kind`` is ``stocks`` or ``forex``. Each micro-batch appends its new
    files to history, then rebuilds the touched dates (NULL included).
    """
    files_log = f"{checkpoint}/files_taken"
    data_type = "equity" if kind == "stocks" else "forex"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        take_files(spark, batch, batch_id, history_path, files_log,
                   after_append=lambda touched: rebuild_clean_dates(
                       spark, history_path, table_path, touched[data_type], kind))

    stream = landed_files_stream(spark, landing_root, max_files_per_trigger)
    run_until_drained(stream.writeStream.foreachBatch(each_batch)
                      .option("checkpointLocation", f"{checkpoint}/stream"))
