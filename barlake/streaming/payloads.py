"""Flattening saved responses continuously, and watching fetch outcomes.

Landing uses Spark's file sink: each micro-batch's files are committed to the
sink's metadata log together with the checkpoint, so after a stop or a
retried batch every payload's rows are landed exactly once. Readers of the
landing folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import payloads
from barlake.sources.landing import _CSV_READ, _CSV_WRITE, with_landing_keys
from barlake.streaming.sources import payloads_stream, run_until_drained


def stream_payload_ingest(spark: SparkSession, payload_root: str, watchlist: DataFrame,
                          landing_root: str, rejects_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Land the bars of watched equity and FX responses as they arrive.

    Rows go to headed CSV files per symbol folder and batch minute; taken
    responses without bars go to ``rejects_path`` with a reason code. Each
    output has its own checkpoint under ``checkpoint``. Returns when drained.
    """
    stream = payloads_stream(spark, payload_root, max_files_per_trigger)
    parsed = [payloads.equity_payloads(stream, watchlist),
              payloads.forex_payloads(stream, watchlist)]
    rows = payloads.ingest_rows(parsed[0]).unionByName(payloads.ingest_rows(parsed[1]))
    rows = with_landing_keys(rows).select(*schemas.RAW_BARS_COLUMNS, "folder", "batch")
    rejects = payloads.taken_rejects(parsed[0]).unionByName(payloads.taken_rejects(parsed[1]))
    run_until_drained(rows.writeStream.format("csv").options(**_CSV_WRITE)
                      .partitionBy("folder", "batch").outputMode("append")
                      .option("path", landing_root)
                      .option("checkpointLocation", f"{checkpoint}/landing"))
    run_until_drained(rejects.writeStream.format("parquet").outputMode("append")
                      .option("path", rejects_path)
                      .option("checkpointLocation", f"{checkpoint}/rejects"))


def read_landed_sink(spark: SparkSession, landing_root: str) -> DataFrame:
    """Rows landed by :func:`stream_payload_ingest` (committed files only)."""
    ddl = schemas.LANDED_CSV + ", folder STRING, batch STRING"
    df = spark.read.schema(ddl).options(**_CSV_READ).csv(landing_root)
    return df.withColumn("ingest_seq", F.col("ingest_seq").cast("bigint"))


def stream_refusal_monitor(spark: SparkSession, payload_root: str, table_path: str,
                           checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Count fetch outcomes per UTC hour as responses arrive, late ones included.

    The counts are a streaming aggregation whose state (one row per hour
    seen) lives in the checkpoint. There is no watermark, so a late response
    still counts in its hour. After each micro-batch the whole result, one
    row per hour, replaces the table at ``table_path``.
    """
    stream = payloads_stream(spark, payload_root, max_files_per_trigger)
    counts = payloads.outcome_counts(stream, F.date_trunc("hour", "fetched_at"), "hour_start")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    run_until_drained(counts.writeStream.outputMode("complete").foreachBatch(publish)
                      .option("checkpointLocation", checkpoint))
