"""Alarms for watched symbols that fall silent in the landed feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.parsing import asset_class, bar_time
from barlake.streaming.renewed import Renewal, renewed
from barlake.streaming.sources import landed_files_stream, run_until_drained

MAX_SILENCE_DAYS = 7

# Spans in which a symbol is never silent for long. The row without a symbol holds the
# latest arrival of any file, which is the feed's own clock.
_SPANS = "symbol string, first timestamp, last timestamp"


def _later(ts: Column, days: float) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + int(days * 86_400_000_000))


def joined_spans(spans: DataFrame, max_days: float) -> DataFrame:
    """Join spans of a symbol that overlap or lie at most ``max_days`` apart.

    Bars are spans of no length. The result doesn't depend on how they came in, so a
    late or repeated bar can be added at any time.
    """
    order = Window.partitionBy("symbol").orderBy("first", "last")
    so_far = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > _later(so_far, max_days), F.lit(True))
    numbered = spans.withColumn("_opens", opens.cast("int")).withColumn("_span", F.sum("_opens").over(order))
    return numbered.groupBy("symbol", "_span").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).drop("_span")


def silences(spans: DataFrame, max_days: float = MAX_SILENCE_DAYS) -> DataFrame:
    """Gaps between the spans of each symbol; ``silent_to`` is null while one lasts."""
    clock = spans.where("symbol is null").select(F.max("last").alias("_clock"))
    following = F.lead("first").over(Window.partitionBy("symbol").orderBy("first"))
    return (spans.where("symbol is not null").withColumn("silent_to", following)
            .join(F.broadcast(clock), how="left")  # a single row
            .where(F.col("silent_to").isNotNull() | (F.col("_clock") > _later(F.col("last"), max_days)))
            .select("symbol", F.col("last").alias("silent_from"), "silent_to"))


def notices(before: DataFrame, now: DataFrame) -> DataFrame:
    """What to tell when the silences change from ``before`` to ``now``.

    A silence that lasts is ``raised`` once. Its notice is ``withdrawn`` when a late bar
    shows that it never began there, and ``over`` when a bar ends it.
    """
    lasting = F.col("silent_to").isNull()
    key = ["symbol", "silent_from"]
    old = before.where(lasting).select(*key, F.lit(True).alias("_told"))
    both = now.withColumn("_found", F.lit(True)).join(old, key, "full")
    notice = (F.when(F.col("_told").isNull() & lasting, F.lit("raised"))
              .when(F.col("_found").isNull(), F.lit("withdrawn"))
              .when(F.col("_told") & ~lasting, F.lit("over")))
    return both.select(*key, "silent_to", notice.alias("notice")).where("notice is not null")


def stream_silence_alarms(spark: SparkSession, landing_root: str, watchlist: DataFrame, table_path: str,
                          notices_path: str, checkpoint: str, max_days: float = MAX_SILENCE_DAYS,
                          max_files_per_trigger: int | None = None) -> None:
    """Watch for silences of more than ``max_days`` days; return when all files are taken.

    Kept are only the spans between silences, a few rows per watched symbol. Every
    micro-batch adds its bars to them, and writes what changed to a folder of its own
    below ``notices_path``. :func:`silence_alarms` reads the silences as they stand.
    """
    watched = watchlist.where("symbol is not null").select("symbol").distinct()
    spans = Renewal(spark, table_path)

    def add(batch: DataFrame, batch_id: int) -> None:
        before = renewed(spark, table_path, _SPANS, before=batch_id)
        # The files are read once, for the bars and for the clock.
        seen = batch.groupBy("symbol", bar_time(asset_class("symbol"), "timestamp").alias("first")).agg(
            F.max("ingest_seq").alias("ingest_seq")).persist()
        bars = (seen.select("symbol", "first").where("first is not null").join(watched, "symbol", "left_semi")
                .withColumn("last", F.col("first")))
        clock = seen.agg(F.lit(None).cast("string").alias("symbol"),
                         F.timestamp_micros(F.max("ingest_seq")).alias("first")).withColumn("last", F.col("first"))
        ticks = before.where("symbol is null").unionByName(clock).agg(
            F.max("symbol").alias("symbol"), F.max("first").alias("first"), F.max("last").alias("last"))
        known = joined_spans(before.where("symbol is not null").unionByName(bars), max_days)
        spans.write(known.unionByName(ticks), batch_id)
        seen.unpersist()
        now = renewed(spark, table_path, _SPANS)
        notices(silences(before, max_days), silences(now, max_days)).write.mode("overwrite").parquet(
            f"{notices_path}/batch={batch_id}")

    run_until_drained(landed_files_stream(spark, landing_root, max_files_per_trigger).writeStream
                      .foreachBatch(add).option("checkpointLocation", checkpoint))


def silence_alarms(spark: SparkSession, table_path: str, max_days: float = MAX_SILENCE_DAYS) -> DataFrame:
    """All silences in the files taken so far."""
    return silences(renewed(spark, table_path, _SPANS), max_days)
