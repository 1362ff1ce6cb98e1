"""Outages of the feed, and the bars whose latest delivery fell into one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.parsing import bar_time
from barlake.operators import payloads

BAR = ["data_type", "symbol", "ts"]


def feed_outages(payload_rows: DataFrame) -> DataFrame:
    """Longest runs of fetch times at which no response gave a bar.

    ``ended_at`` is the first good fetch time after the run, or null. An outage is known
    by the good fetch times around it. They are looked for within the day first, and
    then among the days, so no task sorts all fetches.
    """
    fetches = payloads.with_series(payload_rows).where("fetched_at is not null").select(
        "fetched_at", "symbol", (payloads.outcome() == "with_bars").alias("good"), F.to_date("fetched_at").alias("day"))
    moments = fetches.groupBy("day", "fetched_at").agg(
        F.bool_or("good").alias("good"), F.count(F.lit(1)).alias("fetches"),
        F.collect_set(F.struct("symbol")).alias("symbols"))
    good = F.when(F.col("good"), F.col("fetched_at"))
    days = moments.groupBy("day").agg(F.min(good).alias("first_good"), F.max(good).alias("last_good"))
    calendar = Window.orderBy("day")  # one row per day
    around = days.select(
        "day", F.max("last_good").over(calendar.rowsBetween(Window.unboundedPreceding, -1)).alias("good_before"),
        F.min("first_good").over(calendar.rowsBetween(1, Window.unboundedFollowing)).alias("good_after"))
    within = Window.partitionBy("day").orderBy("fetched_at")
    failing = (moments
               .withColumn("since", F.max(good).over(within.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("until", F.min(good).over(within.rowsBetween(1, Window.unboundedFollowing)))
               .where(~F.col("good")).join(around, "day"))
    # Each fetch time counts its fetches once, with the first of its symbols.
    fetches_once = F.when(F.col("at") == 0, F.col("fetches"))
    return (failing.select("*", F.posexplode("symbols").alias("at", "asked"))
            .groupBy(F.coalesce("since", "good_before").alias("since"),
                     F.coalesce("until", "good_after").alias("ended_at"))
            .agg(F.min("fetched_at").alias("started_at"), F.sum(fetches_once).alias("failed_fetches"),
                 F.count_distinct("asked").alias("symbols"))
            .select("started_at", "ended_at", "failed_fetches", "symbols"))


def doubtful_bars(history: DataFrame, outages: DataFrame) -> DataFrame:
    """Bars whose latest delivery arrived during an outage, with its start.

    Outages don't overlap, so they are spread over the days that they touch (a row or a
    few per day) and joined by day.
    """
    latest = (history.withColumn("ts", bar_time("data_type", "timestamp")).where("ts is not null")
              .groupBy(*BAR).agg(F.timestamp_micros(F.max("ingest_seq")).alias("arrived_at"))
              .withColumn("day", F.to_date("arrived_at")))
    last_arrival = history.select(F.timestamp_micros(F.max("ingest_seq"))).scalar()
    last = F.coalesce("ended_at", F.greatest("started_at", last_arrival))
    days = outages.select("started_at", "ended_at", F.explode(
        F.sequence(F.to_date("started_at"), F.to_date(last))).alias("day"))
    during = (F.col("arrived_at") >= F.col("started_at")) & (
        F.col("ended_at").isNull() | (F.col("arrived_at") < F.col("ended_at")))
    return latest.join(days, "day").where(during).select(*BAR, "arrived_at", "started_at")


def outage_report(outages: DataFrame, doubtful: DataFrame) -> DataFrame:
    """Each outage with the number of its doubtful bars."""
    counts = doubtful.groupBy("started_at").agg(F.count(F.lit(1)).alias("doubtful_bars"))
    return outages.join(counts, "started_at", "left").select(
        "started_at", "ended_at", "failed_fetches", "symbols",
        F.coalesce("doubtful_bars", F.lit(0).cast("bigint")).alias("doubtful_bars"))
