"""How late bars arrive, for any range of dates, from stored daily summaries."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.parsing import asset_class, bar_time

# Sketch sizes: about 0.8 % error of distinct counts and 0.3 % of ranks.
_DISTINCT_BITS = 14
_RANK_SIZE = 1000

LAST_DAYS = (30, 90, 365, 1461)


def daily_lags(landed: DataFrame) -> DataFrame:
    """One summary per arrival date and asset class: rows, and sketches of bars and lags.

    Tasks sketch their own rows first, so a busy day shuffles little. Summaries of
    days can be merged in any number, and a new day is simply appended.
    """
    arrival = F.timestamp_micros("ingest_seq")
    bars = landed.select("symbol", asset_class("symbol").alias("data_type"), "timestamp", "ingest_seq",
                         F.to_date(arrival).alias("arrival_date")
                         ).withColumn("ts", bar_time("data_type", "timestamp")).where("ts is not null")
    lag = (F.col("ingest_seq") - F.unix_micros("ts")) / F.lit(86_400_000_000.0)
    return bars.groupBy("arrival_date", "data_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg(F.xxhash64("symbol", "ts"), _DISTINCT_BITS).alias("bars"),
        F.kll_sketch_agg_double(lag, _RANK_SIZE).alias("lags"))


def latest_ranges(summaries: DataFrame, days: Sequence[int] = LAST_DAYS) -> list[tuple[_dt.date, _dt.date]]:
    """The ranges of so many days that end on the latest arrival date."""
    last = summaries.agg(F.max("arrival_date")).first()[0]
    return [(last - _dt.timedelta(n - 1), last) for n in days] if last else []


def lag_in_ranges(summaries: DataFrame, ranges: Sequence[tuple[_dt.date, _dt.date]]) -> DataFrame:
    """Rows, distinct bars and lags (in days) of all arrivals in each range, ends included.

    Reads one summary per day, however many rows landed.
    """
    given = F.array(*[F.struct(F.lit(a).alias("first_date"), F.lit(b).alias("last_date")) for a, b in ranges])
    inside = F.filter(given, lambda r: F.col("arrival_date").between(r["first_date"], r["last_date"]))
    if not ranges:
        inside = F.expr("cast(array() as array<struct<first_date date, last_date date>>)")
    merged = (summaries.withColumn("range", F.explode(inside)).groupBy("range", "data_type")
              .agg(F.sum("rows").alias("rows"), F.hll_union_agg("bars").alias("bars"),
                   F.kll_merge_agg_double("lags", _RANK_SIZE).alias("lags")))
    return merged.select(
        "range.*", "data_type", "rows", F.hll_sketch_estimate("bars").alias("distinct_bars_est"),
        F.kll_sketch_get_quantile_double("lags", F.lit(0.5)).alias("p50_lag"),
        F.kll_sketch_get_quantile_double("lags", F.lit(0.95)).alias("p95_lag"))
