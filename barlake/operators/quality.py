"""Data-quality views of the landed feed and the history.

These reports run over the raw, repeat-heavy tables, so they are built from
aggregations that combine map-side: exact repeats collapse into one counted
row before any shuffle, and a hot symbol never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.parsing import asset_class, bar_time, parse_price, parse_volume
from barlake.functions.symbols import canonical_symbol, is_fx_function
from barlake.operators.normalize import normalize_bars
from barlake.schemas import LANDED_TEXT_COLUMNS

LANDED_COLUMNS = LANDED_TEXT_COLUMNS + ["ingest_seq", "file_path"]
VALUES = ["open", "high", "low", "close", "volume"]
PARSED_VALUES = ["open_d", "high_d", "low_d", "close_d", "volume_l"]


def distinct_rows(df: DataFrame, columns=None) -> DataFrame:
    """Distinct rows with their multiplicity ``_n`` (NULLs compare equal)."""
    cols = list(columns or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))


def parsed_landed(landed: DataFrame) -> DataFrame:
    """Landed rows with typed values, asset class and parsed bar time ``ts``."""
    return landed.select(
        "*",
        asset_class("symbol").alias("data_type"),
        parse_price("open").alias("open_d"), parse_price("high").alias("high_d"),
        parse_price("low").alias("low_d"), parse_price("close").alias("close_d"),
        parse_volume("volume").alias("volume_l"),
    ).withColumn("ts", bar_time("data_type", "timestamp"))


def bar_time_parse(landed: DataFrame) -> DataFrame:
    """Every distinct (asset class, bar-time text) with its parse and row count.

    Rows are counted first and parsed after, so each distinct text is parsed
    once however often it was delivered.
    """
    counts = (landed.groupBy(asset_class("symbol").alias("data_type"), "timestamp")
                    .agg(F.count(F.lit(1)).alias("rows")))
    ts = bar_time("data_type", "timestamp")
    return counts.select("data_type", "timestamp", ts.alias("ts"),
                         F.to_date(ts).alias("date_parsed"), "rows")


def landing_quality_report(landed: DataFrame) -> DataFrame:
    """Per landed file: rows, repeated rows, and rows failing to parse."""
    distinct = distinct_rows(landed.select(*LANDED_COLUMNS))
    p = parsed_landed(distinct)
    bad_price = (F.col("open_d").isNull() | F.col("high_d").isNull()
                 | F.col("low_d").isNull() | F.col("close_d").isNull())
    bad_volume = (F.col("data_type") == "equity") & F.col("volume_l").isNull()
    n = F.col("_n")
    return (p.groupBy("file_path")
             .agg(F.sum(n).alias("rows"),
                  (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
                  F.sum(F.when(F.col("ts").isNull(), n).otherwise(0)).alias("bad_time_rows"),
                  F.sum(F.when(bad_price, n).otherwise(0)).alias("bad_price_rows"),
                  F.sum(F.when(bad_volume, n).otherwise(0)).alias("bad_volume_rows")))


def _versions(landed: DataFrame) -> DataFrame:
    """Distinct normalised value tuples per (data_type, symbol, ts).

    Columns: data_type, symbol, ts, the five values, ``rows`` (deliveries),
    ``distinct_rows`` (distinct landed rows), ``max_seq`` and ``min_seq``.
    """
    distinct = distinct_rows(landed.select(*LANDED_COLUMNS))
    p = parsed_landed(distinct).select(
        "data_type", "symbol", "ts", "ingest_seq", "_n",
        F.col("open_d").alias("open"), F.col("high_d").alias("high"),
        F.col("low_d").alias("low"), F.col("close_d").alias("close"),
        F.col("volume_l").alias("volume"))
    return (p.groupBy("data_type", "symbol", "ts", *VALUES)
             .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                  F.max("ingest_seq").alias("max_seq"), F.min("ingest_seq").alias("min_seq")))


def duplicate_delivery_report(landed: DataFrame) -> DataFrame:
    """Per (data_type, symbol): rows, bars, exact repeats and revised bars."""
    bars = (_versions(landed).groupBy("data_type", "symbol", "ts")
            .agg(F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"),
                 F.count(F.lit(1)).alias("versions")))
    return (bars.groupBy("data_type", "symbol")
                .agg(F.sum("rows").alias("rows"),
                     F.count("ts").alias("bars"),
                     (F.sum("rows") - F.sum("distinct_rows")).alias("exact_repeats"),
                     F.count(F.when(F.col("ts").isNotNull() & (F.col("versions") >= 2),
                                    F.lit(1))).alias("revised_bars")))


def bar_revisions(landed: DataFrame) -> DataFrame:
    """Bars delivered with two or more distinct value tuples, first and final close.

    Deliveries rank by ingest_seq, then close, open, high, low, volume (NULLs
    lowest): the top row gives the final close and the bottom row the first.
    """
    top = F.max(F.struct(F.col("max_seq"), *[F.col(c) for c in
                                               ["close", "open", "high", "low", "volume"]]))
    bottom = F.min(F.struct(F.col("min_seq"), *[F.col(c) for c in
                                                  ["close", "open", "high", "low", "volume"]]))
    # Grouped by value at once, however many files delivered it: as many rows as
    # there are versions of bars leave each task.
    versions = (parsed_landed(landed).where(F.col("ts").isNotNull())
                .groupBy("data_type", "symbol", "ts",
                         *[F.col(c).alias(v) for c, v in zip(PARSED_VALUES, VALUES)])
                .agg(F.count(F.lit(1)).alias("rows"), F.max("ingest_seq").alias("max_seq"),
                     F.min("ingest_seq").alias("min_seq")))
    bars = (versions.groupBy("data_type", "symbol", "ts")
            .agg(F.sum("rows").alias("deliveries"), F.count(F.lit(1)).alias("versions"),
                 bottom.alias("_first"), top.alias("_final")))
    return (bars.where(F.col("versions") >= 2)
                .select("data_type", "symbol", "ts", "deliveries", "versions",
                        F.col("_first.close").alias("first_close"),
                        F.col("_final.close").alias("final_close"),
                        (F.col("_final.close") - F.col("_first.close")).alias("close_change")))


def late_bar_report(landed: DataFrame, lateness_days: float = 7) -> DataFrame:
    """Bars arriving more than ``lateness_days`` after their bar time, per symbol."""
    timed = landed.select(asset_class("symbol").alias("data_type"), "symbol", "timestamp",
                          "ingest_seq").withColumn("ts", bar_time("data_type", "timestamp"))
    rows = timed.where(F.col("ts").isNotNull()).withColumn(
        "_lag", F.col("ingest_seq") - F.unix_micros("ts"))
    day = 86_400_000_000
    return (rows.groupBy("data_type", "symbol")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col("_lag") > F.lit(lateness_days * day)).alias("late_rows"),
                     (F.max("_lag") / F.lit(float(day))).alias("max_lag_days")))


QUARANTINE_REASONS = ("missing_price", "non_positive", "high_below_low",
                      "open_outside_range", "close_outside_range", "negative_volume")


def with_sanity_reason(bars: DataFrame) -> DataFrame:
    """Add ``reason``: the first price rule a normalised bar breaks, else NULL."""
    o, h, l, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    reason = (F.when(o.isNull() | h.isNull() | l.isNull() | c.isNull(), F.lit("missing_price"))
               .when((o <= 0) | (h <= 0) | (l <= 0) | (c <= 0), F.lit("non_positive"))
               .when(h < l, F.lit("high_below_low"))
               .when((o < l) | (o > h), F.lit("open_outside_range"))
               .when((c < l) | (c > h), F.lit("close_outside_range"))
               .when(v < 0, F.lit("negative_volume")))
    return bars.withColumn("reason", reason)


def ohlc_sanity_split(landed: DataFrame, run_time=None) -> tuple[DataFrame, DataFrame]:
    """Normalise landed bars and split them by the price rules.

    Returns ``(passing, quarantine)``: passing rows in the normalised snapshot
    layout, and failing rows as landed (timestamp, symbol, ingest_seq,
    file_path) with their reason. Every input row lands in exactly one side.
    """
    checked = with_sanity_reason(normalize_bars(landed, run_time, carry=["file_path"]))
    passing = checked.where(F.col("reason").isNull()).drop("reason", "file_path")
    quarantine = (checked.where(F.col("reason").isNotNull())
                         .select("timestamp", "symbol", "ingest_seq", "file_path", "reason"))
    return passing, quarantine


def symbol_spelling_report(landed: DataFrame, history: DataFrame,
                           watchlist: DataFrame) -> DataFrame:
    """Every symbol spelling in landed and loaded bars, its counts and listing."""
    counts = (landed.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_landed"))
                    .withColumn("rows_history", F.lit(0).cast("bigint"))
              .unionByName(history.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_history"))
                                  .withColumn("rows_landed", F.lit(0).cast("bigint"))))
    spellings = (counts.groupBy("symbol")
                       .agg(F.sum("rows_landed").alias("rows_landed"),
                            F.sum("rows_history").alias("rows_history"))
                       .withColumn("canonical", canonical_symbol("symbol")))
    listed = (watchlist.where(F.col("symbol").isNotNull())
                       .select(F.col("symbol").alias("_ls")).distinct())
    canon = (watchlist.where(F.col("symbol").isNotNull())
                      .select(canonical_symbol("symbol").alias("_lc")).distinct())
    out = (spellings.join(listed, spellings["symbol"] == listed["_ls"], "left")
                    .join(canon, F.col("canonical") == canon["_lc"], "left"))
    return out.select("symbol", "rows_landed", "rows_history", "canonical",
                      F.col("_ls").isNotNull().alias("listed"),
                      F.col("_lc").isNotNull().alias("canonical_listed"))


def clean_time_stats(stocks: DataFrame, forex: DataFrame) -> DataFrame:
    """(data_type, symbol, bars, first_bar, last_bar) over clean rows with a time."""
    eq = stocks.select(F.lit("equity").alias("data_type"), "symbol", F.col("timestamp").alias("t"))
    fx = forex.select(F.lit("forex").alias("data_type"), "symbol",
                      F.col("local_timestamp").alias("t"))
    return (eq.unionByName(fx).where(F.col("t").isNotNull())
              .groupBy("data_type", "symbol")
              .agg(F.count(F.lit(1)).alias("bars"), F.min("t").alias("first_bar"),
                   F.max("t").alias("last_bar")))


def watchlist_coverage(watchlist: DataFrame, stocks: DataFrame, forex: DataFrame) -> DataFrame:
    """Clean-bar count and first/last time of every watched (function, symbol)."""
    watched = (watchlist.where(F.col("symbol").isNotNull())
                        .select("function", "symbol").distinct()
                        .withColumn("_class", F.when(is_fx_function("function"), F.lit("forex"))
                                    .otherwise(F.lit("equity"))))
    stats = clean_time_stats(stocks, forex)
    cond = ((watched["_class"] == stats["data_type"]) & (watched["symbol"] == stats["symbol"]))
    out = watched.join(stats, cond, "left")
    return out.select(watched["function"], watched["symbol"],
                      F.coalesce(F.col("bars"), F.lit(0)).cast("bigint").alias("bars"),
                      "first_bar", "last_bar")


def stale_symbols(stocks: DataFrame, forex: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Symbols whose latest bar lags their asset class's newest bar by > max_gap_days."""
    stats = clean_time_stats(stocks, forex)
    # One row per symbol: the class-wide maximum is a small window.
    as_of = F.max("last_bar").over(Window.partitionBy("data_type"))
    behind = F.datediff(F.to_date(as_of), F.to_date("last_bar"))
    return (stats.select("data_type", "symbol", "last_bar", behind.cast("int").alias("days_behind"))
                 .where(F.col("days_behind") > max_gap_days))


def ingest_delay_report(landed: DataFrame, history: DataFrame) -> DataFrame:
    """Per batch (arrival stamp), the time until a history load first took it.

    Batches that no load has taken yet have a NULL delay.
    """
    never = F.lit(None).cast("timestamp")
    rows = (landed.select("ingest_seq", F.lit(True).alias("_landed"), never.alias("ingestion_time"))
            .unionByName(history.select("ingest_seq", F.lit(False).alias("_landed"), "ingestion_time")))
    return (rows.groupBy("ingest_seq")
                .agg(F.count_if("_landed").alias("landed_rows"),
                     F.count_if(~F.col("_landed")).alias("history_rows"),
                     F.min("ingestion_time").alias("loaded_at"))
                .select("ingest_seq", F.timestamp_micros("ingest_seq").alias("fetched_at"),
                        "landed_rows", "history_rows", "loaded_at",
                        ((F.unix_micros("loaded_at") - F.col("ingest_seq")) / 1e6).alias("delay_seconds")))


def history_load_report(history: DataFrame) -> DataFrame:
    """Per load (ingestion_time): rows, distinct bar keys, new keys, repeats, running total."""
    keys = ["data_type", "symbol", "timestamp"]
    per_load_key = (history.groupBy("ingestion_time", *keys)
                           .agg(F.count(F.lit(1)).alias("_n")))
    first_load = F.min("ingestion_time").over(Window.partitionBy(*keys))
    flagged = per_load_key.withColumn("_new", F.col("ingestion_time") == first_load)
    loads = (flagged.groupBy("ingestion_time")
                    .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
                         F.count(F.when(F.col("_new"), F.lit(1))).alias("new_keys")))
    # One row per load: the running total is a small ordered window.
    running = F.sum("rows").over(Window.orderBy("ingestion_time")
                                 .rowsBetween(Window.unboundedPreceding, 0))
    return loads.select("ingestion_time", "rows", "distinct_keys", "new_keys",
                        (F.col("rows") - F.col("distinct_keys")).alias("repeat_rows"),
                        running.alias("cumulative_rows"))
