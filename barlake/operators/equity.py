"""Equity views over the clean equity table: daily bars, VWAP, movers, volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.series import day_returns, filter_range


def _timed(stocks: DataFrame) -> DataFrame:
    return stocks.where(F.col("timestamp").isNotNull())


def daily_bars_equity(stocks: DataFrame) -> DataFrame:
    """Roll 30-minute bars up to daily open, high, low, close, volume and bar count.

    open is the earliest bar's open and close the latest bar's close, even when
    NULL; high, low and volume skip NULLs.
    """
    return (_timed(stocks).groupBy("symbol", "date_parsed")
            .agg(F.min_by("open", "timestamp").alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", "timestamp").alias("close"),
                 F.sum("volume").alias("volume"),
                 F.count(F.lit(1)).alias("bars")))


def vwap_daily(stocks: DataFrame) -> DataFrame:
    """Volume-weighted average close and traded volume per symbol and day."""
    rows = _timed(stocks).where(F.col("close").isNotNull() & F.col("volume").isNotNull()
                                & (F.col("volume") >= 0))
    out = (rows.groupBy("symbol", "date_parsed")
               .agg(F.sum("volume").alias("volume"),
                    F.sum(F.col("close") * F.col("volume")).alias("_cv")))
    return out.select("symbol", "date_parsed", "volume",
                      F.when(F.col("volume") != 0, F.col("_cv") / F.col("volume")).alias("vwap"))


def daily_closes(daily_bars: DataFrame) -> DataFrame:
    """(symbol, date_parsed, close) from daily bars, days with a NULL close left out."""
    return daily_bars.where(F.col("close").isNotNull()).select("symbol", "date_parsed", "close")


def top_movers_daily(daily_bars: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the ``k`` largest gains and the ``k`` largest losses among equities."""
    rets = day_returns(daily_closes(daily_bars), "close", keys=["symbol"])
    rets = rets.where(F.col("ret").isNotNull() & F.col("symbol").isNotNull())
    movers = rets.where(F.col("ret") != 0).withColumn(
        "direction", F.when(F.col("ret") > 0, F.lit("gain")).otherwise(F.lit("loss")))
    # Gains rank by ret descending, losses by ret ascending; ties by symbol.
    strength = F.when(F.col("direction") == "gain", F.col("ret")).otherwise(-F.col("ret"))
    w = Window.partitionBy("date_parsed", "direction").orderBy(strength.desc(),
                                                               F.col("symbol").asc())
    ranked = movers.withColumn("rank", F.row_number().over(w))
    return (ranked.where(F.col("rank") <= k)
                  .select("date_parsed", "direction", F.col("rank").cast("int"), "symbol", "ret"))


def volume_spikes(stocks: DataFrame, lookback: int = 20, factor: float = 3.0) -> DataFrame:
    """Bars whose volume exceeds ``factor`` times the mean of the previous ``lookback`` bars."""
    rows = _timed(stocks).where(F.col("volume").isNotNull())
    w = Window.partitionBy("symbol").orderBy("timestamp").rowsBetween(-lookback, -1)
    out = rows.select("symbol", "timestamp", "volume",
                      F.avg("volume").over(w).alias("avg_prev"),
                      F.count(F.lit(1)).over(w).alias("_n"))
    return (out.where((F.col("_n") >= lookback) & (F.col("volume") > factor * F.col("avg_prev")))
               .select("symbol", "timestamp", "volume", "avg_prev",
                       F.try_divide("volume", "avg_prev").alias("ratio")))


def intraday_volume_profile(stocks: DataFrame) -> DataFrame:
    """Average volume per 30-minute slot of the day, and the slot's share of volume."""
    slots = (_timed(stocks).groupBy("symbol", F.date_format("timestamp", "HH:mm").alias("slot"))
             .agg(F.count(F.lit(1)).alias("bars"), F.avg("volume").alias("avg_volume"),
                  F.sum("volume").alias("_vol")))
    total = F.sum("_vol").over(Window.partitionBy("symbol"))
    return slots.select("symbol", "slot", "bars", "avg_volume",
                        F.when(total != 0, F.col("_vol") / total).alias("volume_share"))


def intraday_return_heatmap(stocks: DataFrame) -> DataFrame:
    """Mean return within a bar, per weekday (1 = Monday) and time slot.

    A bar's return runs from its own open to its close, so moves overnight or
    over missing bars don't count.
    """
    ret = F.col("close") / F.col("open") - 1
    return (_timed(stocks).where((F.col("open") > 0) & (F.col("close") > 0))
            .groupBy("symbol", (F.weekday("timestamp") + 1).alias("weekday"),
                     F.date_format("timestamp", "HH:mm").alias("slot"))
            .agg(F.count(F.lit(1)).alias("bars"), F.avg(ret).alias("mean_return"),
                 F.avg(F.abs(ret)).alias("mean_abs_return")))


def performance_vs_index(daily_bars: DataFrame, first_date, last_date,
                         index_symbol: str = "QVX") -> DataFrame:
    """Each equity's return over the range against the index fund's return."""
    closes = filter_range(daily_closes(daily_bars), first_date, last_date)
    per = (closes.groupBy("symbol")
                 .agg(F.min_by("close", "date_parsed").alias("_first"),
                      F.max_by("close", "date_parsed").alias("_last")))
    per = per.select("symbol", F.when(F.col("_first") != 0,
                                      F.col("_last") / F.col("_first") - 1).alias("ret"))
    # The index return is a scalar subquery: at most one row, since ``per`` has
    # one row per symbol. It is planned once and read as a constant, so no
    # join is needed.
    index_ret = per.where(F.col("symbol") == F.lit(index_symbol)).select("ret").scalar()
    joined = (per.where(F.col("symbol").isNotNull() & (F.col("symbol") != F.lit(index_symbol)))
                 .withColumn("index_ret", index_ret))
    excess = F.when(F.col("index_ret") != -1,
                    (1 + F.col("ret")) / (1 + F.col("index_ret")) - 1)
    return joined.select("symbol", "ret", "index_ret", excess.alias("excess"))


def rolling_beta_to_index(daily_bars: DataFrame, index_symbol: str = "QVX",
                          window: int = 60) -> DataFrame:
    """Beta of each equity's daily returns against the index fund, over ``window`` days.

    Returns span the days on which both have a close above 0. Beta is NULL until
    there are ``window`` returns, and where the index didn't move differently.
    """
    closes = daily_closes(daily_bars).where((F.col("close") > 0) & F.col("symbol").isNotNull())
    index = closes.where(F.col("symbol") == index_symbol).select(
        "date_parsed", F.col("close").alias("_index"))
    days = Window.partitionBy("symbol").orderBy("date_parsed")
    returns = (closes.where(F.col("symbol") != index_symbol).join(index, "date_parsed")
               .select("symbol", "date_parsed",
                       (F.col("close") / F.lag("close").over(days) - 1).alias("ret"),
                       (F.col("_index") / F.lag("_index").over(days) - 1).alias("index_ret"))
               .where(F.col("ret").isNotNull()))
    span = days.rowsBetween(1 - window, 0)
    moved = ((F.count(F.lit(1)).over(span) >= window)
             & (F.max("index_ret").over(span) > F.min("index_ret").over(span)))
    beta = F.try_divide(F.covar_pop("ret", "index_ret").over(span), F.var_pop("index_ret").over(span))
    return returns.withColumn("beta", F.when(moved, beta))


def intraday_gap_report(stocks: DataFrame, session_first: str = "10:00",
                        session_last: str = "16:00", step_minutes: int = 30) -> DataFrame:
    """Trading days on which an equity has some session-grid bars but misses others."""
    h0, m0 = (int(p) for p in session_first.split(":"))
    h1, m1 = (int(p) for p in session_last.split(":"))
    start, end = h0 * 60 + m0, h1 * 60 + m1
    n_slots = (end - start) // step_minutes + 1
    minute = F.hour("timestamp") * 60 + F.minute("timestamp")
    on_grid = ((F.second("timestamp") == 0) & (minute >= start) & (minute <= end)
               & ((minute - start) % step_minutes == 0))
    rows = (_timed(stocks).where(on_grid)
            .select("symbol", "date_parsed",
                    ((minute - start) / step_minutes).cast("int").alias("slot")))
    days = (rows.groupBy("symbol", "date_parsed")
                .agg(F.collect_set("slot").alias("_slots"))
                .withColumn("present", F.size("_slots")))
    missing_idx = F.array_min(F.array_except(F.sequence(F.lit(0), F.lit(n_slots - 1)), "_slots"))
    first_missing = F.timestamp_seconds(
        F.unix_seconds(F.to_timestamp(F.col("date_parsed")))
        + (F.lit(start) + missing_idx * step_minutes) * 60)
    return (days.where(F.col("present") < n_slots)
                .select("symbol", "date_parsed", "present",
                        (F.lit(n_slots) - F.col("present")).cast("int").alias("missing"),
                        first_missing.alias("first_missing")))


def equal_volume_bars(stocks: DataFrame) -> DataFrame:
    """Bars that each hold about the volume of an average day of their symbol.

    A row belongs to the bar that the volume before it reaches. That volume is summed
    per month first; each month then starts from the months before it, so that a long
    series is spread over tasks. All counts are whole numbers.
    """
    rows = _timed(stocks).where((F.col("close") > 0) & (F.col("volume") > 0)).select(
        "symbol", "timestamp", "date_parsed", "close", F.col("volume").cast("decimal(20,0)").alias("volume"),
        F.trunc("date_parsed", "month").alias("month"))
    months = rows.groupBy("symbol", "month").agg(F.sum("volume").cast("decimal(28,0)").alias("volume"),
                                                 F.count_distinct("date_parsed").alias("days"))
    symbol = Window.partitionBy("symbol")  # one row per month
    starts = months.select(
        F.col("symbol").alias("_symbol"), F.col("month").alias("_month"),
        F.sum("volume").over(symbol).cast("decimal(28,0)").alias("total"), F.sum("days").over(symbol).alias("days"),
        (F.sum("volume").over(symbol.orderBy("month")) - F.col("volume")).cast("decimal(28,0)").alias("earlier"))
    within = Window.partitionBy("symbol", "month").orderBy("timestamp")
    before = F.col("earlier") + F.sum("volume").over(within) - F.col("volume")
    number = F.call_function("div", before.cast("decimal(28,0)") * F.col("days").cast("decimal(9,0)"), F.col("total"))
    same = F.col("symbol").eqNullSafe(F.col("_symbol")) & (F.col("month") == F.col("_month"))
    return (rows.join(starts, same).withColumn("bar_no", number).groupBy("symbol", "bar_no")
            .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                 F.sum("volume").cast("bigint").alias("volume"),
                 F.min_by("close", "timestamp").alias("first_value"), F.max("close").alias("high_value"),
                 F.min("close").alias("low_value"), F.max_by("close", "timestamp").alias("last_value")))
