"""Chart series over the clean tables: trends, lows, movements, performance.

A series is the rows of one ``(data_type, symbol)`` ordered by bar time, with
``value`` = close for equities and the exchange rate (the bar's low) for FX.
Rows with a NULL time or value are left out; a NULL symbol is one series.

Windows here partition by series. Their input is the deduplicated clean data,
which grows with the calendar (one row per bar), not with the number of
deliveries, so one series stays a bounded, spillable sort per task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["data_type", "symbol"]

# 2020-01-01, in days since 1970.
NEAR_DAY = 18262


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(value).cast("date")


def value_series(stocks: DataFrame | None, forex: DataFrame | None) -> DataFrame:
    """Both clean tables as one long series table.

    Columns: data_type, symbol, ts, date_parsed, value. Rows whose time or
    value is NULL are dropped.
    """
    parts = []
    if stocks is not None:
        parts.append(stocks.select(F.lit("equity").alias("data_type"), "symbol",
                                   F.col("timestamp").alias("ts"), "date_parsed",
                                   F.col("close").alias("value")))
    if forex is not None:
        parts.append(forex.select(F.lit("forex").alias("data_type"), "symbol",
                                  F.col("local_timestamp").alias("ts"), "date_parsed",
                                  F.col("exchange_rate").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("ts").isNotNull() & F.col("value").isNotNull())


def filter_range(df: DataFrame, first_date=None, last_date=None,
                 date_col: str = "date_parsed") -> DataFrame:
    """Keep rows with ``date_col`` in ``[first_date, last_date]``; open ends allowed."""
    if first_date is not None:
        df = df.where(F.col(date_col) >= _date(first_date))
    if last_date is not None:
        df = df.where(F.col(date_col) <= _date(last_date))
    return df


def filter_symbols(df: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Keep the listed symbols (exact text); ``None`` keeps all."""
    if symbols is None:
        return df
    return df.where(F.col("symbol").isin(list(symbols)))


def _ordered(keys=SERIES, order: str = "ts") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def daily_series(series: DataFrame, symbols: Sequence[str] | None = None,
                 first_date=None, last_date=None) -> DataFrame:
    """First, highest, lowest and last value per series and day."""
    rows = filter_range(filter_symbols(series, symbols), first_date, last_date)
    return (rows.groupBy(*SERIES, "date_parsed")
                .agg(F.min_by("value", "ts").alias("first_value"),
                     F.max("value").alias("high_value"),
                     F.min("value").alias("low_value"),
                     F.max_by("value", "ts").alias("last_value"),
                     F.count(F.lit(1)).alias("observations")))


def period_series(series: DataFrame, grain: str = "week") -> DataFrame:
    """First, highest, lowest and last value per ISO week (from Monday) or month."""
    if grain not in ("week", "month"):
        raise ValueError(f"grain must be 'week' or 'month', not {grain!r}")
    start = F.trunc("date_parsed", grain)
    return (series.withColumn("period_start", F.to_date(start))
                  .groupBy(*SERIES, "period_start")
                  .agg(F.min_by("value", "ts").alias("first_value"),
                       F.max("value").alias("high_value"),
                       F.min("value").alias("low_value"),
                       F.max_by("value", "ts").alias("last_value"),
                       F.count(F.lit(1)).alias("observations")))


def currency_movement(forex_series: DataFrame) -> DataFrame:
    """Absolute and relative change of each FX value from the previous one."""
    prev = F.lag("value").over(_ordered(["symbol"]))
    out = forex_series.select("symbol", F.col("ts").alias("local_timestamp"), "value",
                              prev.alias("prev_value"))
    change = F.col("value") - F.col("prev_value")
    return out.select(
        "symbol", "local_timestamp", "value", "prev_value",
        change.alias("abs_change"),
        F.when(F.col("prev_value") != 0, change / F.col("prev_value")).alias("pct_change"))


def stock_performance(equity_series: DataFrame, first_date=None, last_date=None) -> DataFrame:
    """Cumulative return of each close against the first close in the range."""
    rows = filter_range(equity_series, first_date, last_date)
    base = F.min_by("value", "ts").over(Window.partitionBy("symbol"))
    out = rows.select("symbol", F.col("ts").alias("timestamp"), F.col("value").alias("close"),
                      base.alias("base_close"))
    return out.withColumn(
        "cum_return",
        F.when(F.col("base_close") != 0, F.col("close") / F.col("base_close") - 1))


def trend_moving_average(series: DataFrame, n: int = 7) -> DataFrame:
    """Trailing mean of the last ``n`` observations (fewer at the start)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    w = _ordered().rowsBetween(1 - n, 0)
    return series.select(*SERIES, "ts", "value",
                         F.count(F.lit(1)).over(w).cast("int").alias("window_rows"),
                         F.avg("value").over(w).alias("moving_avg"))


def historical_low_detail(series: DataFrame) -> DataFrame:
    """:func:`historical_low` plus ``previous_low``, the low of the earlier rows."""
    w = _ordered()
    running = F.min("value").over(w.rowsBetween(Window.unboundedPreceding, 0))
    earlier = F.min("value").over(w.rowsBetween(Window.unboundedPreceding, -1))
    out = series.select(*SERIES, "ts", "value", running.alias("running_low"),
                        earlier.alias("previous_low"))
    return out.select(
        *SERIES, "ts", "value", "running_low",
        (F.col("value") - F.col("running_low")).alias("above_low"),
        F.coalesce(F.col("value") < F.col("previous_low"), F.lit(False)).alias("new_low"),
        "previous_low")


def historical_low(series: DataFrame) -> DataFrame:
    """Running low, distance above it, and whether a strictly new low is set."""
    return historical_low_detail(series).drop("previous_low")


def new_low_alerts(lows_detail: DataFrame) -> DataFrame:
    """Rows setting a new low, with the low they broke."""
    return (lows_detail.where(F.col("new_low"))
                       .select(*SERIES, "ts", "value", "previous_low"))


def new_lows_daily(lows: DataFrame) -> DataFrame:
    """Per asset class and day: observations, new-low rows and symbols setting one."""
    return (lows.groupBy("data_type", F.to_date("ts").alias("date_parsed"))
                .agg(F.count(F.lit(1)).alias("observations"),
                     F.count(F.when(F.col("new_low"), F.lit(1))).alias("new_low_rows"),
                     # A struct wraps the symbol so that a NULL symbol counts as one.
                     F.count_distinct(F.when(F.col("new_low"), F.struct("symbol")))
                      .alias("symbols_new_low")))


def latest_quote(series: DataFrame) -> DataFrame:
    """Latest value of each series, with the change from the observation before."""
    prev = F.lag("value").over(_ordered())
    with_prev = series.select(*SERIES, "ts", "value", prev.alias("prev_value"))
    last = F.max(F.struct("ts", "value", "prev_value")).alias("_last")
    out = with_prev.groupBy(*SERIES).agg(last)
    return out.select(*SERIES, F.col("_last.ts").alias("last_ts"),
                      F.col("_last.value").alias("last_value"),
                      F.col("_last.prev_value").alias("prev_value"),
                      (F.col("_last.value") - F.col("_last.prev_value")).alias("change"))


def day_returns(daily: DataFrame, value_col: str = "last_value",
                keys: Sequence[str] = SERIES) -> DataFrame:
    """Return against the previous day of the same series; NULL first or after a zero."""
    prev = F.lag(value_col).over(Window.partitionBy(*keys).orderBy("date_parsed"))
    return daily.withColumn("_prev", prev).withColumn(
        "ret", F.when(F.col("_prev") != 0, F.col(value_col) / F.col("_prev") - 1)
    ).drop("_prev")


def return_volatility(daily: DataFrame, days: int = 20) -> DataFrame:
    """Daily return and its rolling sample standard deviation over ``days`` days."""
    rets = day_returns(daily.select(*SERIES, "date_parsed", "last_value"))
    w = Window.partitionBy(*SERIES).orderBy("date_parsed").rowsBetween(1 - days, 0)
    return rets.select(
        *SERIES, "date_parsed", "ret",
        F.when(F.count("ret").over(w) >= days, F.stddev_samp("ret").over(w)).alias("vol_20"))


def year_percentile_daily(daily: DataFrame) -> DataFrame:
    """How low each day's last value stands among those of the year up to that day.

    ``percentile`` is the share of the year's days at or below the value: 1 at a
    high. The year is the 365 calendar days that end with the day.
    """
    year = Window.partitionBy(*SERIES).orderBy(F.unix_date("date_parsed")).rangeBetween(-364, 0)
    rows = daily.select(*SERIES, "date_parsed", F.col("last_value").alias("value"),
                        F.collect_list("last_value").over(year).alias("_year"))
    at_or_below = F.size(F.filter("_year", lambda v: v <= F.col("value")))
    return rows.select(*SERIES, "date_parsed", "value", F.size("_year").alias("days"),
                       F.array_min("_year").alias("year_low"), F.array_max("_year").alias("year_high"),
                       (at_or_below / F.size("_year")).alias("percentile"))


def max_drawdown(series: DataFrame) -> DataFrame:
    """Largest fall from a running peak, with the peak and trough times.

    Rows with value <= 0 are left out. All windows share the series
    partitioning, so the plan has one shuffle.
    """
    rows = series.where(F.col("value") > 0)
    w_run = _ordered().rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*SERIES)
    step1 = rows.select(*SERIES, "ts", "value", F.max("value").over(w_run).alias("peak"))
    step2 = step1.withColumn("dd", (F.col("peak") - F.col("value")) / F.col("peak"))
    step3 = step2.withColumn("mdd", F.max("dd").over(w_all))
    at_trough = F.min(F.when(F.col("dd") == F.col("mdd"), F.struct("ts", "peak"))).over(w_all)
    step4 = step3.withColumn("_t", at_trough)
    peak_hit = (F.col("value") == F.col("_t.peak")) & (F.col("ts") <= F.col("_t.ts"))
    return (step4.groupBy(*SERIES)
                 .agg(F.max("mdd").alias("max_drawdown"),
                      F.min(F.when(peak_hit, F.col("ts"))).alias("peak_ts"),
                      F.min("_t.ts").alias("trough_ts")))


def yearly_high_low(series: DataFrame) -> DataFrame:
    """Highest and lowest value per series and year, and when each first occurred."""
    micros = F.unix_micros("ts")
    out = (series.groupBy(*SERIES, F.year("ts").alias("year"))
                 .agg(F.max(F.struct(F.col("value"), (-micros).alias("m"))).alias("_hi"),
                      F.min(F.struct(F.col("value"), micros.alias("m"))).alias("_lo")))
    return out.select(*SERIES, "year",
                      F.col("_hi.value").alias("high_value"),
                      F.timestamp_micros(-F.col("_hi.m")).alias("high_ts"),
                      F.col("_lo.value").alias("low_value"),
                      F.timestamp_micros(F.col("_lo.m")).alias("low_ts"))


def correlation(x: str, y: str) -> Column:
    """Aggregate: Pearson correlation of two columns without nulls; NULL when either has zero variance.

    ``corr`` divides by zero there, which ends the query in ANSI mode.
    """
    return F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))


def trend_slope(series: DataFrame, first_date=None, last_date=None) -> DataFrame:
    """Least-squares line of value against time (days since 1970) per series.

    The line is fitted against days from ``NEAR_DAY``: counted from 1970, the days
    would be large next to their spread, and the last digits would be lost.
    """
    rows = filter_range(series.withColumn("_d", F.to_date("ts")), first_date, last_date, "_d")
    x = (F.unix_micros("ts") / F.lit(86_400_000_000.0) - NEAR_DAY).alias("x")
    pts = rows.select(*SERIES, x, F.col("value").alias("y"))
    out = (pts.groupBy(*SERIES)
              .agg(F.count(F.lit(1)).alias("points"),
                   F.min("x").alias("_x0"), F.max("x").alias("_x1"),
                   F.regr_slope("y", "x").alias("slope_per_day"),
                   F.regr_intercept("y", "x").alias("intercept"),
                   correlation("x", "y").alias("_r")))
    # Two distinct x exist exactly when the smallest and largest differ.
    return (out.where(F.col("_x0") < F.col("_x1"))
               .select(*SERIES, "points", "slope_per_day",
                       (F.col("intercept") - F.col("slope_per_day") * NEAR_DAY).alias("intercept"),
                       (F.col("_r") * F.col("_r")).alias("r2")))


def bars_in_range(stocks: DataFrame, forex: DataFrame, symbols: Sequence[str],
                  first_date, last_date) -> DataFrame:
    """Clean bars of the listed symbols with bar dates in the range, both classes."""
    eq = stocks.select(F.lit("equity").alias("data_type"), "symbol",
                       F.col("timestamp").alias("ts"), "date_parsed",
                       F.col("close").alias("value"), "open", "high", "low", "close")
    fx = forex.select(F.lit("forex").alias("data_type"), "symbol",
                      F.col("local_timestamp").alias("ts"), "date_parsed",
                      F.col("exchange_rate").alias("value"),
                      F.col("open_price").alias("open"), F.col("high_price").alias("high"),
                      F.col("exchange_rate").alias("low"), F.col("close_price").alias("close"))
    rows = filter_range(eq.unionByName(fx), first_date, last_date)
    return (filter_symbols(rows, symbols).where(F.col("date_parsed").isNotNull())
            .drop("date_parsed"))


def symbol_overview(daily: DataFrame, spans: Sequence[int] = (7, 30, 365)) -> DataFrame:
    """Per series, the latest value, its change over some spans of days, and the lowest value.

    A change counts from the latest day at least so many days before the last one.
    """
    rows = daily.withColumn("_last", F.max("date_parsed").over(Window.partitionBy(*SERIES)))
    bases = [F.max_by("last_value", F.when(F.col("date_parsed") <= F.date_sub("_last", n), F.col("date_parsed")))
             .alias(f"_{n}") for n in spans]
    out = rows.groupBy(*SERIES).agg(
        F.max("date_parsed").alias("last_date"), F.max_by("last_value", "date_parsed").alias("last_value"),
        F.min(F.struct("low_value", "date_parsed")).alias("_low"), *bases)
    ratio = lambda base: F.try_divide("last_value", base) - 1
    return out.select(*SERIES, "last_date", "last_value", *[ratio(F.col(f"_{n}")).alias(f"change_{n}") for n in spans],
                      F.col("_low.low_value").alias("low_value"), F.col("_low.date_parsed").alias("low_date"),
                      ratio(F.col("_low.low_value")).alias("above_low"))


def wait_for_low_backtest(percentiles: DataFrame, threshold: float = 0.1) -> DataFrame:
    """What buying one unit a month has cost: at once, or after waiting for a low.

    ``percentiles`` is the result of :func:`year_percentile_daily`. The waiting plan buys
    on the month's first day with a percentile of at most ``threshold``, or else on its
    last day.
    """
    low = F.when(F.col("percentile") <= threshold, F.col("date_parsed"))
    months = percentiles.groupBy(*SERIES, F.trunc("date_parsed", "month").alias("_month")).agg(
        F.min_by("value", "date_parsed").alias("_plain"), F.min(low).alias("_low_day"),
        F.min_by("value", low).alias("_at_low"), F.max_by("value", "date_parsed").alias("_last"))
    waited = F.when(F.col("_low_day").isNotNull(), F.col("_at_low")).otherwise(F.col("_last"))
    return months.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("months"), F.count("_low_day").alias("low_months"),
        F.avg("_plain").alias("plain_cost"), F.avg(waited).alias("waiting_cost")).withColumn(
        "saving", 1 - F.try_divide("waiting_cost", "plain_cost"))
