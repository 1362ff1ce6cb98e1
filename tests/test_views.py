"""Series, equity, FX and approximate views against brute-force pandas/numpy."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barlake.operators import clean, equity, fx, series
from barlake.sources import tables


@pytest.fixture(scope="module")
def history(spark, small_dir):
    df = tables.bars_history(spark, small_dir).cache()
    yield df
    df.unpersist()


@pytest.fixture(scope="module")
def stocks(history):
    df = clean.stocks_clean(history).cache()
    yield df
    df.unpersist()


@pytest.fixture(scope="module")
def forex(history):
    df = clean.forex_clean(history).cache()
    yield df
    df.unpersist()


def test_fx_correlation_matches_pandas(forex):
    daily = series.daily_series(series.value_series(None, forex)).toPandas()
    daily = daily[daily.symbol.notna()].sort_values(["symbol", "date_parsed"])
    daily["prev"] = daily.groupby("symbol").last_value.shift()
    daily["ret"] = np.where(daily.prev != 0, daily.last_value / daily.prev - 1, np.nan)
    wide = daily.pivot(index="date_parsed", columns="symbol", values="ret")
    want = {}
    for i, a in enumerate(wide.columns):
        for b in wide.columns[i + 1:]:
            both = wide[[a, b]].dropna()
            if len(both) >= 5:
                r = both[a].corr(both[b]) if both[a].std() > 0 and both[b].std() > 0 else None
                want[(a, b)] = (len(both), r)
    got = {(r.symbol_a, r.symbol_b): (r.days, r.corr)
           for r in fx.fx_return_correlation(
               series.daily_series(series.value_series(None, forex)), 5).collect()}
    assert got.keys() == want.keys()
    for k, (n, r) in want.items():
        assert got[k][0] == n
        assert (got[k][1] is None and r is None) or got[k][1] == pytest.approx(r, rel=1e-9)


def test_rates_that_never_change_have_no_correlation(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 7)]
    rates = {"A/B": [2] * 6, "A/C": [1, 2, 3, 5, 8, 13], "A/D": [1, 2, 3, 5, 8, 13], "A/E": [3, 3, 3]}
    daily = spark.createDataFrame([(s, d, float(v)) for s, values in rates.items() for d, v in zip(days, values)],
                                  "symbol string, date_parsed date, last_value double")
    got = {(r.symbol_a, r.symbol_b): (r.days, r.corr) for r in fx.fx_return_correlation(daily, 3).collect()}
    assert got == {("A/B", "A/C"): (5, None), ("A/B", "A/D"): (5, None), ("A/C", "A/D"): (5, pytest.approx(1))}


def test_trend_of_values_that_never_change(spark):
    rows = [("forex", "A/B", dt.datetime(2024, 1, d), 2.0) for d in range(1, 5)] + [
        ("forex", "A/C", dt.datetime(2024, 1, 1), 2.0)]
    got = series.trend_slope(spark.createDataFrame(rows, "data_type string, symbol string, ts timestamp, value double"))
    assert [(r.symbol, r.points, r.slope_per_day, r.r2) for r in got.collect()] == [("A/B", 4, 0, None)]


def test_trend_slope_matches_least_squares(stocks, forex):
    s = series.value_series(stocks, forex)
    got = {(r.data_type, r.symbol): r for r in series.trend_slope(s).collect()}
    pdf = s.toPandas()
    pdf["x"] = pdf.ts.astype("int64") / 86_400e9 if pdf.ts.dtype.kind == "M" else None
    for (dt_, sym), g in pdf.groupby(["data_type", "symbol"], dropna=False):
        if g.x.nunique() < 2:
            assert (dt_, sym) not in got
            continue
        slope, intercept = np.polyfit(g.x, g.value, 1)
        row = got[(dt_, None if isinstance(sym, float) and math.isnan(sym) else sym)]
        assert row.points == len(g)
        assert row.slope_per_day == pytest.approx(slope, rel=1e-6, abs=1e-9)


def test_performance_vs_index(stocks):
    daily = equity.daily_bars_equity(stocks)
    pdf = daily.where(F.col("close").isNotNull()).toPandas()
    first, last = pd.Timestamp("2023-01-01").date(), pd.Timestamp("2025-12-31").date()
    pdf = pdf[(pdf.date_parsed >= first) & (pdf.date_parsed <= last)].sort_values("date_parsed")
    rets = {s: (g.close.iloc[-1] / g.close.iloc[0] - 1 if g.close.iloc[0] != 0 else None)
            for s, g in pdf.groupby("symbol")}
    got = {r.symbol: r for r in
           equity.performance_vs_index(daily, first, last, "QVX").collect()}
    assert set(got) == set(rets) - {"QVX"}
    for sym, r in got.items():
        assert r.ret == pytest.approx(rets[sym])
        assert r.index_ret == pytest.approx(rets["QVX"])
        assert r.excess == pytest.approx((1 + rets[sym]) / (1 + rets["QVX"]) - 1)


def test_intraday_gaps(stocks):
    got = {(r.symbol, r.date_parsed): r for r in equity.intraday_gap_report(stocks).collect()}
    pdf = stocks.where(F.col("timestamp").isNotNull()).toPandas()
    pdf["minute"] = pdf.timestamp.dt.hour * 60 + pdf.timestamp.dt.minute
    on = pdf[(pdf.timestamp.dt.second == 0) & (pdf.minute.between(600, 960))
             & ((pdf.minute - 600) % 30 == 0)]
    want = {}
    for (sym, d), g in on.groupby(["symbol", "date_parsed"]):
        slots = set((g.minute - 600) // 30)
        if len(slots) < 13:
            first = min(set(range(13)) - slots)
            want[(sym, d)] = (len(slots), 13 - len(slots),
                              pd.Timestamp(d) + pd.Timedelta(minutes=600 + 30 * first))
    assert set(got) == set(want)
    for k, (present, missing, first) in want.items():
        assert (got[k].present, got[k].missing) == (present, missing)
        assert pd.Timestamp(got[k].first_missing) == first


def test_stock_performance_range_and_bars_in_range(stocks, forex):
    perf = series.stock_performance(series.value_series(stocks, None), "2024-01-01",
                                    "2024-06-30")
    firsts = perf.where(F.col("cum_return") == 0).groupBy("symbol").count()
    assert firsts.where(F.col("count") > 1).count() == 0
    assert perf.where(F.to_date("timestamp") < "2024-01-01").count() == 0
    rows = series.bars_in_range(stocks, forex, ["QVX", "CNY/NOK"], "2024-01-01",
                                "2024-12-31").collect()
    assert {r.symbol for r in rows} <= {"QVX", "CNY/NOK"}
    assert all(r.value == (r.close if r.data_type == "equity" else r.low) for r in rows)


def test_period_series_month_and_week(stocks):
    s = series.value_series(stocks, None)
    for grain in ("week", "month"):
        out = series.period_series(s, grain)
        assert out.agg(F.sum("observations")).first()[0] == s.count()
        starts = {r[0] for r in out.select("period_start").distinct().collect()}
        if grain == "week":
            assert all(d.weekday() == 0 for d in starts)
        else:
            assert all(d.day == 1 for d in starts)
    with pytest.raises(ValueError):
        series.period_series(s, "year")
