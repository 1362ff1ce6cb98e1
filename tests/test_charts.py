"""Trends and similar charts, compared with trying every split and every stretch."""

import datetime as dt
import math

import numpy as np
import pytest

from barlake.operators import charts

FIRST = dt.date(2020, 1, 1)
DAILY = "data_type string, symbol string, date_parsed date, last_value double"


def error(x, y):
    slope, base = np.polyfit(x - x.mean(), y, 1)
    return ((y - base - slope * (x - x.mean())) ** 2).sum()


def best_total(x, y, penalty):
    best = [0.0, math.inf]
    for end in range(2, len(x) + 1):
        best.append(penalty + min(best[k] + error(x[k:end], y[k:end]) for k in range(end - 1)))
    return best[-1]


def test_splits_are_the_best_of_all():
    random = np.random.default_rng(1)
    for n in (2, 3, 4, 5, 30, 80):
        for penalty in (0.0001, 0.05, 3):
            x = np.sort(random.choice(n * 3, n, replace=False)) + 15_000
            y = np.cumsum(random.normal(0, 0.1, n)) + (x > x[n // 2]) * 0.5
            starts = charts.trend_starts(x, y, penalty)
            ends = [*starts[1:], n]
            assert starts[0] == 0 and all(b - a >= 2 for a, b in zip(starts, ends))
            total = sum(penalty + error(x[a:b], y[a:b]) for a, b in zip(starts, ends))
            assert total == pytest.approx(best_total(x, y, penalty), rel=1e-6, abs=1e-8)


def test_trends_cover_every_day_once(spark):
    # A made-up series that turns twice, one with gaps and useless values, and a single day.
    turning = [100 * math.exp(0.01 * (k if k < 40 else 80 - k if k < 70 else k - 60)) for k in range(100)]
    rows = [("equity", "A", FIRST + dt.timedelta(k), v) for k, v in enumerate(turning)]
    rows += [("forex", None, FIRST + dt.timedelta(k * k), 2.0) for k in range(5)]
    rows += [("equity", "B", FIRST, 1.0), ("equity", "B", FIRST + dt.timedelta(1), 0.0)]
    found = charts.trend_turning_points(spark.createDataFrame(rows, DAILY)).orderBy("symbol", "first_date").collect()
    flat, *trends = found
    assert (flat.data_type, flat.symbol, flat.days, flat.start_value) == ("forex", None, 5, pytest.approx(2))
    assert [t.days for t in trends] == [40, 30, 30] or [t.days for t in trends] == [41, 30, 29]
    assert trends[0].start_value == pytest.approx(100) and trends[-1].end_value == pytest.approx(turning[-1])
    assert sum(t.days for t in trends) == 100


def closest_by_hand(series, ranks):
    found = {}
    for key, own in series.items():
        if len(own) < 60:
            continue
        latest = np.array([v for _, v in own[-60:]])
        matches = []
        for other, path in series.items():
            best = None
            for k in range(len(path) - 79):
                stretch = path[k:k + 60]
                if stretch[-1][0] < own[-60][0]:
                    shape = np.array([v for _, v in stretch])
                    gap = math.sqrt(((shape / shape[0] - latest / latest[0]) ** 2).mean())
                    if best is None or gap < best[0] - 1e-12:
                        best = (gap, stretch[0][0], path[k + 79][1] / stretch[-1][1] - 1)
            if best:
                matches.append((best[0], other[0], other[1] or "", *best[1:]))
        found[key] = sorted(matches)[:ranks]
    return found


def test_similar_charts_are_the_closest_of_all(spark):
    random = np.random.default_rng(2)
    series = {}
    for k, n in enumerate([59, 60, 79, 80, 150, 200, 230, 260, 300, 90]):
        values = np.exp(np.cumsum(random.normal(0, 0.02, n)))
        days = np.sort(random.choice(400, n, replace=False))
        series["forex" if k % 2 else "equity", None if k == 4 else f"S{k}"] = [
            (FIRST + dt.timedelta(int(d)), float(v)) for d, v in zip(days, values)]
    rows = [(*key, *row) for key, path in series.items() for row in path]
    daily = spark.createDataFrame(rows, DAILY)
    wanted = closest_by_hand(series, 3)
    for charts_per_pass in (3, 100):
        found = charts.similar_past_charts(daily, 3, charts_per_pass).collect()
        got = {}
        for r in sorted(found, key=lambda r: r.rank):
            got.setdefault((r.data_type, r.symbol), []).append(r)
        assert set(got) == {k for k, m in wanted.items() if m}
        for key, matches in got.items():
            assert [r.rank for r in matches] == list(range(1, len(wanted[key]) + 1))
            for r, (gap, data_type, symbol, first, after) in zip(matches, wanted[key]):
                assert (r.match_data_type, r.match_symbol or "", r.match_first_date) == (data_type, symbol, first)
                assert (r.distance, r.next_return) == (pytest.approx(gap), pytest.approx(after))


def test_few_stretches_are_compared_in_full():
    random = np.random.default_rng(3)
    paths = [np.exp(np.cumsum(random.normal(0, 0.02, 1000))) for _ in range(30)]
    search = charts.ChartSearch(np.array([p[-60:] for p in paths]), np.full(30, 940), 5)
    for path in paths:
        list(search.closest(np.arange(1000), path))
    assert search.compared < 0.1 * 30 * 30 * 860


def test_no_series_gives_no_charts(spark):
    empty = spark.createDataFrame([], DAILY)
    assert charts.similar_past_charts(empty).count() == 0 and charts.trend_turning_points(empty).count() == 0
