"""Long trends of a series, and past charts that look like its latest one.

Both work on whole series, one row per day. Their length follows the calendar, so a
series fits a task however often its bars were delivered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.series import SERIES
from barlake.session import share_package

TREND_PENALTY = 0.05

CHART_DAYS = 60
NEXT_DAYS = 20
# Days whose mean stands for them in the first, coarse comparison.
COARSE_DAYS = 5
# Latest charts that are compared in one pass; they go to every worker.
CHARTS_PER_PASS = 20_000


def _positive(daily: DataFrame) -> DataFrame:
    return daily.where(F.col("last_value") > 0).select(*SERIES, "date_parsed", F.col("last_value").alias("value"))


class LineErrors:
    """Squared errors of least-squares lines through any stretch of points."""

    def __init__(self, x: np.ndarray, y: np.ndarray) -> None:
        self._x, self._y = x - x[0], y - y.mean()
        sums = lambda v: np.concatenate([np.zeros(1, v.dtype), np.cumsum(v)])
        # Sums of whole days are exact, so short stretches far from the start lose no digits.
        self._sx, self._sxx = sums(self._x), sums(self._x * self._x)
        self._sy, self._syy, self._sxy = sums(self._y), sums(self._y ** 2), sums(self._x * self._y)

    def __call__(self, first: np.ndarray, end: int) -> np.ndarray:
        n = end - first
        x, y = self._sx[end] - self._sx[first], self._sy[end] - self._sy[first]
        spread = (n * (self._sxx[end] - self._sxx[first]) - x * x) / n
        common = self._sxy[end] - self._sxy[first] - x * y / n
        return np.maximum(self._syy[end] - self._syy[first] - y * y / n - common ** 2 / spread, 0)


def trend_starts(x: np.ndarray, y: np.ndarray, penalty: float) -> list[int]:
    """First rows of the segments with the least total of squared errors and penalties.

    Splitting never raises the errors. So a start that is already worse than the best
    split up to some row stays worse for every later end, and is dropped. It is kept
    for one more row, because a segment needs two.
    """
    errors, n = LineErrors(x, y), len(x)
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0
    open_starts, until = np.array([0]), np.array([n])
    for end in range(2, n + 1):
        totals = best[open_starts] + errors(open_starts, end)
        k = totals.argmin()
        best[end], start[end] = totals[k] + penalty, open_starts[k]
        until = np.where(totals > best[end], np.minimum(until, end + 1), until)
        stays = until > end
        open_starts, until = open_starts[stays], until[stays]
        if np.isfinite(best[end - 1]):
            open_starts, until = np.append(open_starts, end - 1), np.append(until, n)
    found = [n]
    while found[-1]:
        found.append(int(start[found[-1]]))
    return found[:0:-1]


def trend_turning_points(daily: DataFrame, penalty: float = TREND_PENALTY) -> DataFrame:
    """Split each series into its long trends: straight lines of the value's logarithm.

    ``daily`` is the daily series; values of 0 and less are left out, as are series of
    a single day. A higher ``penalty`` gives fewer, longer trends. ``start_value`` and
    ``end_value`` lie on the trend's line.
    """
    share_package(daily.sparkSession)

    def split(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        x, y = rows["day"].to_numpy(np.int64), np.log(rows["value"].to_numpy())
        starts = trend_starts(x, y, penalty) if len(x) > 1 else []
        found = []
        for first, end in zip(starts, [*starts[1:], len(x)]):
            days, values = x[first:end] - x[first:end].mean(), y[first:end]
            slope = (days * values).sum() / (days * days).sum()
            ends = np.exp(values.mean() + slope * days[[0, -1]])
            found.append((*key, x[first], x[end - 1], end - first, *ends))
        return pd.DataFrame(found, columns=[*SERIES, "first_day", "last_day", "days", "start_value", "end_value"])

    rows = _positive(daily).select(*SERIES, F.unix_date("date_parsed").alias("day"), "value")
    return (rows.groupBy(*SERIES)
            .applyInPandas(split, "data_type string, symbol string, first_day int, last_day int, days long, "
                                  "start_value double, end_value double")
            .select(*SERIES, F.date_from_unix_date("first_day").alias("first_date"),
                    F.date_from_unix_date("last_day").alias("last_date"), "days", "start_value", "end_value"))


def _coarse(shapes: np.ndarray) -> np.ndarray:
    return shapes.reshape(len(shapes), -1, COARSE_DAYS).mean(axis=2)


class ChartSearch:
    """Finds the closest past stretch of a series for many charts.

    The distance of two coarse charts is never above that of the charts themselves. So
    only stretches that are close enough in the coarse comparison are compared in full,
    and a series that can't be among the ``ranks`` closest is passed over.
    """

    def __init__(self, charts: np.ndarray, first_days: np.ndarray, ranks: int) -> None:
        self._shapes, self._first = charts / charts[:, :1], first_days
        self._coarse = _coarse(self._shapes)
        self._best = np.full((len(charts), ranks), np.inf)
        self.compared = 0

    def closest(self, days: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(chart, first row of its closest stretch, distance), for series that may count."""
        if len(values) < CHART_DAYS + NEXT_DAYS:
            return
        stretches = np.lib.stride_tricks.sliding_window_view(values[:-NEXT_DAYS], CHART_DAYS)
        shapes = stretches / stretches[:, :1]
        coarse = _coarse(shapes)
        ends = days[CHART_DAYS - 1:len(values) - NEXT_DAYS]
        for chart, allowed in enumerate(np.searchsorted(ends, self._first)):
            if not allowed:
                continue
            bounds = np.sqrt(((coarse[:allowed] - self._coarse[chart]) ** 2).mean(axis=1))
            nearest = self._distances(shapes[[bounds.argmin()]], chart)[0]
            limit = min(nearest, self._best[chart, -1]) * (1 + 1e-9) + 1e-12  # bounds are rounded too
            near = np.flatnonzero(bounds <= limit)
            if len(near):
                distances = self._distances(shapes[near], chart)
                k = distances.argmin()
                if distances[k] <= self._best[chart, -1]:
                    self._best[chart] = np.sort(np.append(self._best[chart], distances[k]))[:-1]
                    yield chart, int(near[k]), float(distances[k])

    def _distances(self, shapes: np.ndarray, chart: int) -> np.ndarray:
        self.compared += len(shapes)
        return np.sqrt(((shapes - self._shapes[chart]) ** 2).mean(axis=1))


def similar_past_charts(daily: DataFrame, ranks: int = 5, charts_per_pass: int = CHARTS_PER_PASS) -> DataFrame:
    """For each series, the ``ranks`` series with the past chart closest to its latest one.

    A chart is ``CHART_DAYS`` rows of the daily series, each value divided by the first.
    Past charts end before the latest one begins and have ``NEXT_DAYS`` later rows, of
    which ``next_return`` tells the outcome. The latest charts go to every task, in
    passes of ``charts_per_pass``; the past of all series is spread over the tasks.
    """
    spark = share_package(daily.sparkSession)
    series = _positive(daily).groupBy(*SERIES).agg(
        F.sort_array(F.collect_list(F.struct(F.unix_date("date_parsed").alias("day"), "value"))).alias("rows"))
    paths = series.select(*SERIES, "rows.day", "rows.value").persist()
    latest = paths.where(F.size("day") >= CHART_DAYS).select(
        F.struct(*SERIES).alias("of"), F.element_at("day", -CHART_DAYS).alias("first"),
        F.slice("value", -CHART_DAYS, CHART_DAYS).alias("value"))
    passes = -(-latest.count() // charts_per_pass)
    found = None
    for k in range(max(1, passes)):
        charts = latest.where(F.pmod(F.xxhash64("of"), F.lit(max(1, passes))) == k).collect()
        matches = _matches(paths, spark.sparkContext.broadcast(charts), ranks)
        found = matches if found is None else found.unionByName(matches)
    order = Window.partitionBy(*SERIES).orderBy(
        "distance", F.asc_nulls_first("match_data_type"), F.asc_nulls_first("match_symbol"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ranks).select(
        *SERIES, "rank", "match_data_type", "match_symbol",
        F.date_from_unix_date("first_day").alias("match_first_date"),
        F.date_from_unix_date("last_day").alias("match_last_date"), "distance", "next_return")


def _matches(paths: DataFrame, charts, ranks: int) -> DataFrame:
    """Closest stretches of the given series, for the broadcast charts."""
    columns = [*SERIES, "match_data_type", "match_symbol", "first_day", "last_day", "distance", "next_return"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        latest = charts.value
        if not latest:
            return
        index = ChartSearch(np.array([c["value"] for c in latest]), np.array([c["first"] for c in latest]), ranks)
        for batch in batches:
            rows = []
            for path in batch.itertuples():
                for chart, at, distance in index.closest(path.day, path.value):
                    last = at + CHART_DAYS - 1
                    rows.append((*latest[chart]["of"], path.data_type, path.symbol, path.day[at], path.day[last],
                                 distance, path.value[last + NEXT_DAYS] / path.value[last] - 1))
            yield pd.DataFrame(rows, columns=columns)

    return paths.mapInPandas(search, "data_type string, symbol string, match_data_type string, match_symbol string, "
                                     "first_day int, last_day int, distance double, next_return double")
