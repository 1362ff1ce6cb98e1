"""The dashboard's overview, and the backtest of waiting for a low."""

import datetime as dt
import random

import pytest

from barlake.operators import series
from barlake.plans import dashboard
from barlake.sources import history, tables

FIRST = dt.date(2023, 1, 1)


def made_up_days(seed):
    pick, found = random.Random(seed), {}
    for symbol in ("A", "B", None):
        days = sorted(pick.sample(range(700), 150))
        found["equity", symbol] = [(FIRST + dt.timedelta(d), pick.choice([0.0, 1.0, pick.random()]), pick.random()) for d in days]
    found["forex", "one/day"] = [(FIRST, 2.0, 1.0)]
    return found


def test_overview_matches_plain_loops(spark):
    given = made_up_days(1)
    daily = spark.createDataFrame([(*k, *r) for k, rows in given.items() for r in rows],
                                  "data_type string, symbol string, date_parsed date, low_value double, last_value double")
    found = {(r.data_type, r.symbol): r for r in series.symbol_overview(daily).collect()}
    assert set(found) == set(given)
    for key, rows in given.items():
        r, (last, _, value) = found[key], rows[-1]
        low = min(rows, key=lambda row: (row[1], row[0]))
        assert (r.last_date, r.last_value, r.low_value, r.low_date) == (last, value, low[1], low[0])
        assert r.above_low == (pytest.approx(value / low[1] - 1) if low[1] else None)
        for n, change in ((7, r.change_7), (30, r.change_30), (365, r.change_365)):
            earlier = [v for day, _, v in rows if (last - day).days >= n]
            assert change == (pytest.approx(value / earlier[-1] - 1) if earlier else None)


def test_waiting_pays_the_first_low_or_the_last_value(spark):
    given = made_up_days(2)
    rows = [(*k, day, value, share) for k, days in given.items() for day, value, share in days]
    table = spark.createDataFrame(rows, "data_type string, symbol string, date_parsed date, value double, percentile double")
    found = {(r.data_type, r.symbol): r for r in series.wait_for_low_backtest(table, 0.2).collect()}
    for key, days in given.items():
        months = {}
        for row in days:
            months.setdefault((row[0].year, row[0].month), []).append(row)
        lows = [[row for row in month if row[2] <= 0.2] for month in months.values()]
        plain = sum(month[0][1] for month in months.values()) / len(months)
        waiting = sum((low or month[-1:])[0][1] for low, month in zip(lows, months.values())) / len(months)
        r = found[key]
        assert (r.months, r.low_months) == (len(months), sum(map(bool, lows)))
        assert (r.plain_cost, r.waiting_cost) == (pytest.approx(plain), pytest.approx(waiting))
        assert r.saving == pytest.approx(1 - waiting / plain)


def test_a_second_refresh_changes_nothing(spark, small_dir, work_dir):
    history.append_history(tables.bars_history(spark, small_dir).limit(500), f"{work_dir}/history")
    landed, shown = tables.landed_bars(spark, small_dir).where("ingest_seq % 7 = 0"), []
    for _ in range(2):
        dashboard.refresh_dashboard(spark, landed, *[f"{work_dir}/{n}" for n in ("history", "stocks", "forex", "tables")],
                                    "shown_days", "shown_overview")
        shown.append([sorted(map(tuple, spark.table(t).collect()), key=str) for t in ("shown_days", "shown_overview")])
    assert shown[0] == shown[1] and all(shown[0])
