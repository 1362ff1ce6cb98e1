"""Forecasts of new lows: outcomes by hand, nothing from the future, and better than the plain share."""

import datetime as dt

import numpy as np

from barlake.operators import forecast

FIRST, SPLIT = dt.date(2022, 1, 1), dt.date(2023, 6, 1)
DAILY = "data_type string, symbol string, date_parsed date, last_value double"


def made_up_series(seed=3, n=800):
    random = np.random.default_rng(seed)
    return {symbol: np.exp(np.cumsum(random.normal(0.0002, 0.01, n))).tolist() for symbol in ("A", "B", "C", "D", None)}


def forecasts(spark, series):
    rows = [("equity", s, FIRST + dt.timedelta(k), v) for s, values in series.items() for k, v in enumerate(values)]
    found = forecast.new_low_forecast(spark.createDataFrame(rows, DAILY), str(SPLIT)).collect()
    return {(r.symbol, r.date_parsed): r for r in found}


def test_outcomes_and_skill(spark):
    series = made_up_series()
    found, start = forecasts(spark, series), (SPLIT - FIRST).days
    assert len(found) == len(series) * (800 - start)
    errors, plain, learned = [], [], []
    for s, values in series.items():
        outcome = [min(values[k + 1:k + 21]) < min(values[:k + 1]) if k + 20 < 800 else None for k in range(800)]
        learned += [o for k, o in enumerate(outcome) if k + 20 < start]
        for k in range(start, 800):
            r = found[s, FIRST + dt.timedelta(k)]
            assert r.new_low == outcome[k] and 0 <= r.probability <= 1 and r.value == values[k]
    share = np.mean(learned)
    known = [r for r in found.values() if r.new_low is not None]
    errors, plain = ([(p - r.new_low) ** 2 for p, r in zip(chances, known)]
                     for chances in ([r.probability for r in known], [share] * len(known)))
    assert np.mean(errors) < 0.8 * np.mean(plain)


def test_later_values_change_no_forecast(spark):
    series, day = made_up_series(), 650
    changed = {s: [*v[:day + 1], *[x * 3 for x in v[day + 1:]]] for s, v in series.items()}
    one, two = forecasts(spark, series), forecasts(spark, changed)
    until = FIRST + dt.timedelta(day)
    assert all(one[k].probability == two[k].probability for k in one if k[1] <= until)


def test_few_days_give_a_chance_too(spark):
    found = forecasts(spark, {"new": [0.0] * 517 + [1.0, 0.0, 2.0], "flat": [5.0] * 520})
    assert [r.probability for k, r in found.items() if k[0] == "new"] and all(
        0 <= r.probability <= 1 for r in found.values())
