"""Conversion routes and volume bars, compared with trying everything."""

import datetime as dt
import itertools
import math
import random

from barlake import schemas
from barlake.operators import equity, fx


def test_conversion_routes_are_the_best_of_all(spark):
    pick, days = random.Random(9), [dt.date(2024, 1, k) for k in (1, 2, 3)]
    rows = [(f"{a}/{b}", d, pick.choice([0.5, 1.0, 2.0, pick.random()])) for d in days
            for a, b in itertools.permutations("ABCDE", 2) if pick.random() < 0.5]
    rows += [("A/A", days[0], 2.0), ("A/", days[0], 2.0), ("A/B/C", days[0], 9.0), (None, days[0], 1.0), ("B/X", days[0], 0.0)]
    table = spark.createDataFrame(rows, "symbol string, rate_date date, rate double")
    for most in (1, 2, 3, 4):
        wanted = {}
        for day in days:
            given = {tuple(s.split("/")): r for s, d, r in rows if d == day and s and len(s) == 3 and s[0] != s[2] and r}
            conv = {(b, a): 1 / r for (a, b), r in given.items()} | given
            for n in range(2, most + 2):
                for path in itertools.permutations("ABCDE", n):
                    steps = [conv.get(s) for s in zip(path, path[1:])]
                    if None not in steps:
                        key = (day, path[0], path[-1])
                        route = (-math.prod(steps), n - 1, ">".join(path))
                        wanted[key] = min(wanted.get(key, route), route)
        found = {(r.rate_date, r.from_currency, r.to_currency): r
                 for r in fx.best_conversion_routes(table, most).collect()}
        assert {k: (-r.rate, r.steps, r.route) for k, r in found.items()} == wanted
        assert all((r.direct_rate is None) == (r.gain is None) for r in found.values())


def test_equal_volume_bars_hold_every_row(spark):
    pick, rows = random.Random(10), []
    for symbol in ("A", None, "one"):
        for k in range(1 if symbol == "one" else 400):
            at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=6 * k)
            rows.append((symbol, at, at.date(), 1.0, 1.0, 1.0, pick.choice([0.0, None, pick.random(), 2.0]) if k else 3.0,
                         pick.choice([None, 0, pick.randrange(1, 10 ** 12)]) if k else 7))
    found = {(r.symbol, r.bar_no): r for r in equity.equal_volume_bars(
        spark.createDataFrame(rows, schemas.STOCKS_CLEAN).repartition(4)).collect()}
    wanted = {}
    for symbol in ("A", None, "one"):
        own = sorted([r for r in rows if r[0] == symbol and r[6] and r[7]], key=lambda r: r[1])
        total, days, before = sum(r[7] for r in own), len({r[2] for r in own}), 0
        for r in own:
            wanted.setdefault((symbol, before * days // total), []).append(r)
            before += r[7]
    assert set(found) == set(wanted)
    for key, own in wanted.items():
        closes, r = [o[6] for o in own], found[key]
        assert tuple(r)[2:] == (own[0][1], own[-1][1], sum(o[7] for o in own), closes[0], max(closes), min(closes), closes[-1])
