"""Running averages and silence alarms, compared with computing them from all rows."""

import datetime as dt
import random
from barlake.operators import averages
from barlake.operators.normalize import normalize_bars
from barlake.streaming import silence

START = dt.datetime(2024, 1, 1, 10)


def made_up_feed(seed, files, symbols):
    """Rows of landed files: late, repeated and revised bars, and values that don't parse."""
    pick, rows = random.Random(seed), []
    for k in range(files):
        symbol, day = pick.choice(symbols), pick.randrange(-40, 1) + 3 * k
        for d in range(day, day + pick.randrange(1, 6)):
            at = START + dt.timedelta(days=d)
            time = f"{at:%Y-%m-%d}" if symbol and "/" in symbol else f"{at:%Y-%m-%d %H:%M:%S}"
            price = lambda: pick.choice(["bad", None, "0.1", "0.2", "0.30", f"{pick.random():.4f}"])
            rows.append((pick.choice([time] * 9 + ["n/a"]), price(), price(), price(), price(), "5", symbol,
                         int((START + dt.timedelta(days=3 * k)).timestamp() * 10 ** 6)))
    return rows


def silences_by_hand(rows, watched, days):
    limit, found = dt.timedelta(days=days), set()
    end = START.fromtimestamp(max(r[7] for r in rows) / 10 ** 6)
    for symbol in watched:
        form = "%Y-%m-%d" if "/" in symbol else "%Y-%m-%d %H:%M:%S"
        times = sorted({dt.datetime.strptime(r[0], form) for r in rows if r[6] == symbol and r[0] != "n/a"})
        for one, other in zip(times, [*times[1:], None]):
            if (other or end) - one > limit:
                found.add((symbol, one, other))
    return found


def test_a_late_bar_withdraws_an_alarm(spark):
    day = lambda n: START + dt.timedelta(days=n)
    spans = lambda rows: spark.createDataFrame(rows, "symbol string, first timestamp, last timestamp")
    before = spans([("A", day(0), day(1)), (None, day(9), day(9))])
    later = silence.joined_spans(spans([("A", day(0), day(1)), ("A", day(8), day(8))]), 7)
    assert [tuple(r) for r in later.collect()] == [("A", day(0), day(8))]
    changed = silence.notices(silence.silences(before), silence.silences(later.union(before.where("symbol is null"))))
    assert [tuple(r) for r in changed.collect()] == [("A", day(1), None, "withdrawn")]
