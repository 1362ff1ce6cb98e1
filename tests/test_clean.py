"""Clean tables: dedup rule, NULL groups, time forms, averages, and invariance."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.functions.parsing import FOREX_TIME_FORMATS
from barlake.operators import averages, clean
from barlake.operators.normalize import normalize_bars

RAW = "timestamp string, open string, high string, low string, close string, " \
      "volume string, symbol string, ingest_seq long"

# Invented deliveries covering repeats, a revision, junk times and values.
EDGE_ROWS = [
    ("2025-01-02 10:00:00", "10", "12", "9", "11", "100", "AAPL", 1),
    ("2025-01-02 10:00:00", "10", "12", "9", "11", "100", "AAPL", 2),
    ("2025-01-02 10:00:00", "10", "13", "9", "12", "150", "AAPL", 3),
    ("2025-01-02 10:30:00", "12", "15", "11", "14", "200.0", "AAPL", 4),
    ("2025-01-02 11:00:00", "14", "15", "13", "bad", "", "AAPL", 5),
    ("n/a", "20", "21", "19", "20", "10", "QQQ", 6),
    ("2025-02-30 10:00:00", "30", "31", "29", "30", "10", "QQQ", 7),
    ("2025-01-02 10:00:00", "5", "6", "4", "5", "1", None, 8),
    ("2025-01-02-10-00", "4.5", "4.75", "4.25", "4.6", None, "AUD/CNY", 9),
    ("2025-01-03", "4.6", "4.8", "4.5", "4.7", None, "AUD/CNY", 10),
    ("2025-01-06", "5.6", "5.8", "5.5", "5.7", None, "AUD/CNY", 11),
]


@pytest.fixture(scope="module")
def history(spark):
    raw = spark.createDataFrame(EDGE_ROWS, RAW)
    return normalize_bars(raw, dt.datetime(2026, 1, 1))


def test_stocks_clean_keeps_latest_delivery(history):
    rows = {(r.symbol, r.timestamp): r for r in clean.stocks_clean(history).collect()}
    assert len(rows) == 5
    first = rows[("AAPL", dt.datetime(2025, 1, 2, 10, 0))]
    assert first.close == 12.0 and first.volume == 150
    assert first.date_parsed == dt.date(2025, 1, 2)
    assert rows[("AAPL", dt.datetime(2025, 1, 2, 10, 30))].volume == 200
    assert rows[("AAPL", dt.datetime(2025, 1, 2, 11, 0))].close is None
    untimed = rows[("QQQ", None)]
    assert untimed.close == 30.0 and untimed.date_parsed is None
    assert rows[(None, dt.datetime(2025, 1, 2, 10, 0))].close == 5.0


def test_average_close_skips_nulls(history):
    got = {r.symbol: r.avg_close for r in
           averages.avg_close_by_symbol(clean.stocks_clean(history)).collect()}
    assert got == {"AAPL": 13.0, "QQQ": 30.0, None: 5.0}


def test_forex_time_forms(history):
    default = clean.forex_clean(history)
    assert default.count() == 3
    assert averages.avg_fx_by_symbol(default).first().avg_fx == pytest.approx(4.75)
    first_form_only = clean.forex_clean(history, formats=FOREX_TIME_FORMATS[:1])
    assert first_form_only.count() == 2
    assert averages.avg_fx_by_symbol(first_form_only).first().avg_fx == pytest.approx(4.875)


def test_forex_rate_is_the_low(history):
    row = clean.forex_clean(history).where(F.col("date_parsed") == "2025-01-06").first()
    assert (row.exchange_rate, row.high_price, row.open_price, row.close_price) == \
        (5.5, 5.8, 5.6, 5.7)


def test_ties_on_ingest_seq_break_on_values(spark):
    bars = spark.createDataFrame(
        [("2025-01-02 10:00:00", 1.0, 2.0, 0.5, None, 5, "X", "equity", 7),
         ("2025-01-02 10:00:00", 1.0, 2.0, 0.5, 1.5, None, "X", "equity", 7),
         ("2025-01-02 10:00:00", 1.0, 2.0, 0.5, 1.4, 9, "X", "equity", 7)],
        "timestamp string, open double, high double, low double, close double, "
        "volume long, symbol string, data_type string, ingest_seq long")
    row = clean.stocks_clean(bars).first()
    assert (row.close, row.volume) == (1.5, None)


def test_dedup_ignores_repeats_order_and_partitioning(spark, history):
    base = sorted(map(tuple, clean.stocks_clean(history).collect()), key=str)
    shuffled = history.unionByName(history).repartition(5).orderBy(F.rand(7))
    again = sorted(map(tuple, clean.stocks_clean(shuffled).collect()), key=str)
    assert base == again
    twice = sorted(map(tuple, clean.stocks_clean(
        clean.stocks_clean(history).select(
            F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
            "open", "high", "low", "close", "volume", "symbol",
            F.lit("equity").alias("data_type"), F.lit(1).alias("ingest_seq"))).collect()),
        key=str)
    assert [r for r in twice if r[1] is not None] == [r for r in base if r[1] is not None]


def test_average_does_not_depend_on_partitioning(spark, small_dir):
    from barlake.sources import tables
    hist = tables.bars_history(spark, small_dir)
    a = {r.symbol: r.avg_close for r in
         averages.avg_close_by_symbol(clean.stocks_clean(hist)).collect()}
    b = {r.symbol: r.avg_close for r in
         averages.avg_close_by_symbol(clean.stocks_clean(hist.repartition(7))).collect()}
    assert a == b
