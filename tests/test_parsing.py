"""Parsing of delivered text: prices, volumes, bar times, classes and keys."""

import datetime as dt

from barlake.functions import parsing, symbols


def _one(spark, expr, values, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_price_accepts_plain_decimals_only(spark):
    values = ["101.2500", " 81.58 ", "7", "-.5", "+3.", "bad", "-", "N/A", "null", "",
              None, "1e3", "NaN", "Infinity", "1d", "0x10"]
    got = _one(spark, parsing.parse_price("s"), values)
    assert got == [101.25, 81.58, 7.0, -0.5, 3.0] + [None] * 11


def test_volume_drops_a_trailing_fraction(spark):
    values = ["1234", "1234.0", "200.", " 17 ", "1e3x", "n/a", "-", "", None, "12.9", "+5"]
    got = _one(spark, parsing.parse_volume("s"), values)
    assert got == [1234, 1234, 200, 17, None, None, None, None, None, 12, 5]


def test_equity_time_is_strict(spark):
    values = ["2024-03-05 10:00:00", "2024-02-30 10:00:00", "2024-3-5 9:30:00",
              "2024-03-05T10:00:00", "2024-03-05", " 2024-03-05 10:00:00",
              "2024-03-05 24:00:00", "2024-13-01 10:00:00", "n/a", None]
    got = _one(spark, parsing.equity_time("s"), values)
    assert got == [dt.datetime(2024, 3, 5, 10, 0)] + [None] * 9


def test_forex_time_takes_the_first_form_that_fits(spark):
    values = ["2024-03-05-10-00", "2024-03-05", "2024-03-05 10:00:00", "2024-03-05T10:00",
              "2024-3-5", "2024-02-30"]
    got = _one(spark, parsing.forex_time("s"), values)
    assert got == [dt.datetime(2024, 3, 5, 10, 0), dt.datetime(2024, 3, 5),
                   dt.datetime(2024, 3, 5, 10, 0), None, None, None]


def test_asset_class_and_canonical_symbol(spark):
    values = ["AUD/CNY", "QVX", None, "AUD_CNY", " qvx "]
    assert _one(spark, parsing.asset_class("s"), values) == [
        "forex", "equity", "equity", "equity", "equity"]
    assert _one(spark, symbols.canonical_symbol("s"), values) == [
        "AUD/CNY", "QVX", None, "AUD/CNY", "QVX"]


def test_series_key_and_landing_keys(spark):
    df = spark.createDataFrame(
        [("TIME_SERIES_INTRADAY", "30min"), ("FX_DAILY", None), ("FX_DAILY", ""),
         ("FX_INTRADAY", "60min"), ("fx_daily", None), (None, None)],
        "function string, interval string")
    got = [r[0] for r in df.select(symbols.series_key("function", "interval")).collect()]
    assert got == ["Time Series (30min)", "Time Series FX (Daily)", "Time Series FX (Daily)",
                   "Time Series FX (60min)", "Time Series (Daily)", "Time Series (Daily)"]
    assert _one(spark, symbols.landing_folder("s"), ["EUR/USD", None]) == ["EUR_USD", "unknown"]
    stamp = dt.datetime(2024, 3, 5, 16, 4, 59, tzinfo=dt.timezone.utc)
    got = spark.createDataFrame([(stamp,)], "t timestamp").select(
        symbols.batch_key("t")).first()[0]
    assert got == "2024-03-05-16-04"


def test_split_pair_needs_exactly_two_parts(spark):
    df = spark.createDataFrame([(s,) for s in ["AUD/CNY", "CADCNY", "USD/EUR/GBP", None]],
                               "s string")
    base, quote = symbols.split_pair("s")
    got = [tuple(r) for r in df.select(base, quote).collect()]
    assert got == [("AUD", "CNY"), (None, None), (None, None), (None, None)]


def test_normalise_keeps_text_and_stamps_the_run(spark):
    from barlake.operators.normalize import normalize_bars
    raw = spark.createDataFrame(
        [("2025-01-02 10:00:00", " 10 ", "12", "9", "11", "100.0", " aapl ", 1),
         ("2025-01-02", "4.5", "4.75", "4.25", "bad", None, "AUD/CNY", 2)],
        "timestamp string, open string, high string, low string, close string, "
        "volume string, symbol string, ingest_seq long")
    run = dt.datetime(2026, 1, 1, 8, 0)
    rows = normalize_bars(raw, run).orderBy("ingest_seq").collect()
    assert rows[0]["open"] == 10.0 and rows[0]["volume"] == 100
    assert rows[0]["symbol"] == " aapl " and rows[0]["data_type"] == "equity"
    assert rows[1]["close"] is None and rows[1]["data_type"] == "forex"
    assert {r["ingestion_time"] for r in rows} == {run}
