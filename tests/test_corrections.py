"""Withdrawn loads and repaired symbols: history, clean tables and records agree."""

import uuid

import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import clean
from barlake.plans import corrections
from barlake.sources import tables


def rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


@pytest.fixture()
def published(spark, small_dir, work_dir):
    names = [f"{n}_{uuid.uuid4().hex}" for n in ("history", "stocks", "forex")]
    corrections.start_history(spark, tables.bars_history(spark, small_dir), *names, work_dir)
    return names


def assert_clean_tables_follow(spark, names):
    bars = spark.table(names[0])
    assert rows(spark.table(names[1]), schemas.STOCKS_CLEAN_COLUMNS) == rows(
        clean.stocks_clean(bars), schemas.STOCKS_CLEAN_COLUMNS)
    assert rows(spark.table(names[2]), schemas.FOREX_CLEAN_COLUMNS) == rows(
        clean.forex_clean(bars), schemas.FOREX_CLEAN_COLUMNS)


def test_withdrawn_loads_leave_history_and_clean_tables(spark, small_dir, work_dir, published):
    bars = tables.bars_history(spark, small_dir)
    gone = f"gone_{published[0]}"
    withdraw = lambda a, b: corrections.withdraw_loads(spark, published[0], gone, *published[1:], work_dir, a, b)
    for _ in range(2):
        withdraw("2023-01-01", "2024-01-01")
        left, taken = (rows(spark.table(t), schemas.BARS_COLUMNS) for t in (published[0], gone))
        assert taken and taken == rows(bars.where("year(ingestion_time) = 2023"), schemas.BARS_COLUMNS)
        assert sorted(left + taken, key=str) == rows(bars, schemas.BARS_COLUMNS)
        assert_clean_tables_follow(spark, published)
    withdraw("2022-01-01", "2023-01-01")
    assert rows(spark.table(gone), schemas.BARS_COLUMNS) == rows(
        bars.where("year(ingestion_time) < 2024"), schemas.BARS_COLUMNS)


def test_a_failed_withdrawal_changes_nothing(spark, work_dir, published, monkeypatch):
    before = [rows(spark.table(n), spark.table(n).columns) for n in published]
    broken = lambda bars: clean.forex_clean(bars).withColumn("symbol", F.raise_error(F.lit("disk full")))
    monkeypatch.setattr(corrections, "clean", type("", (), {"stocks_clean": clean.stocks_clean, "forex_clean": broken}))
    with pytest.raises(Exception, match="disk full"):
        corrections.withdraw_loads(spark, published[0], "never_made", *published[1:], work_dir, "2022-01-01", "2023-01-01")
    assert [rows(spark.table(n), spark.table(n).columns) for n in published] == before
    assert not spark.catalog.tableExists("never_made")


def test_misspelled_symbols_join_their_series(spark, work_dir):
    # Made-up deliveries: spellings of watched symbols, one of which looks like an equity, and others.
    spelled = [("EUR_USD", "2024-01-02", 1), ("EUR/USD", "2024-01-02", 2), ("qvx ", "2024-01-02 10:00:00", 3),
               ("QVX", "2024-01-02 10:00:00", 1), ("abc", "2024-01-02 10:00:00", 1), (None, "2024-01-02 10:00:00", 1)]
    bars = spark.createDataFrame(
        [(t, 1.0, 1.0, float(n), 1.0, 5, s, "forex" if s and "/" in s else "equity", None, n) for s, t, n in spelled],
        schemas.BARS)
    watch = spark.createDataFrame([("EUR/USD",), ("QVX",), ("QVX",), (None,), (" abc",)], "symbol string")
    names = [f"{n}_{uuid.uuid4().hex}" for n in ("history", "stocks", "forex")]
    corrections.start_history(spark, bars, *names, work_dir)
    repairs = f"repairs_{names[0]}"
    for _ in range(2):
        corrections.repair_symbols(spark, names[0], repairs, *names[1:], work_dir, watch)
        assert rows(spark.table(repairs), ["delivered", "symbol", "data_type"]) == [
            ("EUR_USD", "EUR/USD", "forex"), ("qvx ", "QVX", "equity")]
        assert spark.table(names[0]).count() == len(spelled)
        assert_clean_tables_follow(spark, names)
        found = corrections.published_bars(spark, *names[1:])
        assert rows(found, ["data_type", "symbol", "low"]) == [
            ("equity", "QVX", 3.0), ("equity", "abc", 1.0), ("equity", None, 1.0), ("forex", "EUR/USD", 2.0)]
