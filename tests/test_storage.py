"""Landing, history, clean tables, compaction, backfill and replay round trips."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barlake.operators import clean
from barlake.operators.normalize import normalize_bars
from barlake.plans import backfill, replay
from barlake.sources import clean_tables, history, tables

RUN = dt.datetime(2026, 1, 1, 8, 0)
RAW = "timestamp string, open string, high string, low string, close string, " \
      "volume string, symbol string, ingest_seq long"
# Made-up landed text, with spaces, empty strings and NULLs to keep exactly.
TEXT_ROWS = [
    ("2025-01-02 10:00:00", " 81.5817 ", "82", "81", "81.9", "100", "QVX", 1_735_812_000_000_000),
    ("2025-01-02 10:30:00", "", "82", "81", "bad", None, "QVX", 1_735_812_000_000_000),
    ("2025-01-03", "4.5", "4.75", "4.25", "4.6", None, "AUD/CNY", 1_735_898_400_000_000),
    ("2025-01-03", "4.5", "4.75", "4.25", "4.6", None, "AUD/CNY", 1_735_898_400_000_000),
]


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_history_appends_and_prunes(spark, work_dir):
    bars = normalize_bars(spark.createDataFrame(TEXT_ROWS, RAW), RUN)
    path = f"{work_dir}/history"
    history.append_history(bars, path)
    history.append_history(bars, path)
    hist = history.read_history(spark, path)
    assert hist.count() == 8
    assert {r.ingestion_time for r in hist.collect()} == {RUN}
    assert sorted(d for d in os.listdir(path) if d.startswith("data_type=")) == \
        ["data_type=equity", "data_type=forex"]
    pruned = hist.where((F.col("data_type") == "forex") & (F.col("date_parsed") == "2025-01-03"))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "date_parsed" in plan
    assert pruned.count() == 4


def test_backfill_repairs_its_dates_only(spark, small_dir, work_dir):
    hist, table = f"{work_dir}/history", f"{work_dir}/clean"
    rows = tables.bars_history(spark, small_dir).where("timestamp is null or timestamp not like '2024-1%'")
    history.append_history(rows, hist)
    full = clean.stocks_clean(history.read_history(spark, hist))
    # A table with wrong prices, and with dates that history doesn't hold.
    wrong = clean.stocks_clean(tables.bars_history(spark, small_dir)).withColumn("close", F.lit(-1.0))
    clean_tables.replace_clean(wrong, table)
    backfill.backfill_stocks(spark, hist, table, "2023-01-01", "2024-12-31")
    inside = F.coalesce(F.col("date_parsed").between("2023-01-01", "2024-12-31"), F.lit(False))
    found = clean_tables.read_clean(spark, table, "stocks")
    assert wrong.where("date_parsed >= '2024-10-01' and date_parsed < '2025-01-01'").count() > 0
    assert _sorted(found.where(inside)) == _sorted(full.where(inside))
    assert _sorted(found.where(~inside)) == _sorted(wrong.where(~inside))


def test_replay_equals_full_rebuild_and_resumes(spark, small_dir, work_dir):
    hist, table, progress = f"{work_dir}/h", f"{work_dir}/c", f"{work_dir}/p"
    base = tables.bars_history(spark, small_dir)
    landed = tables.landed_bars(spark, small_dir).drop("file_path")
    history.append_history(base, hist)
    clean_tables.replace_clean(clean.stocks_clean(history.read_history(spark, hist)), table)
    applied = replay.replay_batches(spark, landed, hist, table, progress, RUN,
                                    batches_per_step=40)
    assert applied == 3
    assert replay.replay_batches(spark, landed, hist, table, progress, RUN) == 0
    want = clean.stocks_clean(base.unionByName(normalize_bars(landed, RUN)))
    assert _sorted(clean_tables.read_clean(spark, table, "stocks")) == _sorted(want)


def test_replay_takes_many_small_batches_in_one_step(spark, work_dir):
    landed = spark.range(250).selectExpr(
        "'2025-01-02 10:00:00' timestamp", "'1' open", "'1' high", "'1' low", "string(id) close", "'1' volume",
        "'QVX' symbol", "id ingest_seq")
    run = lambda name, **size: replay.replay_batches(
        spark, landed, f"{work_dir}/{name}/h", f"{work_dir}/{name}/c", f"{work_dir}/{name}/p", RUN, **size)
    assert run("all") == 1
    assert run("parts", rows_per_step=100) == 3
    for name in ("all", "parts"):
        assert [r.close for r in clean_tables.read_clean(spark, f"{work_dir}/{name}/c", "stocks").collect()] == [249.0]


def test_appended_bars_keep_the_date_they_carry(spark, work_dir):
    bars = spark.range(1).selectExpr(
        "'unknown' timestamp", "1D open", "1D high", "1D low", "1D close", "1L volume", "'A' symbol", "'equity' data_type",
        "TIMESTAMP '2024-01-02' ingestion_time", "1L ingest_seq")
    history.append_history(bars, work_dir)
    history.append_history(bars.selectExpr("*", "DATE '2024-01-01' date_parsed"), work_dir)
    assert sorted(str(r.date_parsed) for r in history.read_history(spark, work_dir).collect()) == ["2024-01-01", "None"]
