"""Deliveries, values and responses that are easy to lose or misread."""

import datetime as dt
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake import jobs
from barlake.operators import averages, equity, fx
from barlake.operators.normalize import normalize_bars
from barlake.plans import csv_load, replay
from barlake.sources import clean_tables, history, tables

MINUTE = 1_700_000_040_000_000  # an arrival stamp, in microseconds


def landed_rows(spark, *rows):
    """Landed text rows from (bar time, close, ingest_seq), all of one symbol."""
    return spark.createDataFrame(
        [(t, c, c, c, c, "10", "QVX", seq) for t, c, seq in rows],
        "timestamp string, open string, high string, low string, close string, "
        "volume string, symbol string, ingest_seq bigint")


def test_a_busy_day_is_written_by_several_tasks(spark, work_dir):
    times = [("2024-01-02 10:00:00", str(k), k) for k in range(300)] + [("junk", str(k), k) for k in range(300)]
    times.append(("2024-01-03 10:00:00", "1", 1))
    history.append_history(normalize_bars(landed_rows(spark, *times), jobs.RUN_TIME), work_dir, rows_per_file=50)
    files = history.read_history(spark, work_dir).withColumn("file", F.input_file_name()).groupBy(
        "date_parsed").agg(F.count_distinct("file").alias("files"), F.count("*").alias("n")).collect()
    found = {r.date_parsed: (r.files, r.n) for r in files}
    assert found[dt.date(2024, 1, 3)] == (1, 1)
    assert found[dt.date(2024, 1, 2)][1] == found[None][1] == 300
    assert found[dt.date(2024, 1, 2)][0] >= 3 and found[None][0] >= 3


def test_replay_resumes_and_takes_later_batches(spark, work_dir):
    hist, table, notes = (f"{work_dir}/{x}" for x in ("history", "clean", "progress"))
    batch = lambda k: landed_rows(spark, (f"2024-01-0{k} 10:00:00", str(k), k))
    landed = batch(1).unionByName(batch(2)).unionByName(batch(3))
    run = lambda rows: replay.replay_batches(spark, rows, hist, table, notes, jobs.RUN_TIME, batches_per_step=1)
    assert run(landed.where("ingest_seq < 3")) == 2
    assert run(landed) == 1
    assert run(landed) == 0
    closes = clean_tables.read_clean(spark, table, "stocks").orderBy("timestamp")
    assert [r.close for r in closes.collect()] == [1.0, 2.0, 3.0]
    assert history.read_history(spark, hist).count() == 3


def clean_bars(spark, rows):
    """Clean equity rows from (symbol, time, close, volume)."""
    return spark.createDataFrame(rows, "symbol string, timestamp timestamp, close double, volume bigint").select(
        "*", F.to_date("timestamp").alias("date_parsed"), *[F.col("close").alias(c) for c in ("open", "high", "low")])


def test_spikes_after_bars_without_volume(spark):
    start = dt.datetime(2024, 1, 2, 10)
    rows = [("A", start + dt.timedelta(minutes=30 * k), 1.0, 0 if k < 20 else 7) for k in range(21)]
    spikes = equity.volume_spikes(clean_bars(spark, rows)).collect()
    assert [(r.volume, r.ratio) for r in spikes] == [(7, None)]


def test_gaps_on_a_fine_grid(spark):
    start = dt.datetime(2024, 1, 2, 10)
    rows = [("A", start + dt.timedelta(minutes=5 * k), 1.0, 1) for k in range(73) if k != 70]
    gap, = equity.intraday_gap_report(clean_bars(spark, rows), step_minutes=5).collect()
    assert (gap.present, gap.missing, gap.first_missing) == (72, 1, dt.datetime(2024, 1, 2, 15, 50))


def test_means_of_huge_prices(spark):
    rows = spark.createDataFrame([("A", 1e24), ("A", 3e24), ("B", 1.0), ("B", 2.0), ("C", None)],
                                 "symbol string, close double")
    found = {r.symbol: r.avg_close for r in averages.avg_close_by_symbol(rows).collect()}
    assert found == {"A": pytest.approx(2e24), "B": 1.5, "C": None}


def test_appended_csv_takes_the_tables_types(spark, work_dir):
    for name, text in (("a", "x,y\n1,2\n"), ("b", "x,y\n3,4.0\n"), ("c", "x,y\n5,six\n")):
        (folder := Path(work_dir, name)).mkdir()
        (folder / "f.csv").write_text(text)
    load = lambda name: csv_load.load_csv_inferred(spark, [f"{work_dir}/{name}"], f"{work_dir}/table")
    load("a")
    assert sorted(tuple(r) for r in load("b").collect()) == [(1, 2), (3, 4)]
    with pytest.raises(Exception):
        load("c")
    assert spark.read.parquet(f"{work_dir}/table").count() == 2


def test_beta_against_numpy(spark):
    pick = np.random.default_rng(1)
    days = [dt.datetime(2024, 1, 1, 16) + dt.timedelta(days=k) for k in range(30)]
    index, other = (np.exp(np.cumsum(pick.normal(0, 0.02, 30))) for _ in range(2))
    rows = [("QVX", d, float(c), 1) for d, c in zip(days, index)]
    rows += [("A", d, float(c), 1) for k, (d, c) in enumerate(zip(days, other)) if k != 5]
    got = equity.rolling_beta_to_index(equity.daily_bars_equity(clean_bars(spark, rows)), window=10)
    got = got.orderBy("date_parsed").collect()
    keep = [k for k in range(30) if k != 5]
    a, b = (x[keep][1:] / x[keep][:-1] - 1 for x in (other, index))
    assert len(got) == 28 and all(r.beta is None for r in got[:9])
    for k in range(9, 28):
        x, y = a[k - 9:k + 1], b[k - 9:k + 1]
        assert got[k].beta == pytest.approx(np.cov(x, y, bias=True)[0, 1] / y.var())


def test_cross_rates(spark):
    day = dt.date(2024, 1, 2)
    rows = [(day, "A/B", 2.0), (day, "B/C", 3.0), (day, "A/C", 5.0), (day, "C/D", 0.0), (day, "A/A", 1.0),
            (day, "A/B/C", 1.0), (day, "X", 1.0), (dt.date(2024, 1, 3), "A/B", 2.0)]
    daily = spark.createDataFrame(rows, "date_parsed date, symbol string, last_value double")
    found = {(r.symbol, r.via): (r.implied_rate, r.gap) for r in fx.fx_cross_rate_check(daily).collect()}
    assert found == {("A/C", "B"): (6.0, pytest.approx(5 / 6 - 1)),
                     ("A/B", "C"): (pytest.approx(5 / 3), pytest.approx(0.2)),
                     ("B/C", "A"): (2.5, pytest.approx(0.2))}
